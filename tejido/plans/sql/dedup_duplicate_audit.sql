WITH c AS (SELECT row_no, [coalesce(Nombre_Actividad, ''), coalesce(Responsable_Principal, ''), coalesce(Direccion_Actividad, ''), coalesce(Fecha_Actividad, ''), coalesce(Hora_Inicio, '')] AS k FROM activity_export WHERE (NOT (Nombre_Actividad IS NULL OR Nombre_Actividad = '') AND NOT (Fecha_Actividad IS NULL OR Fecha_Actividad = '') AND NOT (Hora_Inicio IS NULL OR Hora_Inicio = ''))),
g AS (SELECT row_no, count(*) OVER (PARTITION BY k) AS group_size, min(row_no) OVER (PARTITION BY k) AS m FROM c)
SELECT row_no, group_size, row_no = m AS survivor FROM g WHERE group_size > 1
