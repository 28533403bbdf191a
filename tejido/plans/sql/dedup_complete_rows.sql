WITH ranked AS (
  SELECT row_no, (NOT (Nombre_Actividad IS NULL OR Nombre_Actividad = '') AND NOT (Fecha_Actividad IS NULL OR Fecha_Actividad = '') AND NOT (Hora_Inicio IS NULL OR Hora_Inicio = '')) AS complete,
         row_number() OVER (PARTITION BY (NOT (Nombre_Actividad IS NULL OR Nombre_Actividad = '') AND NOT (Fecha_Actividad IS NULL OR Fecha_Actividad = '') AND NOT (Hora_Inicio IS NULL OR Hora_Inicio = '')), CASE WHEN (NOT (Nombre_Actividad IS NULL OR Nombre_Actividad = '') AND NOT (Fecha_Actividad IS NULL OR Fecha_Actividad = '') AND NOT (Hora_Inicio IS NULL OR Hora_Inicio = '')) THEN [coalesce(Nombre_Actividad, ''), coalesce(Responsable_Principal, ''), coalesce(Direccion_Actividad, ''), coalesce(Fecha_Actividad, ''), coalesce(Hora_Inicio, '')] ELSE [CAST(row_no AS VARCHAR)] END ORDER BY row_no) AS rn
  FROM activity_export),
survivors AS (
  SELECT row_no, complete, row_number() OVER (ORDER BY NOT complete, row_no) AS Fila FROM ranked WHERE rn = 1)
SELECT row_no, Fila, complete FROM survivors
