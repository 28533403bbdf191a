WITH t AS (SELECT upper(substr(md5(coalesce(Nombre_Actividad, '') || coalesce(Fecha_Actividad, '') || coalesce(Hora_Inicio, '') || coalesce(Direccion_Actividad, '')), 1, 12)) AS id FROM activity_export)
SELECT count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) - count(DISTINCT id) AS n_extra FROM t
