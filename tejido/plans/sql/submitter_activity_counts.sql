WITH t AS (SELECT nullif(lower(regexp_replace(Email_Responsable, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '') AS email, row_no, upper(substr(md5(coalesce(Nombre_Actividad, '') || coalesce(Fecha_Actividad, '') || coalesce(Hora_Inicio, '') || coalesce(Direccion_Actividad, '')), 1, 12)) AS id FROM activity_export)
SELECT email, count(*) AS n_rows, count(DISTINCT id) AS n_activities, min(row_no) AS first_row FROM t GROUP BY email
