WITH t AS (SELECT regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS f FROM activity_export),
d AS (SELECT DISTINCT CASE
    WHEN regexp_full_match(f, '\d{1,2}/\d{1,2}/\d{4}') THEN try(make_date(CAST(split_part(f, '/', 3) AS INT), CAST(split_part(f, '/', 2) AS INT), CAST(split_part(f, '/', 1) AS INT)))
    WHEN regexp_full_match(f, '\d{4}-\d{2}-\d{2}') THEN try(make_date(CAST(split_part(f, '-', 1) AS INT), CAST(split_part(f, '-', 2) AS INT), CAST(split_part(f, '-', 3) AS INT)))
  END AS Fecha FROM t)
SELECT CAST(strftime(Fecha, '%Y%m%d') AS INTEGER) AS ID_Fecha, Fecha, year(Fecha) AS "Año", month(Fecha) AS Mes,
  ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(Fecha)] AS Nombre_Mes,
  day(Fecha) AS "Día",
  ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(Fecha)] AS "Día_Semana"
FROM d WHERE Fecha IS NOT NULL
