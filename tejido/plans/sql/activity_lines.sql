WITH t AS (SELECT row_no, 'Seguridad' AS Tipo_Estrategia, 1 AS code, upper(substr(md5(coalesce(Nombre_Actividad, '') || coalesce(Fecha_Actividad, '') || coalesce(Hora_Inicio, '') || coalesce(Direccion_Actividad, '')), 1, 12)) AS ID_Actividad, list_filter(list_transform(string_split(Linea_Seguridad, ','), lambda x: regexp_replace(x, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda x: x NOT IN ('', 'N/A')) AS l FROM activity_export
  UNION ALL SELECT row_no, 'Convivencia' AS Tipo_Estrategia, 2 AS code, upper(substr(md5(coalesce(Nombre_Actividad, '') || coalesce(Fecha_Actividad, '') || coalesce(Hora_Inicio, '') || coalesce(Direccion_Actividad, '')), 1, 12)) AS ID_Actividad, list_filter(list_transform(string_split(Linea_Convivencia, ','), lambda x: regexp_replace(x, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda x: x NOT IN ('', 'N/A')) AS l FROM activity_export
  UNION ALL SELECT row_no, 'Justicia' AS Tipo_Estrategia, 3 AS code, upper(substr(md5(coalesce(Nombre_Actividad, '') || coalesce(Fecha_Actividad, '') || coalesce(Hora_Inicio, '') || coalesce(Direccion_Actividad, '')), 1, 12)) AS ID_Actividad, list_filter(list_transform(string_split(Linea_Justicia, ','), lambda x: regexp_replace(x, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda x: x NOT IN ('', 'N/A')) AS l FROM activity_export),
x AS (SELECT row_no, Tipo_Estrategia, code, ID_Actividad, unnest(l) AS Linea_Estrategica, unnest(range(len(l))) AS pos FROM t)
SELECT row_no, Tipo_Estrategia, CAST(pos AS INT) AS pos, ID_Actividad, Linea_Estrategica, CAST(code AS INT) AS ID_Estrategia FROM x
