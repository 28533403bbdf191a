WITH t AS (SELECT row_no, upper(substr(md5(coalesce(Nombre_Actividad, '') || coalesce(Fecha_Actividad, '') || coalesce(Hora_Inicio, '') || coalesce(Direccion_Actividad, '')), 1, 12)) AS ID_Actividad, list_filter(list_transform(string_split(Estrategia_Impactar, ','), lambda x: regexp_replace(x, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda x: x <> '') AS items FROM activity_export),
x AS (SELECT row_no, ID_Actividad, unnest(items) AS item, unnest(range(len(items))) AS pos FROM t)
SELECT row_no, CAST(pos AS INT) AS pos, ID_Actividad, array_to_string(list_transform(regexp_extract_all(item, '(\pL+|\PL+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS Estrategia,
  CASE WHEN contains(lower(item), 'seguridad') THEN 1 WHEN contains(lower(item), 'convivencia') THEN 2
       WHEN contains(lower(item), 'justicia') THEN 3 END AS ID_Estrategia FROM x
