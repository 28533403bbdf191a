SELECT row_no, upper(substr(md5(concat_ws('|', CAST(row_number() OVER (ORDER BY row_no) - 1 AS VARCHAR), coalesce(strftime(CASE WHEN regexp_full_match(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})') THEN try(make_timestamp(CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 3) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 2) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 1) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 4) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 5) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 6) AS INT))) WHEN regexp_full_match(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})') THEN try(make_timestamp(CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 1) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 2) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 3) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 4) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 5) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 6) AS INT))) END, '%Y-%m-%d %H:%M:%S'), 'NaT'), CASE WHEN (Nombre_Actividad IS NULL OR Nombre_Actividad = '') THEN 'nan' ELSE Nombre_Actividad END, CASE WHEN (Fecha_Actividad IS NULL OR Fecha_Actividad = '') THEN 'nan' ELSE Fecha_Actividad END, CASE WHEN (Hora_Inicio IS NULL OR Hora_Inicio = '') THEN 'nan' ELSE Hora_Inicio END, CASE WHEN (Direccion_Actividad IS NULL OR Direccion_Actividad = '') THEN 'nan' ELSE Direccion_Actividad END, CASE WHEN (Email_Responsable IS NULL OR Email_Responsable = '') THEN 'nan' ELSE Email_Responsable END, CASE WHEN (Hoja_Origen IS NULL OR Hoja_Origen = '') THEN 'nan' ELSE Hoja_Origen END)), 1, 16)) AS ID_Actividad FROM activity_export
