SELECT 'Marca_Temporal' AS "column", 100.0 * count_if(Marca_Temporal IS NOT NULL AND Marca_Temporal <> '') / count(*) AS filled_pct, 100.0 * count_if((CASE WHEN regexp_full_match(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})') THEN try(make_timestamp(CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 3) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 2) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 1) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 4) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 5) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$', 6) AS INT))) WHEN regexp_full_match(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})') THEN try(make_timestamp(CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 1) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 2) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 3) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 4) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 5) AS INT), CAST(regexp_extract(regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 6) AS INT))) END) IS NOT NULL) / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Email_Responsable' AS "column", 100.0 * count_if(Email_Responsable IS NOT NULL AND Email_Responsable <> '') / count(*) AS filled_pct, 100.0 * count_if(coalesce(regexp_full_match(Email_Responsable, '[^@]+@[^@]+'), false)) / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Nombre_Actividad' AS "column", 100.0 * count_if(Nombre_Actividad IS NOT NULL AND Nombre_Actividad <> '') / count(*) AS filled_pct, 100.0 * count_if(Nombre_Actividad IS NOT NULL AND Nombre_Actividad <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Descripcion_Actividad' AS "column", 100.0 * count_if(Descripcion_Actividad IS NOT NULL AND Descripcion_Actividad <> '') / count(*) AS filled_pct, 100.0 * count_if(Descripcion_Actividad IS NOT NULL AND Descripcion_Actividad <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Responsable_Principal' AS "column", 100.0 * count_if(Responsable_Principal IS NOT NULL AND Responsable_Principal <> '') / count(*) AS filled_pct, 100.0 * count_if(Responsable_Principal IS NOT NULL AND Responsable_Principal <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Numero_Responsable' AS "column", 100.0 * count_if(Numero_Responsable IS NOT NULL AND Numero_Responsable <> '') / count(*) AS filled_pct, 100.0 * count_if(Numero_Responsable IS NOT NULL AND Numero_Responsable <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Direccion_Actividad' AS "column", 100.0 * count_if(Direccion_Actividad IS NOT NULL AND Direccion_Actividad <> '') / count(*) AS filled_pct, 100.0 * count_if(Direccion_Actividad IS NOT NULL AND Direccion_Actividad <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Fecha_Actividad' AS "column", 100.0 * count_if(Fecha_Actividad IS NOT NULL AND Fecha_Actividad <> '') / count(*) AS filled_pct, 100.0 * count_if((CASE WHEN regexp_full_match(regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try(make_date(CAST(split_part(regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '/', 3) AS INT), CAST(split_part(regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '/', 2) AS INT), CAST(split_part(regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '/', 1) AS INT))) WHEN regexp_full_match(regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try(make_date(CAST(split_part(regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '-', 1) AS INT), CAST(split_part(regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '-', 2) AS INT), CAST(split_part(regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '-', 3) AS INT))) END) IS NOT NULL) / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Hora_Inicio' AS "column", 100.0 * count_if(Hora_Inicio IS NOT NULL AND Hora_Inicio <> '') / count(*) AS filled_pct, 100.0 * count_if(Hora_Inicio IS NOT NULL AND Hora_Inicio <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Confirmacion_Email' AS "column", 100.0 * count_if(Confirmacion_Email IS NOT NULL AND Confirmacion_Email <> '') / count(*) AS filled_pct, 100.0 * count_if(Confirmacion_Email IS NOT NULL AND Confirmacion_Email <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Enfoque' AS "column", 100.0 * count_if(Enfoque IS NOT NULL AND Enfoque <> '') / count(*) AS filled_pct, 100.0 * count_if(Enfoque IS NOT NULL AND Enfoque <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Estrategia_Impactar' AS "column", 100.0 * count_if(Estrategia_Impactar IS NOT NULL AND Estrategia_Impactar <> '') / count(*) AS filled_pct, 100.0 * count_if(Estrategia_Impactar IS NOT NULL AND Estrategia_Impactar <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Linea_Seguridad' AS "column", 100.0 * count_if(Linea_Seguridad IS NOT NULL AND Linea_Seguridad <> '') / count(*) AS filled_pct, 100.0 * count_if(Linea_Seguridad IS NOT NULL AND Linea_Seguridad <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Linea_Convivencia' AS "column", 100.0 * count_if(Linea_Convivencia IS NOT NULL AND Linea_Convivencia <> '') / count(*) AS filled_pct, 100.0 * count_if(Linea_Convivencia IS NOT NULL AND Linea_Convivencia <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Linea_Justicia' AS "column", 100.0 * count_if(Linea_Justicia IS NOT NULL AND Linea_Justicia <> '') / count(*) AS filled_pct, 100.0 * count_if(Linea_Justicia IS NOT NULL AND Linea_Justicia <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Responsables_Actividad' AS "column", 100.0 * count_if(Responsables_Actividad IS NOT NULL AND Responsables_Actividad <> '') / count(*) AS filled_pct, 100.0 * count_if(Responsables_Actividad IS NOT NULL AND Responsables_Actividad <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Zona' AS "column", 100.0 * count_if(Zona IS NOT NULL AND Zona <> '') / count(*) AS filled_pct, 100.0 * count_if(Zona IS NOT NULL AND Zona <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Nombre_UPZ' AS "column", 100.0 * count_if(Nombre_UPZ IS NOT NULL AND Nombre_UPZ <> '') / count(*) AS filled_pct, 100.0 * count_if(Nombre_UPZ IS NOT NULL AND Nombre_UPZ <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Con_Quien_Articula' AS "column", 100.0 * count_if(Con_Quien_Articula IS NOT NULL AND Con_Quien_Articula <> '') / count(*) AS filled_pct, 100.0 * count_if(Con_Quien_Articula IS NOT NULL AND Con_Quien_Articula <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Puntuacion' AS "column", 100.0 * count_if(Puntuacion IS NOT NULL AND Puntuacion <> '') / count(*) AS filled_pct, 100.0 * count_if(Puntuacion IS NOT NULL AND Puntuacion <> '') / count(*) AS valid_pct FROM activity_export
UNION ALL SELECT 'Hoja_Origen' AS "column", 100.0 * count_if(Hoja_Origen IS NOT NULL AND Hoja_Origen <> '') / count(*) AS filled_pct, 100.0 * count_if(Hoja_Origen IS NOT NULL AND Hoja_Origen <> '') / count(*) AS valid_pct FROM activity_export
