SELECT 'Marca_Temporal' AS "column", count_if(Marca_Temporal IS NULL OR regexp_replace(Marca_Temporal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Email_Responsable' AS "column", count_if(Email_Responsable IS NULL OR regexp_replace(Email_Responsable, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Nombre_Actividad' AS "column", count_if(Nombre_Actividad IS NULL OR regexp_replace(Nombre_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Descripcion_Actividad' AS "column", count_if(Descripcion_Actividad IS NULL OR regexp_replace(Descripcion_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Responsable_Principal' AS "column", count_if(Responsable_Principal IS NULL OR regexp_replace(Responsable_Principal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Numero_Responsable' AS "column", count_if(Numero_Responsable IS NULL OR regexp_replace(Numero_Responsable, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Direccion_Actividad' AS "column", count_if(Direccion_Actividad IS NULL OR regexp_replace(Direccion_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Fecha_Actividad' AS "column", count_if(Fecha_Actividad IS NULL OR regexp_replace(Fecha_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Hora_Inicio' AS "column", count_if(Hora_Inicio IS NULL OR regexp_replace(Hora_Inicio, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Confirmacion_Email' AS "column", count_if(Confirmacion_Email IS NULL OR regexp_replace(Confirmacion_Email, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Enfoque' AS "column", count_if(Enfoque IS NULL OR regexp_replace(Enfoque, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Estrategia_Impactar' AS "column", count_if(Estrategia_Impactar IS NULL OR regexp_replace(Estrategia_Impactar, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Linea_Seguridad' AS "column", count_if(Linea_Seguridad IS NULL OR regexp_replace(Linea_Seguridad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Linea_Convivencia' AS "column", count_if(Linea_Convivencia IS NULL OR regexp_replace(Linea_Convivencia, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Linea_Justicia' AS "column", count_if(Linea_Justicia IS NULL OR regexp_replace(Linea_Justicia, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Responsables_Actividad' AS "column", count_if(Responsables_Actividad IS NULL OR regexp_replace(Responsables_Actividad, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Zona' AS "column", count_if(Zona IS NULL OR regexp_replace(Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Nombre_UPZ' AS "column", count_if(Nombre_UPZ IS NULL OR regexp_replace(Nombre_UPZ, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Con_Quien_Articula' AS "column", count_if(Con_Quien_Articula IS NULL OR regexp_replace(Con_Quien_Articula, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Puntuacion' AS "column", count_if(Puntuacion IS NULL OR regexp_replace(Puntuacion, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
UNION ALL SELECT 'Hoja_Origen' AS "column", count_if(Hoja_Origen IS NULL OR regexp_replace(Hoja_Origen, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'N/A', 'No aplica', 'No especificado', 'Sin barrio', 'SIN ZONA')) AS n_missing FROM activity_export
