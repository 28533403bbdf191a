SELECT 'Zona' AS "column", count_if(contains(Zona, ',')) AS n_multi FROM activity_export
UNION ALL SELECT 'Nombre_UPZ' AS "column", count_if(contains(Nombre_UPZ, ',')) AS n_multi FROM activity_export
UNION ALL SELECT 'Estrategia_Impactar' AS "column", count_if(contains(Estrategia_Impactar, ',')) AS n_multi FROM activity_export
UNION ALL SELECT 'Linea_Seguridad' AS "column", count_if(contains(Linea_Seguridad, ',')) AS n_multi FROM activity_export
UNION ALL SELECT 'Linea_Convivencia' AS "column", count_if(contains(Linea_Convivencia, ',')) AS n_multi FROM activity_export
UNION ALL SELECT 'Linea_Justicia' AS "column", count_if(contains(Linea_Justicia, ',')) AS n_multi FROM activity_export
