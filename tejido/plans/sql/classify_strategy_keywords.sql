SELECT row_no, CASE WHEN contains(lower(Estrategia_Impactar), 'seguridad') THEN 1
  WHEN contains(lower(Estrategia_Impactar), 'convivencia') THEN 2 WHEN contains(lower(Estrategia_Impactar), 'justicia') THEN 3 END AS code
FROM activity_export
