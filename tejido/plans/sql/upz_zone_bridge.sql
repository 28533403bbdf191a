SELECT z.upz_key AS UPZ, z.zone AS Zona,
  CASE WHEN EXISTS (SELECT 1 FROM upz_catalog c WHERE c.upz = z.upz_key AND c.main_zone = z.zone) THEN 'Sí' ELSE 'No' END AS Es_Zona_Principal
FROM upz_zones z
