WITH a AS (SELECT upz_key, string_agg(zone, ', ' ORDER BY pos) AS zs FROM (SELECT DISTINCT upz_key, zone, pos FROM upz_zones) GROUP BY upz_key)
SELECT row_number() OVER (ORDER BY c.code) AS ID_UPZ, c.upz AS UPZ, c.code AS Codigo_UPZ, c.name AS Nombre_UPZ,
  c.main_zone AS Zona_Principal, coalesce(a.zs, '') AS Zonas_Asociadas FROM upz_catalog c LEFT JOIN a ON a.upz_key = c.upz
