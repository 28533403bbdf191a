WITH labels AS (
  SELECT coalesce(regexp_replace(lower(strip_accents(c.upz)), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS label, list(coalesce(regexp_replace(lower(strip_accents(z.zone)), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')) FILTER (WHERE z.zone IS NOT NULL) AS zones
  FROM upz_catalog c LEFT JOIN upz_zones z ON z.upz_key = c.upz GROUP BY 1),
t AS (SELECT e.row_no, e.Zona, e.Nombre_UPZ, l.label IS NOT NULL AND NOT list_contains(coalesce(l.zones, []), coalesce(regexp_replace(lower(strip_accents(e.Zona)), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')) AS bad
  FROM activity_export e LEFT JOIN labels l ON coalesce(regexp_replace(lower(strip_accents(e.Nombre_UPZ)), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') = l.label)
SELECT row_no, CASE WHEN bad THEN 'Inconsistente' ELSE 'Válido' END AS Validacion_Zona_UPZ,
  CASE WHEN bad THEN 'Inconsistencia: ' || coalesce(Zona, '') || ' no corresponde con ' || coalesce(Nombre_UPZ, '') END AS note FROM t
