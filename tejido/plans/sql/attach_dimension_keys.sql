WITH d0 AS (SELECT row_number() OVER (ORDER BY r) AS id, val FROM (
  SELECT regexp_replace(Nombre_UPZ, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS val, min(row_no) AS r FROM activity_export GROUP BY 1) WHERE val IS NOT NULL AND val NOT IN ('', 'nan')),
d1 AS (SELECT row_number() OVER (ORDER BY r) AS id, val FROM (
  SELECT regexp_replace(Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS val, min(row_no) AS r FROM activity_export GROUP BY 1) WHERE val IS NOT NULL AND val NOT IN ('', 'nan')),
d2 AS (SELECT row_number() OVER (ORDER BY r) AS id, val FROM (
  SELECT regexp_replace(Estrategia_Impactar, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS val, min(row_no) AS r FROM activity_export GROUP BY 1) WHERE val IS NOT NULL AND val NOT IN ('', 'nan')),
d3 AS (SELECT row_number() OVER (ORDER BY r) AS id, val FROM (
  SELECT regexp_replace(Enfoque, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS val, min(row_no) AS r FROM activity_export GROUP BY 1) WHERE val IS NOT NULL AND val NOT IN ('', 'nan')),
d4 AS (SELECT row_number() OVER (ORDER BY r) AS id, val FROM (
  SELECT regexp_replace(Responsable_Principal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS val, min(row_no) AS r FROM activity_export GROUP BY 1) WHERE val IS NOT NULL AND val NOT IN ('', 'nan', 'No especificado'))
SELECT e.row_no, d0.id AS upz_id, d1.id AS zona_id, d2.id AS estrategia_id, d3.id AS enfoque_id, d4.id AS area_id FROM activity_export e LEFT JOIN d0 ON regexp_replace(e.Nombre_UPZ, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = d0.val LEFT JOIN d1 ON regexp_replace(e.Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = d1.val LEFT JOIN d2 ON regexp_replace(e.Estrategia_Impactar, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = d2.val LEFT JOIN d3 ON regexp_replace(e.Enfoque, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = d3.val LEFT JOIN d4 ON regexp_replace(e.Responsable_Principal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = d4.val
