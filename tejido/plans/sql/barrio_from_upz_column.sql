WITH hdr AS (
  SELECT sheet, regexp_replace(h, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS h, pos FROM (
    SELECT sheet, unnest(cells) AS h, generate_subscripts(cells, 1) AS pos FROM sheet_rows WHERE row_no = 0)),
al AS (SELECT regexp_replace(header, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS header, canonical FROM header_aliases),
cmap AS (SELECT hdr.sheet, hdr.pos, coalesce(al.canonical, hdr.h) AS canonical FROM hdr LEFT JOIN al ON al.header = hdr.h
  WHERE coalesce(al.canonical, hdr.h) <> ''),
data AS (SELECT sheet, row_no, cells FROM sheet_rows WHERE row_no <> 0 AND sheet IN (SELECT sheet FROM hdr)),
cellv AS (SELECT d.sheet, d.row_no, m.canonical, m.pos, d.cells[m.pos] AS cell FROM data d JOIN cmap m ON d.sheet = m.sheet),
kept AS (SELECT sheet, row_no FROM data WHERE len(list_filter(cells, lambda c: c <> '')) > 0),
padded AS (
  SELECT c.sheet, c.row_no, c.canonical, coalesce(arg_min(c.cell, c.pos) FILTER (WHERE c.cell <> ''), '') AS v
  FROM cellv c JOIN kept k ON c.sheet = k.sheet AND c.row_no = k.row_no GROUP BY 1, 2, 3),
w AS (SELECT sheet, row_no, max(CASE WHEN canonical = 'UPZ' THEN v END) AS UPZ, max(CASE WHEN canonical = 'Barrios_UPZ41' THEN v END) AS Barrios_UPZ41, max(CASE WHEN canonical = 'Barrios_UPZ42' THEN v END) AS Barrios_UPZ42, max(CASE WHEN canonical = 'Barrios_UPZ43' THEN v END) AS Barrios_UPZ43, max(CASE WHEN canonical = 'Barrios_UPZ58' THEN v END) AS Barrios_UPZ58, max(CASE WHEN canonical = 'Barrios_UPZ57' THEN v END) AS Barrios_UPZ57 FROM padded GROUP BY sheet, row_no)
SELECT sheet, row_no, CASE WHEN contains(UPZ, '41') THEN CASE WHEN regexp_replace(Barrios_UPZ41, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(Barrios_UPZ41, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'N/A', 'nan') THEN 'Sin barrio' ELSE regexp_replace(Barrios_UPZ41, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END WHEN contains(UPZ, '42') THEN CASE WHEN regexp_replace(Barrios_UPZ42, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(Barrios_UPZ42, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'N/A', 'nan') THEN 'Sin barrio' ELSE regexp_replace(Barrios_UPZ42, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END WHEN contains(UPZ, '43') THEN CASE WHEN regexp_replace(Barrios_UPZ43, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(Barrios_UPZ43, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'N/A', 'nan') THEN 'Sin barrio' ELSE regexp_replace(Barrios_UPZ43, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END WHEN contains(UPZ, '58') THEN CASE WHEN regexp_replace(Barrios_UPZ58, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(Barrios_UPZ58, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'N/A', 'nan') THEN 'Sin barrio' ELSE regexp_replace(Barrios_UPZ58, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END WHEN contains(UPZ, '57') THEN CASE WHEN regexp_replace(Barrios_UPZ57, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(Barrios_UPZ57, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('', 'N/A', 'nan') THEN 'Sin barrio' ELSE regexp_replace(Barrios_UPZ57, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END ELSE 'Sin barrio' END AS Barrio FROM w
