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
nn AS (SELECT c.sheet, c.row_no, c.canonical, arg_min(c.cell, c.pos) FILTER (WHERE c.cell IS NOT NULL) AS v
  FROM cellv c JOIN kept k ON c.sheet = k.sheet AND c.row_no = k.row_no GROUP BY 1, 2, 3)
SELECT sheet, row_no, max(CASE WHEN canonical = 'Nombre_Actividad' THEN v END) AS Nombre_Actividad, max(CASE WHEN canonical = 'Responsable_Principal' THEN v END) AS Responsable_Principal FROM nn GROUP BY sheet, row_no
