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
w AS (SELECT sheet, row_no, max(CASE WHEN canonical = 'Enmarca_En' THEN v END) AS Enmarca_En, max(CASE WHEN canonical = 'Enfoque_Estrategico' THEN v END) AS Enfoque_Estrategico, max(CASE WHEN canonical = 'Enfoque_Actividad' THEN v END) AS Enfoque_Actividad, max(CASE WHEN canonical = 'Responsable_Actividad' THEN v END) AS Responsable_Actividad, max(CASE WHEN canonical = 'Barrios_UPZ41' THEN v END) AS Barrios_UPZ41, max(CASE WHEN canonical = 'Articulacion' THEN v END) AS Articulacion, max(CASE WHEN canonical = 'Linea_Seguridad' THEN v END) AS Linea_Seguridad, max(CASE WHEN canonical = 'Linea_Convivencia' THEN v END) AS Linea_Convivencia, max(CASE WHEN canonical = 'Linea_Justicia' THEN v END) AS Linea_Justicia, max(CASE WHEN canonical = 'Estado' THEN v END) AS Estado, max(CASE WHEN canonical = 'Recibir_Correo' THEN v END) AS Recibir_Correo, max(CASE WHEN canonical = 'ID_Evento' THEN v END) AS ID_Evento, max(CASE WHEN canonical = 'UPZ' THEN v END) AS UPZ, max(CASE WHEN canonical = 'Zona' THEN v END) AS Zona, max(CASE WHEN canonical = 'Estrategia_Impactar' THEN v END) AS Estrategia_Impactar FROM padded GROUP BY sheet, row_no)
SELECT sheet, row_no, CASE WHEN (Enmarca_En IS NULL OR Enmarca_En = '') THEN 'No especificado' ELSE Enmarca_En END AS Enmarca_En, CASE WHEN (Enfoque_Estrategico IS NULL OR Enfoque_Estrategico = '') THEN 'No especificado' ELSE Enfoque_Estrategico END AS Enfoque_Estrategico, CASE WHEN (Enfoque_Actividad IS NULL OR Enfoque_Actividad = '') THEN 'No especificado' ELSE Enfoque_Actividad END AS Enfoque_Actividad, CASE WHEN (Responsable_Actividad IS NULL OR Responsable_Actividad = '') THEN 'No especificado' ELSE Responsable_Actividad END AS Responsable_Actividad, CASE WHEN (Barrios_UPZ41 IS NULL OR Barrios_UPZ41 = '') THEN 'N/A' ELSE Barrios_UPZ41 END AS Barrios_UPZ41, CASE WHEN (Articulacion IS NULL OR Articulacion = '') THEN 'N/A' ELSE Articulacion END AS Articulacion, CASE WHEN (Linea_Seguridad IS NULL OR Linea_Seguridad = '') THEN 'No aplica' ELSE Linea_Seguridad END AS Linea_Seguridad, CASE WHEN (Linea_Convivencia IS NULL OR Linea_Convivencia = '') THEN 'No aplica' ELSE Linea_Convivencia END AS Linea_Convivencia, CASE WHEN (Linea_Justicia IS NULL OR Linea_Justicia = '') THEN 'No aplica' ELSE Linea_Justicia END AS Linea_Justicia, CASE WHEN (Estado IS NULL OR Estado = '') THEN 'Pendiente' ELSE Estado END AS Estado, CASE WHEN (Recibir_Correo IS NULL OR Recibir_Correo = '') THEN 'No' ELSE Recibir_Correo END AS Recibir_Correo, CASE WHEN (ID_Evento IS NULL OR ID_Evento = '') THEN '' ELSE ID_Evento END AS ID_Evento, coalesce(regexp_replace(UPZ, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS UPZ_Enriquecida, coalesce(regexp_replace(Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS Zona_Enriquecida, coalesce(regexp_replace(Estrategia_Impactar, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS Estrategia FROM w
