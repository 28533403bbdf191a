WITH t AS (SELECT row_no, regexp_replace(Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS z FROM activity_export)
SELECT row_no, CASE WHEN z IS NULL OR z = '' THEN NULL WHEN contains(lower(z), 'zona') THEN upper(z)
  ELSE 'ZONA ' || string_split_regex(z, '\s+')[-1] END AS zone_label FROM t
