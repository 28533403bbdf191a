WITH v AS (SELECT regexp_replace(Responsable_Principal, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS val, row_no FROM activity_export),
f AS (SELECT val, min(row_no) AS r FROM v WHERE val IS NOT NULL AND val NOT IN ('', 'nan', 'No especificado') GROUP BY val)
SELECT row_number() OVER (ORDER BY r) AS area_id, val AS Area FROM f
