WITH v AS (SELECT row_no, nullif(regexp_replace(Nombre_UPZ, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS v FROM activity_export),
k AS (SELECT DISTINCT upz_key FROM upz_zones),
c AS (SELECT v.row_no, k.upz_key, row_number() OVER (PARTITION BY v.row_no ORDER BY length(k.upz_key), k.upz_key) AS rn
  FROM v JOIN k ON contains(upper(k.upz_key), upper(v.v)))
SELECT v.row_no, c.upz_key FROM v LEFT JOIN c ON v.row_no = c.row_no AND c.rn = 1
