WITH v AS (SELECT *, upper(regexp_replace(Nombre_UPZ, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS u0 FROM activity_export),
ex AS (SELECT wrong, arg_min(correct, rank) AS c FROM upz_corrections GROUP BY wrong),
lo AS (SELECT replace(wrong, ' ', '') AS w, arg_min(correct, rank) AS c FROM upz_corrections GROUP BY 1),
corrected AS (SELECT v.*, coalesce(ex.c, lo.c, v.u0) AS u FROM v LEFT JOIN ex ON v.u0 = ex.wrong LEFT JOIN lo ON replace(v.u0, ' ', '') = lo.w),
allowed AS (SELECT upz_key, list(zone ORDER BY pos) AS zones FROM (SELECT DISTINCT upz_key, zone, pos FROM upz_zones) GROUP BY upz_key)
SELECT row_no, u AS upz FROM corrected
