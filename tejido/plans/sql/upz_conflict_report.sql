WITH v AS (SELECT *, upper(regexp_replace(Nombre_UPZ, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS u0 FROM activity_export),
ex AS (SELECT wrong, arg_min(correct, rank) AS c FROM upz_corrections GROUP BY wrong),
lo AS (SELECT replace(wrong, ' ', '') AS w, arg_min(correct, rank) AS c FROM upz_corrections GROUP BY 1),
corrected AS (SELECT v.*, coalesce(ex.c, lo.c, v.u0) AS u FROM v LEFT JOIN ex ON v.u0 = ex.wrong LEFT JOIN lo ON replace(v.u0, ' ', '') = lo.w),
allowed AS (SELECT upz_key, list(zone ORDER BY pos) AS zones FROM (SELECT DISTINCT upz_key, zone, pos FROM upz_zones) GROUP BY upz_key),
validated AS (
  SELECT c.*, regexp_replace(c.Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS z, a.zones,
    CASE WHEN (c.u IS NULL OR c.u = '') AND (regexp_replace(c.Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(c.Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '') THEN 'both_blank'
         WHEN (c.u IS NULL OR c.u = '') THEN 'upz_blank'
         WHEN a.zones IS NULL THEN 'unknown_upz'
         WHEN (regexp_replace(c.Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(c.Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '') THEN 'zone_blank'
         WHEN list_contains(a.zones, regexp_replace(c.Zona, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) THEN 'ok'
         ELSE 'conflict' END AS status
  FROM corrected c LEFT JOIN allowed a ON c.u = a.upz_key), ranked AS (
  SELECT row_no, (NOT (Nombre_Actividad IS NULL OR Nombre_Actividad = '') AND NOT (Fecha_Actividad IS NULL OR Fecha_Actividad = '') AND NOT (Hora_Inicio IS NULL OR Hora_Inicio = '')) AS complete,
         row_number() OVER (PARTITION BY (NOT (Nombre_Actividad IS NULL OR Nombre_Actividad = '') AND NOT (Fecha_Actividad IS NULL OR Fecha_Actividad = '') AND NOT (Hora_Inicio IS NULL OR Hora_Inicio = '')), CASE WHEN (NOT (Nombre_Actividad IS NULL OR Nombre_Actividad = '') AND NOT (Fecha_Actividad IS NULL OR Fecha_Actividad = '') AND NOT (Hora_Inicio IS NULL OR Hora_Inicio = '')) THEN [coalesce(Nombre_Actividad, ''), coalesce(Responsable_Principal, ''), coalesce(Direccion_Actividad, ''), coalesce(Fecha_Actividad, ''), coalesce(Hora_Inicio, '')] ELSE [CAST(row_no AS VARCHAR)] END ORDER BY row_no) AS rn
  FROM activity_export),
survivors AS (
  SELECT row_no, complete, row_number() OVER (ORDER BY NOT complete, row_no) AS Fila FROM ranked WHERE rn = 1)
SELECT s.Fila, v.u AS UPZ_Original, v.z AS Zona_Original, array_to_string(v.zones, ', ') AS Zona_Correcta,
  'CONFLICTO: Zona ''' || v.z || ''' no corresponde a UPZ ''' || v.u || '''. Zonas correctas: ' || array_to_string(v.zones, ', ') AS Error
FROM validated v JOIN survivors s ON v.row_no = s.row_no WHERE v.status = 'conflict'
