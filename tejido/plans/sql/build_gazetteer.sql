WITH ukeys AS (
  SELECT coalesce(regexp_replace(lower(strip_accents(name)), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS name, parent_rank, pos, 0 AS which, parent FROM memberships WHERE kind = 'upz'
  UNION ALL SELECT lower(name), parent_rank, pos, 1, parent FROM memberships WHERE kind = 'upz'),
per_key AS (
  SELECT name, min((parent_rank, pos, which)) AS first, arg_max(parent, (parent_rank, pos, which)) AS upz FROM ukeys GROUP BY name),
zfirst AS (
  SELECT coalesce(regexp_replace(lower(strip_accents(name)), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS name, parent, min((parent_rank, pos)) AS o FROM memberships WHERE kind = 'zona' GROUP BY 1, 2),
zlists AS (SELECT name, list(parent ORDER BY o) AS zones FROM zfirst GROUP BY name),
gaz AS (
  SELECT row_number() OVER (ORDER BY p.first) AS rank, p.name, p.upz, z.zones FROM per_key p LEFT JOIN zlists z ON p.name = z.name)
SELECT rank, name, upz, zones FROM gaz
