WITH u AS (SELECT DISTINCT parent AS upz, name FROM memberships WHERE kind = 'upz'),
z AS (SELECT parent AS zona, pos, name FROM memberships WHERE kind = 'zona')
SELECT u.upz, z.zona, list(z.name ORDER BY z.pos) AS barrios FROM z JOIN u ON z.name = u.name GROUP BY u.upz, z.zona
