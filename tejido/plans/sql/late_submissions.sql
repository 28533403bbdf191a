WITH stripped AS (
  SELECT row_no, Hoja_Origen,
         regexp_replace(Marca_Temporal, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS t
  FROM activity_export),
parsed AS (
  SELECT row_no, Hoja_Origen,
         CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(t, '%d/%m/%Y %H:%M:%S')
              WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS marca
  FROM stripped),
near AS (
  SELECT *, list_sort(list(marca) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS before,
         list_sort(list(marca) OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)) AS after
  FROM parsed WHERE marca IS NOT NULL WINDOW w AS (PARTITION BY Hoja_Origen ORDER BY row_no)),
judged AS (
  SELECT row_no, Hoja_Origen, marca,
         least(before[(len(before) + 1) // 2], after[(len(after) + 1) // 2]) AS expected
  FROM near WHERE len(before) > 0 AND len(after) > 0)
SELECT row_no, Hoja_Origen, marca, expected, CAST(floor(epoch(expected - marca) / 86400) AS INT) AS days_late
FROM judged WHERE expected >= marca + INTERVAL 336 HOURS
