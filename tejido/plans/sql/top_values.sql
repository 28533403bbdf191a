WITH c AS (SELECT Nombre_UPZ AS value, count(*) AS n FROM activity_export WHERE Nombre_UPZ IS NOT NULL GROUP BY 1
  ORDER BY n DESC, value ASC LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC) AS INT) AS rank, value, n FROM c
