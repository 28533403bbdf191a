WITH f AS (SELECT Nombre_Actividad, Descripcion_Actividad, Responsable_Principal, min(row_no) AS r
  FROM activity_export GROUP BY ALL)
SELECT row_number() OVER (ORDER BY r) - 1 AS id_actividad, Nombre_Actividad, Descripcion_Actividad, Responsable_Principal FROM f
