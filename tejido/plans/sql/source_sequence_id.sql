WITH t AS (SELECT row_no, CASE WHEN contains(lower(Hoja_Origen), 'formulario 1') OR lower(Hoja_Origen) = 'hoja 1' THEN 'H1'
  WHEN contains(lower(Hoja_Origen), 'formulario 2') OR lower(Hoja_Origen) = 'hoja 2' THEN 'H2' ELSE 'H1' END AS p FROM activity_export)
SELECT row_no, p || '_' || CAST(row_number() OVER (PARTITION BY p ORDER BY row_no) AS VARCHAR) AS ID_Actividad FROM t
