WITH t AS (SELECT *, min(row_no) OVER (PARTITION BY coalesce(Marca_Temporal, ''), coalesce(Email_Responsable, ''), coalesce(Nombre_Actividad, '')) AS m FROM activity_export)
SELECT row_no, Marca_Temporal, Email_Responsable, Nombre_Actividad, Direccion_Actividad, Fecha_Actividad, Hoja_Origen FROM t WHERE row_no = m
