WITH g AS (SELECT Marca_Temporal, Email_Responsable, Nombre_Actividad, Descripcion_Actividad, Responsable_Principal, Numero_Responsable, Direccion_Actividad, Fecha_Actividad, Hora_Inicio, Confirmacion_Email, Enfoque, Estrategia_Impactar, Linea_Seguridad, Linea_Convivencia, Linea_Justicia, Responsables_Actividad, Zona, Nombre_UPZ, Con_Quien_Articula, Puntuacion, Hoja_Origen FROM activity_export GROUP BY ALL HAVING count(*) > 1)
SELECT e.row_no, e.Marca_Temporal, e.Nombre_Actividad, e.Email_Responsable FROM activity_export e
WHERE EXISTS (SELECT 1 FROM g WHERE g.Marca_Temporal IS NOT DISTINCT FROM e.Marca_Temporal AND g.Email_Responsable IS NOT DISTINCT FROM e.Email_Responsable AND g.Nombre_Actividad IS NOT DISTINCT FROM e.Nombre_Actividad AND g.Descripcion_Actividad IS NOT DISTINCT FROM e.Descripcion_Actividad AND g.Responsable_Principal IS NOT DISTINCT FROM e.Responsable_Principal AND g.Numero_Responsable IS NOT DISTINCT FROM e.Numero_Responsable AND g.Direccion_Actividad IS NOT DISTINCT FROM e.Direccion_Actividad AND g.Fecha_Actividad IS NOT DISTINCT FROM e.Fecha_Actividad AND g.Hora_Inicio IS NOT DISTINCT FROM e.Hora_Inicio AND g.Confirmacion_Email IS NOT DISTINCT FROM e.Confirmacion_Email AND g.Enfoque IS NOT DISTINCT FROM e.Enfoque AND g.Estrategia_Impactar IS NOT DISTINCT FROM e.Estrategia_Impactar AND g.Linea_Seguridad IS NOT DISTINCT FROM e.Linea_Seguridad AND g.Linea_Convivencia IS NOT DISTINCT FROM e.Linea_Convivencia AND g.Linea_Justicia IS NOT DISTINCT FROM e.Linea_Justicia AND g.Responsables_Actividad IS NOT DISTINCT FROM e.Responsables_Actividad AND g.Zona IS NOT DISTINCT FROM e.Zona AND g.Nombre_UPZ IS NOT DISTINCT FROM e.Nombre_UPZ AND g.Con_Quien_Articula IS NOT DISTINCT FROM e.Con_Quien_Articula AND g.Puntuacion IS NOT DISTINCT FROM e.Puntuacion AND g.Hoja_Origen IS NOT DISTINCT FROM e.Hoja_Origen)
ORDER BY e.row_no LIMIT 10
