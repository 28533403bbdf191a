WITH g AS (SELECT Marca_Temporal, Email_Responsable, Nombre_Actividad, Descripcion_Actividad, Responsable_Principal, Numero_Responsable, Direccion_Actividad, Fecha_Actividad, Hora_Inicio, Confirmacion_Email, Enfoque, Estrategia_Impactar, Linea_Seguridad, Linea_Convivencia, Linea_Justicia, Responsables_Actividad, Zona, Nombre_UPZ, Con_Quien_Articula, Puntuacion, Hoja_Origen, count(*) AS n FROM activity_export GROUP BY ALL HAVING count(*) > 1)
SELECT count(*) AS n_groups, coalesce(sum(n - 1), 0)::BIGINT AS n_extra FROM g
