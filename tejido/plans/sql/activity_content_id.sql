SELECT row_no, upper(substr(md5(coalesce(Nombre_Actividad, '') || coalesce(Fecha_Actividad, '') || coalesce(Hora_Inicio, '') || coalesce(Direccion_Actividad, '')), 1, 12)) AS ID_Actividad FROM activity_export
