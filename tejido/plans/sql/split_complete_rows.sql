SELECT row_no, (NOT (Nombre_Actividad IS NULL OR Nombre_Actividad = '') AND NOT (Fecha_Actividad IS NULL OR Fecha_Actividad = '') AND NOT (Hora_Inicio IS NULL OR Hora_Inicio = '')) AS complete FROM activity_export
