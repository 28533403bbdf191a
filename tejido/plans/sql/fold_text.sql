SELECT row_no, coalesce(regexp_replace(lower(strip_accents(Direccion_Actividad)), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS folded FROM activity_export
