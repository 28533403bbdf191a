WITH t AS (SELECT row_no, list_filter(list_transform(string_split(Estrategia_Impactar, ','), lambda x: regexp_replace(x, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), lambda x: x <> '') AS items FROM activity_export)
SELECT row_no, items, array_to_string(items[1:3], ', ') AS first_three FROM t
