SELECT kind, parent, pos, array_to_string(list_transform(regexp_extract_all(name, '(\pL+|\PL+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS title FROM memberships
