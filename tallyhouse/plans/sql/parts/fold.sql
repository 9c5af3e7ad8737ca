regexp_replace(strip_accents(lower($1)), '[^\x00-\x7F]', '', 'g')
