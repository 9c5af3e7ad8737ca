CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND $1 >= '0001'
     THEN try_strptime($1, '%Y-%m-%d %H:%M:%S') END
