SELECT DISTINCT * FROM {{address_rows}}
