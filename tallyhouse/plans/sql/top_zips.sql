SELECT row_number() OVER (ORDER BY total_entities DESC, zip_code_prefix)::INT AS place, *
FROM {{zip_summary}}
QUALIFY place <= 15
