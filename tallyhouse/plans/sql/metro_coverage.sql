SELECT metro, count(zip_code_prefix) AS zip_count,
       coalesce(sum(customer_count), 0)::BIGINT AS customer_count
FROM (
    VALUES ('São Paulo', 1000, 20000), ('Rio de Janeiro', 20000, 24000),
           ('Belo Horizonte', 30000, 33000), ('Curitiba', 80000, 83000),
           ('Porto Alegre', 90000, 95000)
) AS metros (metro, low, high)
LEFT JOIN {{zip_summary}} ON low <= zip_code_prefix AND zip_code_prefix < high
GROUP BY metro
