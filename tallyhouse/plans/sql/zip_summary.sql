WITH parties (zip_code_prefix, state, is_seller) AS (
    SELECT customer_zip_code_prefix, customer_state, false FROM raw_customers
    UNION ALL
    SELECT seller_zip_code_prefix, seller_state, true FROM raw_sellers
), usual AS (
    SELECT zip_code_prefix, first(state ORDER BY is_seller, votes DESC, state) AS state
    FROM (SELECT *, count(*) AS votes FROM parties WHERE state NOT NULL GROUP BY ALL)
    GROUP BY zip_code_prefix
)
SELECT zip_code_prefix, usual.state, count(*) FILTER (NOT is_seller) AS customer_count,
       count(*) FILTER (is_seller) AS seller_count, count(*) AS total_entities
FROM parties LEFT JOIN usual USING (zip_code_prefix)
WHERE zip_code_prefix NOT NULL
GROUP BY ALL
