WITH cells (column_name, word, number) AS (
    SELECT 'customer_state', customer_state, NULL FROM raw_customers
    UNION ALL SELECT 'seller_state', seller_state, NULL FROM raw_sellers
    UNION ALL SELECT 'customer_zip_code_prefix', NULL, customer_zip_code_prefix FROM raw_customers
    UNION ALL SELECT 'seller_zip_code_prefix', NULL, seller_zip_code_prefix FROM raw_sellers
    UNION ALL
    SELECT 'product_category_name', coalesce(product_category_name, 'unknown'), NULL
    FROM raw_products
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, word, number)::INT
           AS place,
       coalesce(word, number::VARCHAR) AS top_value, count(*) AS row_count
FROM cells
WHERE top_value NOT NULL
GROUP BY column_name, word, number
QUALIFY place <= 10
