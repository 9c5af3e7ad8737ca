WITH places (zip, state, city) AS (
    SELECT customer_zip_code_prefix::VARCHAR, customer_state, customer_city FROM raw_customers
    UNION
    SELECT seller_zip_code_prefix::VARCHAR, seller_state, seller_city FROM raw_sellers
)
SELECT *, count(*) OVER (PARTITION BY kind) AS domain_size
FROM (SELECT DISTINCT * FROM (UNPIVOT places ON COLUMNS(*) INTO NAME kind VALUE place_value))
