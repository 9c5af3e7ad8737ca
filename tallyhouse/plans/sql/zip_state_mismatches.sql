WITH parties (party, party_id, zip_code_prefix, state) AS (
    SELECT 'customer', customer_id, customer_zip_code_prefix, customer_state FROM raw_customers
    UNION ALL
    SELECT 'seller', seller_id, seller_zip_code_prefix, seller_state FROM raw_sellers
), usual AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_state AS zip_state
    FROM raw_geolocation
    WHERE geolocation_state IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, zip_state) = 1
)
SELECT * FROM parties JOIN usual USING (zip_code_prefix) WHERE state IS DISTINCT FROM zip_state
