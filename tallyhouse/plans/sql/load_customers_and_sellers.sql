SELECT * FROM (
    SELECT 'customer', * FROM raw_customers
    UNION ALL
    SELECT 'seller', seller_id, NULL, * EXCLUDE (seller_id) FROM raw_sellers
) AS parties (party, party_id, customer_unique_id, zip_code_prefix, city, state)
WHERE {{known_state(state)}}
