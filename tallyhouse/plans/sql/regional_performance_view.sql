WITH placed AS (SELECT * FROM raw_orders JOIN raw_customers USING (customer_id))
SELECT region, state_code, state_name,
       (SELECT count(*) FROM placed WHERE customer_state = state_code) AS total_orders,
       (SELECT count(DISTINCT customer_id) FROM placed WHERE customer_state = state_code)
           AS unique_customers,
       population_2017, gdp_per_capita_2017, economic_tier
FROM {{build_states}}
