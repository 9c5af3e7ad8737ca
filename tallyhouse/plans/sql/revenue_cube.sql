WITH sales AS (
    SELECT * REPLACE (coalesce(region, 'unknown') AS region)
    FROM {{period_sales}}
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN state_figures ON state_code = customer_state
)
SELECT month_start, region, category, count(DISTINCT order_id) AS order_count,
       count(*) AS item_count, sum(price)::DECIMAL(18, 2) AS revenue,
       sum(freight)::DECIMAL(18, 2) AS freight
FROM sales
GROUP BY CUBE (month_start, region, category)
HAVING item_count > 0
