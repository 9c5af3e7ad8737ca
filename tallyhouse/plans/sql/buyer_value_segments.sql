WITH takings AS (
    SELECT order_id, sum({{money(price)}}) AS amount FROM raw_order_items GROUP BY ALL
), buyers AS (
    SELECT customer_unique_id, (DATE '2018-10-17' - max(purchase_date))::INT AS recency_days,
           count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
    FROM {{period_orders}} JOIN raw_customers USING (customer_id) LEFT JOIN takings USING (order_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
               AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
               AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
    FROM buyers
)
SELECT *, concat(recency_score, frequency_score, spend_score) AS segment FROM scored
