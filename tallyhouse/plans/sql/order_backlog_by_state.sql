WITH waiting AS (
    SELECT customer_state AS state_code, purchase_date AS opened,
           order_delivered_customer_date::DATE AS closed,
           order_estimated_delivery_date::DATE AS promised
    FROM {{parsed_orders}} JOIN raw_customers USING (customer_id)
    WHERE purchase_date IS NOT NULL AND coalesce(
        order_delivered_customer_date >= order_purchase_timestamp,
        order_status NOT IN ('delivered', 'canceled', 'unavailable'),
        true)
), days AS (
    SELECT state_code, unnest((SELECT list(date) FROM {{period_dates}})) AS date FROM state_figures
)
SELECT state_code, date,
       count(*) FILTER (opened = date) AS opened_orders,
       count(*) FILTER (closed = date) AS closed_orders,
       count(*) FILTER (opened <= date AND (closed IS NULL OR closed > date)) AS open_orders,
       count(*) FILTER (opened <= date AND (closed IS NULL OR closed > date) AND promised <= date)
           AS overdue_orders
FROM days LEFT JOIN waiting USING (state_code)
GROUP BY ALL
