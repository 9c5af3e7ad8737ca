WITH used AS {{period_orders}}
SELECT *, order_count / month_count AS mean_orders
FROM (
    SELECT day(purchase_date)::INT AS day_of_month, count(*) AS order_count,
           (SELECT count(DISTINCT month_start) FROM used) AS month_count
    FROM used
    GROUP BY day_of_month
)
