WITH parts AS (
    SELECT year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
           day_of_month, weekday
    FROM {{orders_with_calendar}}
)
SELECT calendar_part, part_value, count(*) AS order_count
FROM (UNPIVOT parts ON COLUMNS(*) INTO NAME calendar_part VALUE part_value)
GROUP BY ALL
