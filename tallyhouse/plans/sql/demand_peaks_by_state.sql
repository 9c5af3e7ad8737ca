WITH daily AS (
    SELECT customer_state, purchase_date, count(*) AS daily_orders
    FROM {{period_orders}} JOIN raw_customers USING (customer_id)
    WHERE customer_state IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, median(coalesce(o.daily_orders, 0)) AS usual_orders
    FROM daily AS d
    JOIN {{comparable_dates}} AS c ON c.date = d.purchase_date
    LEFT JOIN daily AS o ON o.customer_state = d.customer_state AND o.purchase_date = c.other
    GROUP BY ALL
)
SELECT compared.*, 2 * (sqrt(daily_orders + 0.375) - sqrt(usual_orders + 0.375)) AS score,
       CASE WHEN is_shopping_holiday = 1 THEN 'shopping holiday'
            WHEN is_holiday = 1 THEN 'holiday'
            WHEN day_of_month = 24 THEN 'day 24'
            WHEN is_major_event = 1 THEN 'major event' END AS occasion
FROM compared JOIN {{build_calendar}} USING (purchase_date)
WHERE daily_orders >= 1.5 * usual_orders AND score >= 4
