WITH daily AS {{daily_orders}},
periods AS (
    SELECT replace(flag, 'is_', '') AS period, coalesce(sum(orders), 0)::BIGINT AS order_count,
           count(orders) AS day_count, coalesce(avg(orders), 0) AS mean_orders
    FROM {{full_calendar}}
         UNPIVOT (applies FOR flag IN (is_first_3_days, is_day_1, is_mid_month, is_last_3_days))
    LEFT JOIN daily ON date = purchase_date
    WHERE applies = 1
    GROUP BY flag
)
SELECT *, mean_orders - baseline AS difference, 100 * difference / baseline AS difference_pct,
       CASE WHEN difference_pct > 5 THEN 'higher' WHEN difference_pct < -5 THEN 'lower'
            WHEN baseline NOT NULL THEN 'similar' END AS verdict
FROM (SELECT *, (SELECT avg(orders) FROM daily) AS baseline FROM periods)
