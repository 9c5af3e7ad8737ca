SELECT purchase_date, count(*) AS daily_orders, weekday, month, day_of_month, is_holiday,
       is_weekend, is_mid_month, is_last_3_days,
       if(is_holiday + is_weekend = 0, 1, 0) AS is_business_day
FROM {{orders_with_calendar}}
WHERE purchase_date NOT NULL
GROUP BY ALL
