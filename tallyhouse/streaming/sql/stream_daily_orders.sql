SELECT purchase_date, count(*) AS daily_orders,
       (isodow(purchase_date) <= 5 AND holiday_date IS NULL)::INT AS is_business_day
FROM {{parsed_orders}}
LEFT JOIN public_holidays ON holiday_date = purchase_date
WHERE purchase_date NOT NULL
GROUP BY ALL
