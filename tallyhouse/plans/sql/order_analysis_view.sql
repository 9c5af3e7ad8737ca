SELECT order_id, customer_id, order_status, order_purchase_timestamp, purchase_date AS order_date,
       customer_state, customer_city, weekday, month, season, is_holiday, is_weekend,
       is_shopping_holiday, christmas_season, usd_brl_rate, selic_target, usd_brl_volatility,
       region, gdp_per_capita_2017, economic_tier, internet_penetration_pct, delivery_days,
       on_time_delivery
FROM {{parsed_orders}}
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN {{build_calendar}} USING (purchase_date)
LEFT JOIN {{build_economic_indicators}} ON date = purchase_date
LEFT JOIN {{build_states}} ON state_code = customer_state
