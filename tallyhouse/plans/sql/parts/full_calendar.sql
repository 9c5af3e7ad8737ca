SELECT date AS purchase_date,
       (isodow(date) - 1)::INT AS weekday,
       month(date)::INT AS month,
       (holiday_date IS NOT NULL)::INT AS is_holiday,
       holiday_name,
       coalesce(holiday_name ILIKE '%carnival%', false)::INT AS is_carnival,
       (dayname(date) IN ('Saturday', 'Sunday'))::INT AS is_weekend,
       (dayname(date) = 'Friday')::INT AS is_friday,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Summer' WHEN month(date) <= 5 THEN 'Autumn'
            WHEN month(date) <= 8 THEN 'Winter' ELSE 'Spring' END AS season,
       (month(date) = 12)::INT AS christmas_season,
       (date BETWEEN '2018-06-14' AND '2018-07-15' OR date = '2018-10-07')::INT AS is_major_event,
       (strftime(date, '%m-%d') = '12-25'
        OR month(date) = 11 AND dayname(date) = 'Friday' AND day(date) BETWEEN 22 AND 28
        OR month(date) IN (5, 8) AND dayname(date) = 'Sunday' AND day(date) BETWEEN 8 AND 14
       )::INT AS is_shopping_holiday,
       day(date)::INT AS day_of_month,
       (day(date) IN (14, 15, 16))::INT AS is_mid_month,
       (month(date + 3) <> month(date))::INT AS is_last_3_days,
       (day(date) = 24 AND month(date) <> 12)::INT AS is_day_24_non_december,
       (day(date) <= 3)::INT AS is_first_3_days,
       (day(date) = 1)::INT AS is_day_1,
       (month(date) = 2 AND day(date) <= 14 OR month(date) = 8 AND day(date) <= 7)::INT
           AS is_back_to_school
FROM {{period_dates}}
LEFT JOIN public_holidays ON holiday_date = date
