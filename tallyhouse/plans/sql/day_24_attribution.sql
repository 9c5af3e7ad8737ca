SELECT avg(orders) FILTER (month(date) = 12) AS december_mean,
       avg(orders) FILTER (month(date) < 12) AS other_mean,
       december_mean - other_mean AS premium,
       100 * premium / other_mean AS premium_pct,
       CASE WHEN december_mean > 1.5 * other_mean THEN 'strongly'
            WHEN december_mean > 1.2 * other_mean THEN 'moderately'
            WHEN premium NOT NULL THEN 'not' END AS driven_by_december,
       if(december_mean > 1.3 * other_mean, 1, 0) AS separate_feature
FROM {{daily_orders}}
WHERE day(date) = 24
