WITH figures AS (
    SELECT state_code, figure, {{finite(cell)}} AS value
    FROM {{build_states}} UNPIVOT INCLUDE NULLS (cell FOR figure IN (
        gdp_per_capita_2017, internet_penetration_pct, higher_education_pct, urbanization_rate,
        population_density
    ))
), fits AS (
    SELECT figure, count(orders_per_100k + value) AS state_count,
           corr(orders_per_100k, value) AS r, regr_slope(orders_per_100k, value) AS b
    FROM figures JOIN {{state_market_penetration}} USING (state_code)
    GROUP BY ALL
)
SELECT figure, state_count, {{finite(r)}} AS correlation, {{finite(b)}} AS slope FROM fits
