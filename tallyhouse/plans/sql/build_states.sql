SELECT *,
       if({{finite(area_km2)}} <= 0, population_2017 * 0, population_2017 / {{finite(area_km2)}})
           AS population_density,
       CASE WHEN {{finite(gdp_per_capita_2017)}} >= 50 THEN 'High'
            WHEN {{finite(gdp_per_capita_2017)}} >= 30 THEN 'Upper-Middle'
            WHEN {{finite(gdp_per_capita_2017)}} >= 20 THEN 'Middle'
            ELSE 'Lower-Middle' END AS economic_tier,
       (state_code IN ('SP', 'RJ', 'MG', 'RS', 'PR', 'SC', 'DF'))::INT AS is_major_metro
FROM state_figures
