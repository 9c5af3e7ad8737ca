WITH rolling AS {{indicator_rolling_features}}, regimes AS {{indicator_regime_flags}}
SELECT date, usd.value AS usd_brl_rate, rate.value AS selic_rate, target.value AS selic_target,
       prices.value AS ipca_inflation, usd.daily_change AS usd_brl_change,
       usd.volatility_7d AS usd_brl_volatility, usd.mean_30d AS usd_brl_30day_avg,
       usd.is_high AS usd_brl_high, usd.is_low AS usd_brl_low,
       target.is_changed AS selic_changed, target.is_above_median AS high_interest_period
FROM {{period_dates}}
LEFT JOIN (FROM rolling WHERE series_name = 'usd_brl_rate') AS usd USING (date)
LEFT JOIN (FROM rolling WHERE series_name = 'selic_rate') AS rate USING (date)
LEFT JOIN (FROM regimes WHERE series_name = 'selic_target') AS target USING (date)
LEFT JOIN (FROM rolling WHERE series_name = 'ipca_inflation') AS prices USING (date)
