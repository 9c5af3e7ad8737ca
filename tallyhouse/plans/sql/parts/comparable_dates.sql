-- Every date with the period's others that fall on its weekday within four weeks.
SELECT a.date, b.date AS other
FROM {{period_dates}} AS a JOIN {{period_dates}} AS b ON abs(a.date - b.date) IN (7, 14, 21, 28)
