WITH calendar AS {{full_calendar}},
features AS (
    SELECT feature, if(applies = 1, purchase_date, NULL) AS date
    FROM (UNPIVOT calendar ON COLUMNS('^is_|christmas') INTO NAME feature VALUE applies)
    UNION ALL
    SELECT season, purchase_date FROM calendar
)
SELECT feature, count(date) AS day_count,
       round(100 * count(date) / (SELECT count(*) FROM calendar), 1) AS day_pct,
       coalesce(list(date ORDER BY date) FILTER (date NOT NULL), []) AS flagged_dates
FROM features
GROUP BY feature
