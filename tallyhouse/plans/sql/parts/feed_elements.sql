-- One row per element of every feed that did not fail, or one null row for an empty array.
WITH arrays AS (
    SELECT series_name, series_code, frequency,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', body, NULL) END AS body
    FROM indicator_feeds
    WHERE http_status = 200
), listed AS (
    SELECT * EXCLUDE (body), json_extract(body, '$[*]') AS elements FROM arrays WHERE body NOT NULL
), elements AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS element,
           unnest(range(greatest(len(elements), 1))) AS position
    FROM listed
), parsed AS (
    SELECT *, element ->> 'data' AS data, trim(element ->> 'valor') AS valor,
           if(regexp_full_match(data, '\d\d/\d\d/\d{4}'), try_strptime(data, '%d/%m/%Y'), NULL)
               ::DATE AS date,
           if(regexp_full_match(valor, '[-+.\deE]+'), try_cast(valor AS DOUBLE), NULL) AS value
    FROM elements
)
SELECT *, coalesce({{in_period(date)}} AND isfinite(value), false) AS is_valid
FROM parsed
QUALIFY count(*) FILTER (json_type(element) <> 'OBJECT' OR data NOT NULL AND date IS NULL)
        OVER (PARTITION BY series_name) = 0
