WITH counted AS (
    FROM {{key_values(raw_orders)}}
    UNION ALL FROM {{key_values(raw_order_items)}}
    UNION ALL FROM {{key_values(raw_payments)}}
    UNION ALL FROM {{key_values(raw_reviews)}}
    UNION ALL FROM {{key_values(raw_customers)}}
    UNION ALL FROM {{key_values(raw_sellers)}}
    UNION ALL FROM {{key_values(raw_products)}}
    UNION ALL FROM {{key_values(raw_geolocation)}}
    UNION ALL FROM {{key_values(category_names)}}
    UNION ALL FROM {{key_values(state_figures)}}
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS own_values FROM counted
)
SELECT a.name AS from_column, b.name AS to_column, a.own_values AS from_values,
       count(*) AS shared_values, 100 * count(*) / a.own_values AS containment_pct,
       sum(a.n)::BIGINT AS matched_rows, sum(a.n * b.n)::BIGINT AS join_rows,
       if(max(a.n) > 1, 'many', 'one') || '_to_' || if(max(b.n) > 1, 'many', 'one') AS cardinality
FROM sized AS a JOIN sized AS b ON a.value = b.value AND a.owner <> b.owner
GROUP BY a.name, b.name, a.own_values
