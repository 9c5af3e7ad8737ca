-- Whole-number division takes the share to two decimals exactly, with halves going up.
SELECT order_status, count(*) AS order_count,
       (20000 * count(*) // (SELECT count(*) FROM raw_orders) + 1) // 2 / 100 AS order_pct,
       {{allowed_status(order_status)}}::INT AS is_allowed
FROM raw_orders
GROUP BY order_status
