SELECT count(*) FILTER (customer_count > 0) AS customer_zips,
       min(zip_code_prefix) FILTER (customer_count > 0) AS customer_zip_min,
       max(zip_code_prefix) FILTER (customer_count > 0) AS customer_zip_max,
       count(*) FILTER (seller_count > 0) AS seller_zips,
       min(zip_code_prefix) FILTER (seller_count > 0) AS seller_zip_min,
       max(zip_code_prefix) FILTER (seller_count > 0) AS seller_zip_max,
       count(*) FILTER (seller_count = 0) AS customer_only,
       count(*) FILTER (customer_count = 0) AS seller_only,
       count(*) FILTER (customer_count > 0 AND seller_count > 0) AS shared_zips,
       count(*) AS all_zips
FROM {{zip_summary}}
