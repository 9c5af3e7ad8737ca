SELECT product_id, lookup.*, product.* EXCLUDE (product_id, product_category_name)
FROM raw_products AS product
JOIN {{extended_categories}} AS lookup
  ON lookup.product_category_name = coalesce(product.product_category_name, 'unknown')
