"""Schemas for all exports. Timestamps are read as strings and parsed by the jobs."""

EXPORT_SCHEMAS = {
    "raw_orders": """
        order_id string, customer_id string, order_status string,
        order_purchase_timestamp string, order_approved_at string,
        order_delivered_carrier_date string, order_delivered_customer_date string,
        order_estimated_delivery_date string""",
    "raw_order_items": """
        order_id string, order_item_id int, product_id string, seller_id string,
        shipping_limit_date string, price double, freight_value double""",
    "raw_payments": """
        order_id string, payment_sequential int, payment_type string,
        payment_installments int, payment_value double""",
    "raw_reviews": """
        source_row bigint, review_id string, order_id string, review_score int,
        review_comment_title string, review_comment_message string,
        review_creation_date string, review_answer_timestamp string""",
    "raw_customers": """
        customer_id string, customer_unique_id string, customer_zip_code_prefix int,
        customer_city string, customer_state string""",
    "raw_sellers": """
        seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string""",
    "raw_products": """
        product_id string, product_category_name string, product_name_lenght double,
        product_description_lenght double, product_photos_qty double, product_weight_g double,
        product_length_cm double, product_height_cm double, product_width_cm double""",
    "raw_geolocation": """
        geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double,
        geolocation_city string, geolocation_state string""",
    "indicator_feeds": """
        series_name string, series_code bigint, frequency string, http_status int, body string""",
    "category_names": "product_category_name string, product_category_name_english string",
    "state_figures": """
        state_code string, state_name string, region string, population_2017 bigint,
        gdp_per_capita_2017 double, internet_penetration_pct double, higher_education_pct double,
        urbanization_rate double, area_km2 double""",
    "public_holidays": "holiday_date date, holiday_name string",
}

# Schemas of the datasets published by the dimension jobs, limited to what a load reads.
PREPARED_SCHEMAS = {
    "orders_with_date": EXPORT_SCHEMAS["raw_orders"],
    "calendar": """
        purchase_date date, weekday int, month int, is_holiday int, holiday_name string,
        is_carnival int, is_weekend int, is_friday int, season string, christmas_season int,
        is_major_event int, is_shopping_holiday int, day_of_month int, is_mid_month int,
        is_last_3_days int, is_day_24_non_december int""",
    "economic_indicators": """
        date date, usd_brl_rate double, selic_rate double, selic_target double,
        ipca_inflation double, usd_brl_change double, usd_brl_volatility double,
        usd_brl_30day_avg double, usd_brl_high int, usd_brl_low int, selic_changed int,
        high_interest_period int""",
    "states": """
        state_code string, state_name string, region string, population_2017 bigint,
        gdp_per_capita_2017 double, internet_penetration_pct double,
        higher_education_pct double, urbanization_rate double, area_km2 double,
        population_density double, economic_tier string, is_major_metro int""",
}

# The marketplace's own exports, excluding lookup tables and external feeds.
RAW_EXPORTS = tuple(name for name in EXPORT_SCHEMAS if name.startswith("raw_"))

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
HANDED_TO_CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASED, APPROVED, HANDED_TO_CARRIER, DELIVERED, ESTIMATED)
PURCHASE_MONTH = "purchase_month"
ITEM_TIMES = ("shipping_limit_date",)
REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")

# Order lifecycle milestones, in their expected sequence.
MILESTONES = {
    "purchase": PURCHASED,
    "approval": APPROVED,
    "carrier": HANDED_TO_CARRIER,
    "delivery": DELIVERED,
}

CATEGORY = "product_category_name"
ADDRESS_POINT = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
