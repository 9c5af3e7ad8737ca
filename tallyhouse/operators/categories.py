"""Fill in missing product categories and measure their impact on sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    finite_or_null,
    zero_if_null,
    percentage,
    sum_money,
)
from tallyhouse.sources.schemas import CATEGORY, EXPORT_SCHEMAS
from tallyhouse.sources.tables import literal_table

UNKNOWN_CATEGORY = "unknown"

# Categories in use but missing from the published translation table, with their English names.
EXTRA_CATEGORIES = (
    ("pc_gamer", "pc_gaming"),
    ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_appliances"),
    (UNKNOWN_CATEGORY, UNKNOWN_CATEGORY),
)


def add_missing_categories(
    lookup: DataFrame, extra_categories: Sequence[tuple[str, str]] = EXTRA_CATEGORIES
) -> DataFrame:
    """Append the extra categories that are not already in the lookup table."""
    extra_df = literal_table(
        lookup.sparkSession, extra_categories, EXPORT_SCHEMAS["category_names"]
    )
    return lookup.unionByName(extra_df.join(lookup, CATEGORY, "left_anti"))


def fill_unknown_category(products: DataFrame) -> DataFrame:
    """Replace null categories with "unknown". Empty strings are left unchanged."""
    return products.fillna(UNKNOWN_CATEGORY, subset=[CATEGORY])


def with_category(
    items: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each item's `category`. An inner join drops items with no matching product."""
    joined = items.join(products.select("product_id", CATEGORY), "product_id", how)
    return fill_unknown_category(joined).withColumnRenamed(CATEGORY, "category")


def unknown_category_share(products: DataFrame) -> DataFrame:
    """Return one row: total products, and the count and share with a null or unknown category."""
    counts = fill_unknown_category(products).agg(
        F.count("*").alias("total_products"),
        F.count_if(F.col(CATEGORY) == UNKNOWN_CATEGORY).alias("unknown_products"),
    )
    unknown_pct = F.round(percentage("unknown_products", "total_products"), 2)
    return counts.withColumn("unknown_pct", unknown_pct)


def category_sales_impact(products: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate product counts and sales, excluding freight, by category for the given products.

    Items are pre-aggregated by product so that best-sellers do not skew the join.
    """
    product_sales = items.groupBy("product_id").agg(
        F.count("*").alias("items"),
        sum_money("price").alias("takings"),
        F.sum(finite_or_null("price")).alias("price_total"),
        F.count(finite_or_null("price")).alias("priced_items"),
    )
    return (
        products.join(product_sales, "product_id", "left")
        .groupBy(CATEGORY)
        .agg(
            F.count("*").alias("product_count"),
            zero_if_null(F.sum("items")).alias("items_sold"),
            F.count("items").alias("products_sold"),
            sum_money("takings").alias("revenue"),
            F.try_divide(F.sum("price_total"), F.sum("priced_items")).alias(
                "avg_price"
            ),
        )
    )
