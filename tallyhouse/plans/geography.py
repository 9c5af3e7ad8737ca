"""Geographic analysis jobs for customers, sellers and geolocation data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import is_valid_coordinate
from tallyhouse.models.zones import cluster_points
from tallyhouse.operators import keysets, places
from tallyhouse.operators.places import ZIP, strip_column_prefix
from tallyhouse.operators.ranking import top_rows
from tallyhouse.sources.exports import Exports, Source


def _read_party_locations(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Return customer and seller DataFrames, each with `zip`, `state` and `city` columns."""
    exports = Exports(spark, source)
    return [
        strip_column_prefix(df, party).selectExpr(f"{ZIP} AS zip", "state", "city")
        for party, df in (("customer", exports.customers), ("seller", exports.sellers))
    ]


def zip_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer and seller counts and the most frequent state for each ZIP prefix."""
    exports = Exports(spark, source)
    return places.zip_summary(exports.customers, exports.sellers)


def top_zips(spark: SparkSession, source: Source, *, k: int = 15) -> DataFrame:
    """Return the top `k` ZIP prefixes by combined customer and seller count."""
    summary = zip_summary(spark, source)
    return top_rows(summary, [F.desc("total_entities"), ZIP], k).select(
        "place", *summary.columns
    )


def metro_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count active ZIP prefixes and customers in each major metropolitan area."""
    return places.metro_coverage(zip_summary(spark, source))


def zip_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the overlap between customer and seller ZIP prefixes."""
    return keysets.key_overlap(*_read_party_locations(spark, source), "zip").selectExpr(
        "left_keys AS customer_zips",
        "left_min AS customer_zip_min",
        "left_max AS customer_zip_max",
        "right_keys AS seller_zips",
        "right_min AS seller_zip_min",
        "right_max AS seller_zip_max",
        "left_only AS customer_only",
        "right_only AS seller_only",
        "shared_keys AS shared_zips",
        "all_keys AS all_zips",
    )


def combined_place_domain(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct ZIP prefixes, states and cities across customers and sellers."""
    domain = keysets.combined_domain(*_read_party_locations(spark, source))
    return domain.withColumnRenamed("value", "place_value")


def zip_location_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Build a location lookup with one row per ZIP prefix, so joins do not fan out."""
    points = Exports(spark, source).geolocation
    return (
        places.most_frequent_place_by_zip(points)
        .join(places.compute_zip_centres(points), ZIP, "left")
        .fillna(0, subset=["point_count"])
        .select(ZIP, "lat", "lng", "point_count", "state", "city")
    )


def stray_address_points(
    spark: SparkSession, source: Source, *, max_km: int = 100
) -> DataFrame:
    """List geolocation outliers, with the likely cause in the `fault` column."""
    return places.find_outlier_points(Exports(spark, source).geolocation, max_km)


def zip_state_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """List customers and sellers whose state is missing or does not match their ZIP prefix."""
    exports = Exports(spark, source)
    parties = places.union_customers_and_sellers(exports.customers, exports.sellers)
    mismatches = places.find_state_mismatches(parties, exports.geolocation)
    return mismatches.select("party", "party_id", ZIP, "state", "zip_state")


def approx_heavy_zips(
    spark: SparkSession, source: Source, *, one_in: int = 500
) -> DataFrame:
    """Find skewed join keys: ZIP prefixes with at least 1 / `one_in` of the geolocation rows.

    Counts are exact. With fewer than 100,000 prefixes, a task's partial aggregate is barely larger
    than a sketch would be.
    """
    points = strip_column_prefix(Exports(spark, source).geolocation, "geolocation")
    counts = (
        points.dropna(subset=ZIP).groupBy(ZIP).agg(F.count("*").alias("approx_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("approx_rows")).scalar()
    )
    return with_total.filter(F.col("approx_rows") * one_in >= F.col("total_rows"))


def city_name_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Build case- and accent-insensitive city keys, with the most frequent spelling of each."""
    return places.build_city_keys(Exports(spark, source).geolocation)


def city_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a canonical name to city spellings that share geolocation points."""
    return places.resolve_city_aliases(Exports(spark, source).geolocation)


def delivery_zone_clusters(
    spark: SparkSession, source: Source, *, zones: int = 50, seed: int = 0
) -> DataFrame:
    """Cluster geolocation points into zones, coarser than ZIP prefixes and finer than states."""
    points = strip_column_prefix(Exports(spark, source).geolocation, "geolocation")
    valid_points = points.filter(is_valid_coordinate("lat", "lng")).select("lat", "lng")
    return cluster_points(valid_points.distinct(), zones, seed)
