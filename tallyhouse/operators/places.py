"""ZIP prefix and city operations: customer and seller coverage, coordinates and name resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.geo import great_circle_km, is_valid_coordinate
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.functions.text import fold_text
from tallyhouse.operators.combining import join_aggregate, stored_lookup, union_all
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.ranking import most_frequent
from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.workspace import materialize

ZIP = "zip_code_prefix"

# Metropolitan areas and their ZIP prefix ranges (start inclusive, end exclusive).
METRO_ZIP_RANGES = (
    ("São Paulo", 1000, 20000),
    ("Rio de Janeiro", 20000, 24000),
    ("Belo Horizonte", 30000, 33000),
    ("Curitiba", 80000, 83000),
    ("Porto Alegre", 90000, 95000),
)


def strip_column_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove a prefix from column names, e.g. rename `customer_city` to `city`."""
    return df.toDF(*(name.removeprefix(f"{prefix}_") for name in df.columns))


def union_customers_and_sellers(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Union customers and sellers into a common schema, with `party` identifying the source."""
    parties = union_all(
        strip_column_prefix(table, party).selectExpr(f"'{party}' AS party", "*")
        for party, table in (("customer", customers), ("seller", sellers))
    )
    return parties.withColumnsRenamed(
        {"id": "party_id", "unique_id": "customer_unique_id"}
    )


def zip_summary(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the customer count, seller count and state for each ZIP prefix.

    Uses the most frequent customer state, falling back to the most frequent seller state.
    """
    is_customer = F.col("party") == "customer"
    state_counts = (
        union_customers_and_sellers(customers, sellers)
        .filter(F.col(ZIP).isNotNull())
        .groupBy(ZIP, "state")
        .agg(
            F.count_if(is_customer).alias("customers"),
            F.count_if(~is_customer).alias("sellers"),
        )
    )
    state = F.coalesce(
        most_frequent("state", "customers"), most_frequent("state", "sellers")
    )
    return state_counts.groupBy(ZIP).agg(
        state.alias("state"),
        F.sum("customers").alias("customer_count"),
        F.sum("sellers").alias("seller_count"),
        F.expr("sum(customers + sellers) AS total_entities"),
    )


def metro_coverage(
    zip_stats: DataFrame, zip_ranges: Sequence[tuple[str, int, int]] = METRO_ZIP_RANGES
) -> DataFrame:
    """Count the active ZIP prefixes and customers of a `zip_summary` in each half-open range.

    There are fewer than 100,000 prefixes, so the ranges are exploded to allow an equi-join.
    """
    metros = literal_table(
        zip_stats.sparkSession, zip_ranges, "metro string, first int, beyond int"
    )
    prefixes = metros.selectExpr(
        "metro",
        f"explode_outer(IF(first < beyond, sequence(first, beyond - 1), NULL)) AS {ZIP}",
    )
    return (
        prefixes.join(zip_stats, ZIP, "left")
        .groupBy("metro")
        .agg(
            F.count("customer_count").alias("zip_count"),
            F.expr("coalesce(sum(customer_count), 0) AS customer_count"),
        )
    )


def compute_zip_centres(geolocation: DataFrame) -> DataFrame:
    """Compute the median coordinates of each ZIP prefix's distinct valid points. Runs eagerly.

    Unlike the mean, the median is robust to outliers such as coordinates with the wrong sign.
    """
    points = strip_column_prefix(geolocation, "geolocation").select(ZIP, "lat", "lng")
    valid_points = points.filter(
        F.col(ZIP).isNotNull() & is_valid_coordinate("lat", "lng")
    )
    coordinates = materialize(valid_points.distinct()).unpivot(
        ZIP, ["lat", "lng"], "axis", "degrees"
    )
    medians = exact_quantiles(coordinates, [ZIP, "axis"], "degrees", {"median": 0.5})
    return medians.groupBy(ZIP).agg(
        F.expr("max(median) FILTER (WHERE axis = 'lat') AS lat"),
        F.expr("max(median) FILTER (WHERE axis = 'lng') AS lng"),
        F.max("value_count").alias("point_count"),
    )


def find_outlier_points(geolocation: DataFrame, max_km: float) -> DataFrame:
    """Find points that are invalid or over `max_km` from their ZIP prefix centre. Runs eagerly."""
    centres = compute_zip_centres(geolocation).selectExpr(
        ZIP, "lat AS centre_lat", "lng AS centre_lng"
    )
    lat, lng = F.col("lat"), F.col("lng")

    def is_near_centre(lat: Column, lng: Column) -> Column:
        return great_circle_km(lat, lng, "centre_lat", "centre_lng") <= max_km

    outlier_reason = (
        F.when((lat == 0) & (lng == 0), "placeholder")
        .when(~is_valid_coordinate(lat, lng), "off_globe")
        .when(
            is_near_centre(-lat, lng)
            | is_near_centre(lat, -lng)
            | is_near_centre(-lat, -lng),
            "wrong_sign",
        )
        .when(is_near_centre(lng, lat), "swapped")
        .otherwise("far")
    )
    return (
        strip_column_prefix(geolocation, "geolocation")
        .filter(finite_or_null(lat).isNotNull() & finite_or_null(lng).isNotNull())
        .join(stored_lookup(centres), ZIP, "left")
        .filter(~(is_valid_coordinate(lat, lng) & is_near_centre(lat, lng)))
        .groupBy(ZIP, "lat", "lng", outlier_reason.alias("fault"))
        .agg(F.count("*").alias("row_count"))
    )


def most_frequent_place_by_zip(geolocation: DataFrame) -> DataFrame:
    """Return the most frequent (`state`, `city`) pair per ZIP prefix, counting distinct rows."""
    distinct_rows = (
        strip_column_prefix(geolocation, "geolocation")
        .filter(F.col(ZIP).isNotNull())
        .distinct()
    )
    state_city = F.expr("IF(state IS NULL OR city IS NULL, NULL, struct(state, city))")
    return (
        distinct_rows.groupBy(ZIP, "state", "city")
        .count()
        .groupBy(ZIP)
        .agg(most_frequent(state_city, "count").alias("name"))
        .select(ZIP, "name.*")
    )


def find_state_mismatches(parties: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Find parties whose `state` is not their prefix's most frequent `zip_state`. Runs eagerly."""
    zip_states = (
        strip_column_prefix(geolocation, "geolocation")
        .dropna(subset=[ZIP, "state"])
        .groupBy(ZIP, "state")
        .count()
        .groupBy(ZIP)
        .agg(most_frequent("state", "count").alias("zip_state"))
    )
    return parties.join(stored_lookup(zip_states), ZIP).filter(
        "state IS DISTINCT FROM zip_state"
    )


def build_city_keys(geolocation: DataFrame) -> DataFrame:
    """Count rows and spellings per state and normalized city, and pick the most common spelling."""
    spelling_counts = (
        geolocation.filter("geolocation_city IS NOT NULL")
        .groupBy("geolocation_state", "geolocation_city")
        .count()
    )
    city_key = fold_text("geolocation_city").alias("city_key")
    return spelling_counts.groupBy("geolocation_state", city_key).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("spelling_count"),
        most_frequent("geolocation_city", "count").alias("usual_spelling"),
    )


def _build_alias_edges(geolocation: DataFrame) -> DataFrame:
    """Build an edge from each city key to the smallest key at the same address point.

    This forms a star graph per point, which avoids generating all pairs.
    """
    point_cols = ["lat", "lng", ZIP, "state"]
    has_location = F.col(ZIP).isNotNull() & (
        F.abs(finite_or_null("lat")) + F.abs(finite_or_null("lng")) > 0
    )
    city_points = (
        strip_column_prefix(geolocation, "geolocation")
        .filter(has_location)
        .select(*point_cols, fold_text("city").alias("city_key"))
        .distinct()
    )
    hubs = city_points.groupBy(*point_cols).agg(
        F.min("city_key").alias("hub"), F.count("*").alias("keys")
    )
    return join_aggregate(city_points, hubs.filter("keys > 1"), point_cols).selectExpr(
        "struct(state AS geolocation_state, city_key)",
        "struct(state AS geolocation_state, hub AS city_key)",
    )


def resolve_city_aliases(geolocation: DataFrame) -> DataFrame:
    """Map each state and city key to its alias group's canonical `main_key` and size. Runs eagerly.

    Two keys are aliases if they are linked by a shared address point, directly or transitively.
    """
    named_locations = geolocation.dropna(
        subset=["geolocation_city", "geolocation_state"]
    )
    join_keys = ["geolocation_state", "city_key"]
    components = connected_components(_build_alias_edges(named_locations)).select(
        "node.*", F.col("component.city_key").alias("group_key")
    )
    members = (
        build_city_keys(named_locations)
        .join(components, join_keys, "left")
        .select(
            *join_keys,
            "row_count",
            F.coalesce("group_key", "city_key").alias("group_key"),
        )
    )
    group_cols = ["geolocation_state", "group_key"]
    alias_groups = members.groupBy(*group_cols).agg(
        most_frequent("city_key", "row_count").alias("main_key"),
        F.count("*").alias("group_size"),
    )
    return join_aggregate(members, alias_groups, group_cols).drop("group_key")
