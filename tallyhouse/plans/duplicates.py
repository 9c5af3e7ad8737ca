"""Jobs that profile duplicate geolocation and review records before deduplication."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import duplicates
from tallyhouse.operators.combining import join_aggregate
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.schemas import ADDRESS_POINT
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

_PLACE_COLUMNS = ("geolocation_city", "geolocation_state")


def geolocation_duplicate_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count exact duplicates and key conflicts in geolocation data, and recommend a primary key."""
    return duplicates.duplicate_profile(
        Exports(spark, source).geolocation, ADDRESS_POINT
    )


def geolocation_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List geolocation rows with conflicting values for the same key, excluding exact duplicates."""
    return duplicates.key_conflict_rows(
        Exports(spark, source).geolocation, ADDRESS_POINT
    )


def _describe_example_points(
    geolocation: DataFrame, classified: DataFrame
) -> DataFrame:
    """Select example keys first, then collect city and state spellings for only those keys."""
    examples = duplicates.duplicate_examples(classified, ADDRESS_POINT)
    column_aliases = zip(_PLACE_COLUMNS, ("cities", "states"))
    return (
        geolocation.join(F.broadcast(examples), list(ADDRESS_POINT))
        .groupBy(*examples.columns)
        .agg(
            *(
                F.sort_array(F.collect_set(column)).alias(name)
                for column, name in column_aliases
            )
        )
        .select(
            *ADDRESS_POINT, "row_count", "cities", "states", "duplicate_class", "place"
        )
    )


def geolocation_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Classify duplicate geolocation groups as exact duplicates, spelling variants or conflicts."""
    geolocation = Exports(spark, source).geolocation
    groups = duplicates.describe_duplicates(geolocation, ADDRESS_POINT, *_PLACE_COLUMNS)
    return groups.withColumnsRenamed({"names": "cities", "regions": "states"})


def geolocation_duplicate_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count redundant geolocation rows by class, flag which are safe to drop, and log examples."""
    geolocation = Exports(spark, source).geolocation
    groups = materialize(
        duplicates.classify_duplicates(geolocation, ADDRESS_POINT, *_PLACE_COLUMNS)
    )
    for example in _describe_example_points(geolocation, groups).collect():
        log.info("Example of a repeated point: %s", example.asDict())
    return duplicates.duplicate_class_summary(groups)


def geolocation_duplicate_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Return example geolocation keys for each duplicate class, with city and state spellings."""
    geolocation = Exports(spark, source).geolocation
    return _describe_example_points(
        geolocation,
        duplicates.classify_duplicates(geolocation, ADDRESS_POINT, *_PLACE_COLUMNS),
    )


def repeated_review_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how records with the same review ID differ, and which one a load keeps.

    Duplicates are found from the ID column alone, so comments are compared only for those IDs.
    """
    reviews = Exports(spark, source).reviews
    duplicate_ids = reviews.groupBy("review_id").count().filter("count > 1")
    return (
        join_aggregate(reviews, duplicate_ids, ["review_id"], "left_semi")
        .groupBy("review_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("review_score").alias("score_count"),
            F.count_distinct("review_comment_message").alias("message_count"),
            F.count_distinct("review_creation_date").alias("creation_date_count"),
            F.min("source_row").alias("kept_source_row"),
            F.min_by("order_id", "source_row").alias("kept_order_id"),
        )
    )


def shared_review_order_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders that are connected, directly or transitively, by shared review IDs."""
    reviews = Exports(spark, source).reviews.select("review_id", "order_id").dropna()
    # Link each order to the review's minimum order ID, forming a star graph instead of all pairs.
    hubs = reviews.groupBy("review_id").agg(
        F.min("order_id").alias("hub"), F.max("order_id").alias("last")
    )
    edges = join_aggregate(reviews, hubs.filter("hub != last"), ["review_id"])
    order_components = connected_components(edges.select("order_id", "hub")).toDF(
        "order_id", "component"
    )
    component_stats = (
        reviews.join(order_components, "order_id")
        .groupBy("component")
        .agg(
            F.min("order_id").alias("group_id"),
            F.count_distinct("order_id").alias("group_orders"),
            F.count_distinct("review_id").alias("group_reviews"),
        )
    )
    return join_aggregate(order_components, component_stats, ["component"]).drop(
        "component"
    )
