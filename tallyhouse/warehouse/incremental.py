"""Incremental loads for tables with too much history for a full refresh."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_start
from tallyhouse.operators.cleaning import (
    conform_columns,
    dedup_keep_first,
    parse_timestamps,
)
from tallyhouse.operators.combining import filter_by_batch_keys
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import (
    EXPORT_SCHEMAS,
    ORDER_TIMES,
    PURCHASED,
    REVIEW_TIMES,
)
from tallyhouse.sources.tables import LOAD_TIME, append_table, literal_table
from tallyhouse.sources.versions import VersionedTable, upsert_by_key

log = logging.getLogger(__name__)

_ORDER_HISTORY_SCHEMA = f"""
    order_id string, customer_id string, order_status string,
    {", ".join(f"{name} timestamp_ntz" for name in ORDER_TIMES)},
    {LOAD_TIME} timestamp, purchase_month date"""

_LATEST_REVIEWS_SCHEMA = """
    review_id string, source_row bigint, order_id string, review_score int,
    review_comment_title string, review_comment_message string,
    review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"""

# Sort key for records with the same review id. Null answer timestamps sort first.
_REVIEW_RECENCY_EXPR = "struct(review_answer_timestamp, source_row)"


class MergeCounts(NamedTuple):
    inserted: int
    updated: int


def read_order_history(spark: SparkSession, table_dir: str) -> DataFrame:
    if not Location(spark, table_dir).exists():
        return literal_table(spark, [], _ORDER_HISTORY_SCHEMA)
    return spark.read.schema(_ORDER_HISTORY_SCHEMA).parquet(table_dir)


def append_orders(batch_df: DataFrame, table_dir: str) -> int:
    """Append new raw orders to a table partitioned by purchase month and return their count.

    The write is append-only, so existing rows keep their load time and other partitions are
    untouched. Existing orders are skipped, so replaying a batch completes an interrupted load and
    is otherwise a no-op. Only ids are read from the target, and they are first semi-joined to the
    batch, so a small batch never shuffles a large table.
    """
    raw = conform_columns(batch_df, EXPORT_SCHEMAS["raw_orders"])
    target_ids = read_order_history(batch_df.sparkSession, table_dir).select("order_id")
    matched_ids = target_ids.join(raw.select("order_id"), "order_id", "left_semi")
    new_orders = dedup_keep_first(raw, ["order_id"], raw.columns).join(
        matched_ids, "order_id", "left_anti"
    )
    month = month_start(F.col(PURCHASED).cast("date"))
    inserts = parse_timestamps(new_orders, ORDER_TIMES).withColumn(
        "purchase_month", month
    )
    appended_count = append_table(inserts, table_dir, ["purchase_month"])
    log.info("Appended %d orders to %s", appended_count, table_dir)
    return appended_count


def get_latest_reviews_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    folder = Location(spark, table_dir)
    return VersionedTable(folder, _LATEST_REVIEWS_SCHEMA, upsert_by_key("review_id"))


def merge_reviews(batch_df: DataFrame, table_dir: str) -> MergeCounts:
    """Upsert a batch of reviews, keeping the latest record for each review id.

    Records are ordered by answer timestamp, with ties broken by source row. Only changed rows are
    written, and they are committed atomically. A stale or replayed batch changes no rows.
    """
    table = get_latest_reviews_table(batch_df.sparkSession, table_dir)
    raw = conform_columns(batch_df, EXPORT_SCHEMAS["raw_reviews"])
    incoming = conform_columns(parse_timestamps(raw, REVIEW_TIMES), table.schema)
    latest = dedup_keep_first(
        incoming, ["review_id"], [F.expr(_REVIEW_RECENCY_EXPR).desc()]
    )
    existing = table.read(
        narrow=lambda df: filter_by_batch_keys(df, incoming, "review_id")
    )
    existing = existing.selectExpr("review_id", f"{_REVIEW_RECENCY_EXPR} AS stored")
    changes = latest.join(existing, "review_id", "left").filter(
        f"stored IS NULL OR {_REVIEW_RECENCY_EXPR} > stored"
    )
    observation = Observation()
    metrics = F.expr("count_if(stored IS NULL) AS inserted"), F.expr(
        "count(stored) AS updated"
    )
    table.write(changes.observe(observation, *metrics).drop("stored"))
    counts = MergeCounts(**observation.get)
    log.info("Inserted %d and updated %d reviews in %s", *counts, table_dir)
    return counts
