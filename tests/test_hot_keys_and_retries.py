"""Tests for data skew (one key holds a third of the rows) and retries after mid-task failures."""

from __future__ import annotations

import random
import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.catalog import all_jobs
from tallyhouse.operators import combining
from tallyhouse.operators.cleaning import dedup_reviews
from tallyhouse.operators.combining import join_aggregate
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import append_table
from tallyhouse.sources.workspace import materialize_with_metrics
from tallyhouse.sql_statements import sql_statements
from tallyhouse.warehouse.loading import load_tables
from tallyhouse.warehouse.staging import Staging
from tests.marketplace import write_exports, write_table
from tests.support import assert_matches_sql, configured

ROWS, FILES = 24_000, 4
CATEGORIES = ("lamps", "rugs", "mugs")

# Make Spark treat these small tables as large ones: no automatic broadcasts, no coalescing into
# a single task, and a hot key's partition exceeds the AQE skew threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    """Write skewed multi-file exports where each foreign key has one value in a third of rows."""
    rng = random.Random(9)
    folder = tmp_path_factory.mktemp("lopsided")

    def skewed_key(prefix: str) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(ROWS)}"

    def random_timestamp() -> str:
        return f"2017-{rng.randint(1, 12):02}-{rng.randint(1, 28):02} 10:00:00"

    def random_amount() -> float:
        return rng.randrange(100_000) / 100

    row_factories = {
        "raw_orders": lambda n: (
            f"o{n}",
            skewed_key("c"),
            "delivered",
            random_timestamp(),
            None,
            None,
            random_timestamp(),
        ),
        "raw_order_items": lambda n: (
            skewed_key("o"),
            n,
            skewed_key("p"),
            skewed_key("s"),
            None,
            random_amount(),
            random_amount(),
        ),
        "raw_payments": lambda n: (skewed_key("o"), n, "card", 1, random_amount()),
        "raw_reviews": lambda n: (
            n,
            skewed_key("r"),
            skewed_key("o"),
            rng.randint(1, 5),
        ),
        "raw_customers": lambda n: (
            f"c{n}",
            skewed_key("b"),
            1000,
            "vale",
            rng.choice(("SP", "RJ")),
        ),
        "raw_products": lambda n: (f"p{n}", rng.choice(CATEGORIES)),
    }
    for export, make_row in row_factories.items():
        for part in range(FILES):
            records = [make_row(row_index) for row_index in range(part, ROWS, FILES)]
            write_table(
                folder / f"{export}.parquet" / f"{part}.parquet", export, records
            )
    category_names = [(name, name) for name in CATEGORIES]
    return write_exports(
        folder, state_figures=[("SP", "Upland", "Coast")], category_names=category_names
    )


def get_executed_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "monthly_sales_trend",
        "order_analysis_view",
        "payment_method_mix",
        "repeat_buyer_cohorts",
        "repeated_review_audit",
    ],
)
def test_joins_split_skewed_partitions_without_losing_rows(
    spark, lopsided, name, capsys
):
    with configured(spark, LARGE_SCALE_CONF):
        result_df = all_jobs()[name](spark, lopsided)
        assert_matches_sql(result_df, lopsided, sql_statements()[name])
    assert "skew=true" in get_executed_plan(result_df, capsys)


def test_foreign_key_checks_use_skew_join_for_each_hot_key(
    spark, lopsided, capsys, monkeypatch
):
    # The states lookup stays under the broadcast threshold, but customers and products exceed it.
    monkeypatch.setattr(combining, "MAX_BROADCAST_BYTES", 20_000)
    with configured(spark, LARGE_SCALE_CONF):
        result_df = all_jobs()["constraint_violations"](spark, lopsided)
        assert_matches_sql(
            result_df, lopsided, sql_statements()["constraint_violations"]
        )
    skew_join_keys = re.findall(
        r"skew=true\) \[coalesce\((\w+)#", get_executed_plan(result_df, capsys)
    )
    assert {"customer_id", "product_id"} <= set(skew_join_keys)


def test_join_aggregate_splits_skewed_partitions(spark, lopsided, capsys):
    items_df = Exports(spark, lopsided).items
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = join_aggregate(
            items_df, items_df.groupBy("order_id").count(), ["order_id"]
        )
        assert len(joined_df.collect()) == ROWS
    assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_dedup_reviews_applies_window_group_limit_before_shuffle(
    spark, lopsided, capsys
):
    plan = get_executed_plan(dedup_reviews(Exports(spark, lopsided).reviews), capsys)
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.fixture
def dying_payments(spark):
    """Return 100 payments from two tasks that each fail partway through their first attempt."""

    def fail_on_first_attempt(row_id):
        if row_id % 50 == 40 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return row_id

    sequence_col = F.udf(fail_on_first_attempt, "int")("id").alias("payment_sequential")
    keys_df = spark.range(100, numPartitions=2).select(
        F.lit("o").alias("order_id"), sequence_col
    )
    return keys_df.selectExpr(
        "*",
        "'card' AS payment_type",
        "1 AS payment_installments",
        "1D AS payment_value",
    )


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, dying_payments, tmp_path
):
    materialized_df, metrics = materialize_with_metrics(dying_payments)
    assert materialized_df.count() == metrics["rows"] == 100

    table_path = str(tmp_path / "appended")
    assert (
        append_table(dying_payments, table_path)
        == spark.read.parquet(table_path).count()
        == 100
    )

    staging = Staging(Exports(spark, {"raw_payments": dying_payments}))
    root = Location(spark, str(tmp_path))
    warehouse, counts = load_tables(staging, ["dim_payments"], root / "warehouse")
    assert counts == [("dim_payments", 100, 0, 0, 100)]
    assert warehouse.table("dim_payments").count() == 100
