"""Tests for the scans, shuffles and broadcasts in job query plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import all_jobs
from tallyhouse.operators import combining
from tallyhouse.period import Period
from tallyhouse.plans import deliveries, loads
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.files import Location
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.workspace import materialize_table
from tallyhouse.streaming import jobs as streams
from tallyhouse.warehouse import incremental
from tallyhouse.warehouse.store import Warehouse
from tests.support import assert_same_rows, column, configured, rows

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, capsys):
    def explain_plan(df) -> str:
        with configured(spark, NO_AUTO_BROADCAST_CONF):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


@pytest.fixture
def job_plan(spark, small_sample, plan):
    return lambda job_name: plan(all_jobs()[job_name](spark, small_sample))


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


def test_payday_lift_study_prunes_columns_and_pushes_down_period_filter(job_plan):
    plan = job_plan("payday_lift_study")
    assert "ReadSchema: struct<order_purchase_timestamp:string>" in plan
    assert "LessThan(order_purchase_timestamp,2018-10-18)" in plan
    assert plan.count("RLIKE") == 1


def test_order_analysis_view_shuffles_orders_once_and_pushes_down_series_filter(
    job_plan,
):
    plan = job_plan("order_analysis_view")
    assert not {"order_date", "customer_state"} & set(get_shuffle_keys(plan))
    assert get_shuffle_keys(plan).count("customer_id") == 2
    assert "In(series_name" in plan


@pytest.mark.parametrize(
    "name",
    [
        "indicator_quality_report",
        "indicator_rolling_features",
        "indicator_regime_flags",
    ],
)
def test_indicator_jobs_shuffle_once_by_series_name(job_plan, name):
    assert get_shuffle_keys(job_plan(name)) == ["series_name"]


@pytest.mark.parametrize(
    "lookup", [combining.broadcast_lookup, combining.stored_lookup]
)
@pytest.mark.parametrize(("size", "is_broadcast"), [(30, True), (2_000_000, False)])
def test_lookup_is_broadcast_only_when_small(spark, plan, lookup, size, is_broadcast):
    joined_df = spark.range(10).join(lookup(spark.range(size)), "id")
    assert ("BroadcastExchange" in plan(joined_df)) == is_broadcast


def test_lookup_with_few_wide_rows_is_not_broadcast(spark, plan):
    wide_df = spark.range(40).selectExpr(
        "id", "array(struct(repeat('x', 1000000))) AS notes"
    )
    joined_df = spark.range(10).join(combining.stored_lookup(wide_df), "id")
    assert "BroadcastExchange" not in plan(joined_df)


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(combining, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(9000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 0, id % 500), 7) AS key"
    )
    counts_df = df.groupBy("key").count().filter("key != 1")
    with configured(
        spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = combining.join_salted(
            df, counts_df, "key", "count", F.col("id"), "left"
        )
        assert_same_rows(joined_df, rows(df.join(counts_df, "key", "left")))
        assert len(set(column(joined_df.filter("key = 0"), F.spark_partition_id()))) > 1


def test_releasing_materialized_table_deletes_its_files(spark):
    materialized = materialize_table(spark.range(3))
    files = [Location(spark, file) for file in materialized.table.inputFiles()]
    materialized.release()
    assert materialized.rows == 3 and files and not any(file.exists() for file in files)


def test_single_month_job_prunes_partitions(spark, small_sample, tmp_path, plan):
    orders_df = loads.load_orders(spark, small_sample, str(tmp_path))
    march = Period.parse("2018-03-02..2018-03-31")
    source = Warehouse.open(spark, str(tmp_path)).as_exports()
    scan_plan = plan(Exports(spark, source).orders_in(march))
    assert re.search(r"PartitionFilters: .*purchase_month#\d+ >= 2018-03-01", scan_plan)
    job = deliveries.delivery_stage_durations
    assert (expected := rows(job(spark, {"raw_orders": orders_df}, period=march)))
    assert_same_rows(job(spark, source, period=march), expected)


@pytest.fixture
def batch_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every batch written to a versioned table."""
    plans, original_write = [], VersionedTable.write

    def capture_plan_and_write(table, batch, *args):
        with configured(batch.sparkSession, NO_AUTO_BROADCAST_CONF):
            plans.append(
                batch.select("*")._jdf.queryExecution().executedPlan().toString()
            )
        original_write(table, batch, *args)

    monkeypatch.setattr(VersionedTable, "write", capture_plan_and_write)
    return plans


def has_semi_join_at_scan(plan: str, join_key: str) -> bool:
    """Check that only projections and filters separate a broadcast semi join from its scan."""
    join_pattern = rf"BroadcastHashJoin \[{join_key}#.*LeftSemi.*\n"
    return bool(
        re.search(rf"{join_pattern}(.*- (Project|Filter) .*\n)*.*- FileScan", plan)
    )


def test_merge_reviews_prefilters_existing_rows(spark, exports, tmp_path, batch_plans):
    for batch_id in range(3):
        batch_df = Exports(
            spark, exports(raw_reviews=[(batch_id, f"r{batch_id}")])
        ).reviews
        incremental.merge_reviews(batch_df, str(tmp_path))
    assert has_semi_join_at_scan(batch_plans[-1], "review_id")


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (streams.stream_order_load, ["customer_id"]),
        (streams.stream_category_revenue, ["order_id", "product_id"]),
    ],
)
def test_small_batch_avoids_full_static_table_shuffle(
    spark, small_sample, batch_plans, job, keys
):
    job(spark, small_sample)
    assert all(has_semi_join_at_scan(batch_plans[0], key) for key in keys)


def test_append_only_table_is_compacted(spark, tmp_path):
    table = VersionedTable(
        Location(spark, str(tmp_path)), "id bigint", snapshot_every=4
    )
    for batch_id in range(100):
        table.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert sorted(column(table.read(), "id")) == list(range(100))
    # The 100 batches compact into four directories holding 64, 16, 16 and 4 batches.
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 4
