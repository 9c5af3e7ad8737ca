"""Tests for warehouse publishing, quarantine, strict loads and failure recovery."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans import loads, reports
from tallyhouse.plans.dimensions import build_calendar
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.versions import NotPublishedError
from tallyhouse.warehouse import incremental
from tallyhouse.warehouse.loading import LoadCounts, LoadRefused
from tallyhouse.warehouse.store import Warehouse, query_warehouse
from tallyhouse.warehouse.tables import TABLES
from tallyhouse.warehouse.validation import validate_warehouse, verify_load
from tallyhouse.warehouse.views import regional_performance
from tests.marketplace import make_daily_orders
from tests.support import assert_same_rows, column, rows

VALID_EXPORTS = {
    "state_figures": [("SP", "Upland", "Coast")],
    "raw_customers": [
        ("c", "buyer", 1000, "vale", "SP"),
        ("d", "buyer", 1000, "vale", "SP"),
    ],
    "raw_orders": [
        ("o1", "c", "created", "2017-01-01 10:00:00"),
        ("o2", "d", "created", "2017-01-02 10:00:00"),
    ],
}


@pytest.fixture(scope="module")
def built(spark, odd, tmp_path_factory):
    """Build a warehouse from the dirty exports and return its path and reported load counts."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    return warehouse_dir, [
        LoadCounts(*row)
        for row in rows(loads.build_warehouse(spark, odd, warehouse_dir))
    ]


def test_table_and_quarantine_row_counts_match_load_report(spark, built):
    warehouse_dir, counts = built
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert (
        [count.table_name for count in counts] == warehouse.table_names == list(TABLES)
    )
    for name, _, _, rejected, loaded in counts:
        df = warehouse.table(name)
        assert (df.count(), warehouse.quarantine(name).count()) == (loaded, rejected)
        assert ("created_at" in df.columns) == (name != "dim_geolocation")


def test_quarantine_preserves_unparseable_raw_values(spark, built):
    quarantine_df = Warehouse.open(spark, built[0]).quarantine("fact_orders")
    malformed_rows = quarantine_df.filter(
        "raw.order_purchase_timestamp = 'pending'"
    ).collect()
    assert malformed_rows and all(
        "order_purchase_timestamp" in row.reasons for row in malformed_rows
    )


def test_new_session_can_query_and_validate_warehouse(spark, built):
    session = spark.newSession()
    sql = """SELECT (SELECT count(*) FROM vw_order_analysis) - (SELECT count(*) FROM fact_orders),
                    (SELECT count(*) FROM vw_regional_performance)"""
    assert rows(query_warehouse(session, built[0], sql)) == [(0, 4)]
    statuses = {row[:2]: row[3] for row in rows(validate_warehouse(session, built[0]))}
    assert (
        len(statuses) == 34 and statuses["orphans", "fact_orders.customer_id"] == "PASS"
    )


def test_jobs_can_use_warehouse_as_source(spark, built, odd):
    warehouse_dir, counts = built
    loaded_counts = {count.table_name: count.rows_loaded for count in counts}
    source = Warehouse.open(spark, warehouse_dir).as_exports()
    summary = reports.warehouse_summary(spark, source).first()
    assert summary.total_orders == loaded_counts["fact_orders"]
    assert summary.total_products == loaded_counts["dim_products"]
    assert_same_rows(
        loads.load_orders(spark, source), rows(loads.load_orders(spark, odd))
    )
    assert_same_rows(build_calendar(spark, source), rows(build_calendar(spark, odd)))
    with pytest.raises(FileNotFoundError, match="indicator_feeds"):
        reports.order_analysis_view(spark, source)


def test_verify_load_detects_missing_rows(spark, built, tmp_path):
    warehouse_dir, counts = built
    shutil.copytree(warehouse_dir, tmp_path / "copy")
    next(tmp_path.glob("copy/*/dim_payments/destination=loaded/*.parquet")).unlink()
    with pytest.raises(RuntimeError, match="dim_payments"):
        verify_load(Warehouse.open(spark, str(tmp_path / "copy")), counts)


def test_validation_continues_after_unreadable_tables(spark, odd, tmp_path, caplog):
    loaded_count = loads.load_reviews(spark, odd, str(tmp_path)).count()
    report = rows(validate_warehouse(spark, str(tmp_path)))
    assert len(report) == 34
    assert ("row_count", "dim_reviews", loaded_count, "FAIL") in report
    assert ("duplicates", "dim_reviews.review_id", 0, "PASS") in report
    assert ("range", "fact_orders.delivery_days", None, "FAIL") in report
    assert "fact_orders has not been published" in caplog.text


def test_strict_load_is_atomic_and_partial_load_preserves_other_tables(
    spark, exports, tmp_path
):
    warehouse_dir = str(tmp_path)
    loads.build_warehouse(spark, exports(**VALID_EXPORTS), warehouse_dir, strict=True)
    duplicate_key_source = exports(
        **VALID_EXPORTS | {"raw_orders": [], "raw_sellers": [("s", 1000), ("s", 2000)]}
    )
    with pytest.raises(LoadRefused) as exc_info:
        loads.build_warehouse(spark, duplicate_key_source, warehouse_dir, strict=True)
    assert exc_info.value.rejected == {"dim_sellers": 2}
    assert len(list(tmp_path.iterdir())) == 1

    loads.load_payments(spark, exports(raw_payments=[("o1", 1)]), warehouse_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert [
        warehouse.table(name).count() for name in ("fact_orders", "dim_payments")
    ] == [2, 1]
    regional_df = regional_performance(
        warehouse.table, customer_key="customer_unique_id"
    )
    assert rows(regional_df.select("total_orders", "unique_customers")) == [(2, 1)]


def test_failed_and_interrupted_loads_stay_unpublished_and_can_be_rerun(
    spark, exports, tmp_path
):
    warehouse_dir = str(tmp_path)
    source = exports(raw_payments=[("o1", 1)])
    loads.load_payments(spark, source, warehouse_dir)
    # Delete the marker to simulate a run interrupted just before publishing the version.
    next(tmp_path.glob("*/_PUBLISHED")).unlink()
    corrupt_source = exports(**VALID_EXPORTS)
    Path(corrupt_source, "raw_sellers.parquet").write_text(
        "made up for the test: not Parquet"
    )
    with pytest.raises(Exception, match="raw_sellers"):
        loads.load_customers_and_sellers(spark, corrupt_source, warehouse_dir)
    with pytest.raises(NotPublishedError):
        Warehouse.open(spark, warehouse_dir)
    for _ in range(2):
        assert loads.load_payments(spark, source, warehouse_dir).count() == 1
    assert Warehouse.open(spark, warehouse_dir).table_names == ["dim_payments"]


def test_views_over_exports_can_be_queried_by_name(spark, exports):
    session = spark.newSession()
    source = exports(**VALID_EXPORTS)
    reports.order_analysis_view(session, source)
    reports.regional_performance_view(session, source)
    assert column(session.table("vw_order_analysis"), "region") == ["Coast", "Coast"]
    assert column(session.table("vw_regional_performance"), "total_orders") == [2]


def test_append_skips_existing_orders_and_recovers_from_partial_commit(
    spark, exports, tmp_path
):
    table_path = tmp_path / "orders"

    def append_batch(daily_counts):
        batch_df = Exports(
            spark, exports(raw_orders=make_daily_orders(daily_counts) * 2)
        ).orders
        return incremental.append_orders(
            batch_df.select(*reversed(batch_df.columns)), str(table_path)
        )

    january = date(2017, 1, 5)
    march = date(2017, 3, 5)
    assert append_batch({january: 2, march: 1, "never": 1}) == 4
    before = rows(incremental.read_order_history(spark, str(table_path)))
    january_files = set(table_path.glob("purchase_month=2017-01-01/*.parquet"))
    initial_files = set(table_path.rglob("*.parquet"))

    overlapping = {january: 2, march: 3, date(2017, 4, 1): 1}
    assert append_batch(overlapping) == 3
    # Delete one of the new files to simulate a partial commit.
    max(set(table_path.rglob("*.parquet")) - initial_files).unlink()
    assert [append_batch(overlapping), append_batch(overlapping), append_batch({})] == [
        1,
        0,
        0,
    ]

    after = rows(incremental.read_order_history(spark, str(table_path)))
    assert len(after) == len({row[0] for row in after}) == 7 and set(before) < set(
        after
    )
    assert (
        january_files
        == set(table_path.glob("purchase_month=2017-01-01/*.parquet"))
        != set()
    )


def test_append_excludes_uncommitted_files_from_killed_run(spark, exports, tmp_path):
    orders_df = Exports(
        spark, exports(raw_orders=make_daily_orders({date(2017, 1, 1): 3}))
    ).orders
    # A finished task's output is left here if the application dies before the job commit.
    incremental.append_orders(orders_df, str(tmp_path / "_temporary" / "0" / "task_1"))
    assert incremental.append_orders(orders_df, str(tmp_path)) == 3
    assert incremental.read_order_history(spark, str(tmp_path)).count() == 3


def test_merge_keeps_latest_record_regardless_of_arrival_order(
    spark, exports, tmp_path
):
    def make_batch(*records):
        reviews = [
            {
                "source_row": source_row,
                "review_id": review_id,
                "review_answer_timestamp": answered_at,
            }
            for source_row, review_id, answered_at in records
        ]
        return Exports(spark, exports(raw_reviews=reviews)).reviews

    table_path = str(tmp_path)
    early = "2018-01-01 00:00:00"
    late = "2018-02-01 00:00:00"
    first_df = make_batch((1, "a", late), (2, "b", "pending"), (3, "c", early))
    second_df = make_batch(
        (4, "a", early), (0, "b", early), (6, "c", early), (7, "d", None)
    )
    counts = [
        incremental.merge_reviews(batch_df, table_path)
        for batch_df in (first_df, second_df, first_df)
    ]
    assert counts == [(3, 0), (1, 2), (0, 0)]
    with pytest.raises(PySparkException):
        failing_df = make_batch((8, "e", late)).selectExpr(
            "review_id", "raise_error('stop') AS order_id"
        )
        incremental.merge_reviews(failing_df, table_path)
    stored_df = (
        incremental.get_latest_reviews_table(spark, table_path)
        .read()
        .select("review_id", "source_row")
    )
    assert_same_rows(stored_df, [("a", 1), ("b", 0), ("c", 6), ("d", 7)])


@pytest.mark.parametrize(
    "job", [loads.append_order_delivery, loads.merge_review_delivery]
)
def test_incremental_jobs_add_rows_to_output_table(spark, exports, tmp_path, job):
    for batch_number in (1, 2):
        source = exports(
            raw_orders=[(f"o{batch_number}",)],
            raw_reviews=[(batch_number, f"r{batch_number}")],
        )
        assert job(spark, source, str(tmp_path)).count() == batch_number
