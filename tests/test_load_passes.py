"""Tests for scans per export and row count accuracy during loads. All data is synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.operators import combining, constraints
from tallyhouse.operators.constraints import ForeignKey, PrimaryKey, enforce_constraints
from tallyhouse.operators.counting import RowCounter
from tallyhouse.plans import loads
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import EXPORT_SCHEMAS
from tallyhouse.sql_statements import sql_statements
from tallyhouse.warehouse import staging
from tallyhouse.warehouse.loading import load_tables
from tests.support import assert_matches_sql, assert_same_rows, with_read_counter, rows

PARENT_ROW_COUNT = 12_000


def test_export_is_scanned_once_for_rows_and_at_most_once_for_keys(
    spark, exports, monkeypatch
):
    monkeypatch.setattr(constraints, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(combining, "MAX_BROADCAST_BYTES", 20_000)
    ids = [(f"k{n}",) for n in range(PARENT_ROW_COUNT)]
    keyed_exports = {
        "raw_customers": ids,
        "raw_sellers": ids,
        "raw_products": ids,
        "raw_orders": [("o", "k1", "created", "2017-01-01 10:00:00")],
        "raw_order_items": [("o", 1, "k1", "k2"), ("o", 2, "k1", "lost")],
    }
    dedup_exports = {
        "raw_geolocation": [(1000, 1.0, 2.0, "vale", "SP")] * 3,
        "raw_reviews": [(1, "r", "o", 5), (2, "r", "o", 4)],
    }
    raw_exports = Exports(
        spark,
        exports(
            state_figures=[("SP", "Upland", "Coast")], **keyed_exports, **dedup_exports
        ),
    )
    read_counters = {
        name: spark.sparkContext.accumulator(0)
        for name in keyed_exports | dedup_exports
    }
    source = {name: raw_exports[name] for name in EXPORT_SCHEMAS}
    source |= {
        name: with_read_counter(raw_exports[name], read_counters[name])
        for name in read_counters
    }
    counts = {row[0]: row[1:] for row in rows(loads.build_warehouse(spark, source))}
    assert counts["dim_order_items"] == (2, 0, 1, 1) and counts["fact_orders"] == (
        1,
        0,
        0,
        1,
    )
    assert counts["dim_geolocation"] == (3, 2, 0, 1) and counts["dim_reviews"] == (
        2,
        1,
        0,
        1,
    )
    scan_counts = {
        name: read_counters[name].value / len(records)
        for name, records in (keyed_exports | dedup_exports).items()
    }
    assert scan_counts == dict.fromkeys(keyed_exports, 2) | dict.fromkeys(
        dedup_exports, 1
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_load_with_large_parent_tables_matches_sql_on_edge_cases(
    spark, request, data, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_LOOKUP_ROWS", -1)
    folder = request.getfixturevalue(data)
    sql = sql_statements()["build_warehouse"]
    assert_matches_sql(loads.build_warehouse(spark, folder), folder, sql)


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_single_scan_finds_null_duplicate_and_orphan_keys(
    spark, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(combining, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = [
        ("a", 1, "b", []),
        ("a", 2, None, []),
        ("b", 1, "a", ["primary_key"]),
        ("b", 1, "lost", ["primary_key", "other"]),
        ("lost", 1, "", ["id", "other"]),
        (None, 1, "a", ["primary_key"]),
        ("a", None, "a", ["primary_key"]),
        *[(None, None, None, ["primary_key"])] * 2,
    ]
    child_df = spark.createDataFrame(
        [row[:3] for row in expected], "id string, n int, other string"
    )
    parent_df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    rules = [
        PrimaryKey(("id", "n")),
        ForeignKey("id", "p", "key"),
        ForeignKey("other", "p", "key"),
    ]
    assert_same_rows(
        enforce_constraints(child_df, rules, lambda _: parent_df, stored={"p"}),
        expected,
    )


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        ("1,0.5\n1,0.5\n,\n,\n1,0,5\n", (5, 2, 1, 2)),
        ("1,0,5\n", (1, 0, 1, 0)),
        ("", (0, 0, 0, 0)),
    ],
)
def test_read_count_includes_malformed_and_duplicate_records(
    spark, tmp_path, records, expected
):
    header = "geolocation_zip_code_prefix,geolocation_lat\n"
    (tmp_path / "raw_geolocation.csv").write_text(header + records)
    (tmp_path / "state_figures.csv").write_text("state_code\n")
    staged = staging.Staging(Exports(spark, str(tmp_path)))
    root = Location(spark, str(tmp_path))
    _, counts = load_tables(staged, ["dim_geolocation"], root / "warehouse")
    assert counts == [("dim_geolocation", *expected)]


def test_row_counter_does_not_double_count_recomputed_partitions(spark):
    counter = RowCounter(spark.range(100, numPartitions=4))
    # A global sort computes each partition twice: once to sample range bounds and once to shuffle.
    assert len(counter.rows.orderBy("id", ascending=False).collect()) == 100
    assert counter.total() == 100
