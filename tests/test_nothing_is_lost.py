"""Check for silent data loss, silent changes and missing reports, using simulated failures."""

from __future__ import annotations

import gzip
import logging
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.operators.checks import check_not_null, run_checks
from tallyhouse.operators.constraints import ForeignKey, enforce_constraints
from tallyhouse.plans import (
    audits,
    dimensions,
    duplicates,
    indicators,
    loads,
    profiles,
    sales,
)
from tallyhouse.sources.csv_files import CsvDataset, read_csv
from tallyhouse.warehouse import loading
from tallyhouse.warehouse.store import Warehouse
from tests.marketplace import feed, make_daily_orders
from tests.support import assert_same_rows, column, rows
from tests.test_warehouse import VALID_EXPORTS


@pytest.fixture(autouse=True)
def all_messages(caplog):
    caplog.set_level(logging.INFO, "tallyhouse")


def test_every_json_series_is_read_with_or_without_a_catalogue(spark, tmp_path):
    (folder := tmp_path / "indicator_feeds").mkdir()
    for name in ("usd_brl_rate", "coffee"):
        (folder / f"{name}.json").write_text('[{"data": "02/01/2017", "valor": "3"}]')

    def read_series():
        observations_df = indicators.indicator_observations(spark, str(tmp_path))
        return observations_df["series_name", "series_code", "frequency"]

    assert_same_rows(
        read_series(), [("usd_brl_rate", 1, "daily"), ("coffee", None, "irregular")]
    )
    (folder / "catalogue.csv").write_text(
        "series_name,series_code,frequency\ncoffee,7,monthly\n"
    )
    assert_same_rows(
        read_series(), [("usd_brl_rate", None, "irregular"), ("coffee", 7, "monthly")]
    )


def test_all_skipped_series_are_reported(spark, exports, tmp_path, caplog):
    failed_feeds = [(f"down_{n}", n, "daily", 503, None) for n in range(45)]
    source = exports(
        indicator_feeds=failed_feeds + [feed(f"bare_{n}", "daily") for n in range(5)]
    )
    assert indicators.indicator_observations(spark, source, str(tmp_path)).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/skipped_series/v*").distinct().count() == 50
    assert (
        "Skipped 45 failed series" in caplog.text
        and "Skipped 5 empty series" in caplog.text
    )


def test_dataset_inventory_lists_every_entry_in_landing_folder(spark, tmp_path):
    for name in ("a.csv", "B.CSV", "orders.2018/1.csv", "x.csv", "x/1.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("n\n1\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"n\n1\n"))
    inventory = rows(
        profiles.dataset_inventory(spark, str(tmp_path))["dataset", "row_count"]
    )
    assert inventory == [
        *((n, 1) for n in ("B", "a", "c", "orders.2018", "x", "x.csv")),
        ("TOTAL", 6),
    ]


def test_published_dataset_is_readable_by_name(spark, exports, tmp_path):
    source = exports(raw_orders=make_daily_orders({date(2017, 1, 1): 3}))
    for _ in range(2):
        dimensions.export_orders_with_date(spark, source, str(tmp_path))
    assert read_csv(spark, str(tmp_path / "orders_with_date")).count() == 3
    assert column(profiles.dataset_inventory(spark, str(tmp_path)), "row_count") == [
        3,
        3,
    ]
    (tmp_path / "bare").mkdir()
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        read_csv(spark, str(tmp_path / "bare"), "n int")


def test_multiline_csv_leaves_other_files_splittable(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("note\none\n")
    (tmp_path / "broken.csv").write_text('note\n"two\nlines"\n')
    layouts = CsvDataset(spark, str(tmp_path)).layouts
    assert {Path(*layout.paths).stem: layout.spans_lines for layout in layouts} == {
        "plain": False,
        "broken": True,
    }


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, caplog):
    malformed = ['o,1,"12,50"', "o,2,12,50", "o,3"]
    lines = [
        "order_id,payment_sequential,payment_value",
        "o,1,12.5",
        "o,4,NA",
        *malformed,
    ]
    (tmp_path / "raw_payments.csv").write_text("\n".join(lines))
    loaded_df = loads.load_payments(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        loaded_df["payment_sequential", "payment_value"], [(1, 12.5), (4, None)]
    )
    quarantine_df = Warehouse.open(spark, str(tmp_path / "out")).quarantine(
        "dim_payments"
    )
    assert_same_rows(
        quarantine_df["raw_record", "reasons"], [(r, ["malformed"]) for r in malformed]
    )
    assert "has 3 malformed records" in caplog.text
    assert (
        "dim_payments: read 5, removed 0 repeats, rejected 3, loaded 2" in caplog.text
    )
    with pytest.raises(Exception, match="Malformed record"):
        read_csv(
            spark, str(tmp_path / "raw_payments.csv"), "payment_value double"
        ).count()


@pytest.mark.parametrize("job", [profiles.payment_summary, sales.payment_method_mix])
def test_amount_overflow_fails_the_job(spark, exports, job):
    with pytest.raises(Exception, match="Too large"):
        job(
            spark, exports(**VALID_EXPORTS, raw_payments=[("o1", 1, "card", 1, 1e19)])
        ).collect()


def test_duplicate_parent_keys_do_not_fan_out_child_rows(
    spark, exports, tmp_path, caplog
):
    duplicate_parents_df = spark.range(1).union(spark.range(1))
    checked_df = enforce_constraints(
        spark.range(2), [ForeignKey("id", "p", "id")], lambda _: duplicate_parents_df
    )
    assert_same_rows(checked_df, [(0, []), (1, ["id"])])

    customers = [
        *VALID_EXPORTS["raw_customers"],
        ("d", "buyer", 1000, "vale", "unknown state"),
    ]
    loads.build_warehouse(
        spark, exports(**VALID_EXPORTS | {"raw_customers": customers}), str(tmp_path)
    )
    warehouse = Warehouse.open(spark, str(tmp_path))
    assert column(warehouse.table("vw_order_analysis"), "order_id") == ["o1"]
    reasons = column(warehouse.quarantine("dim_customers"), "reasons")
    assert sorted(reasons) == [["primary_key"], ["primary_key", "customer_state"]]
    for metric in (
        "mean_delivery_days",
        "on_time_rate",
        "null_categories_replaced = 0",
    ):
        assert metric in caplog.text


def test_failed_verification_prevents_publishing(spark, exports, tmp_path, monkeypatch):
    loads.load_payments(spark, exports(raw_payments=[("earlier", 1)]), str(tmp_path))
    original_write_table = loading.write_table

    def write_then_delete_payments_file(checked_df, folder, *args):
        metrics = original_write_table(checked_df, folder, *args)
        if folder.name == "dim_payments":
            next(Path(folder.path).rglob("*.parquet")).unlink()
        return metrics

    monkeypatch.setattr(loading, "write_table", write_then_delete_payments_file)
    with pytest.raises(RuntimeError, match="dim_payments"):
        loads.build_warehouse(
            spark, exports(**VALID_EXPORTS, raw_payments=[("o1", 1)]), str(tmp_path)
        )
    published_warehouse = Warehouse.open(spark, str(tmp_path))
    assert published_warehouse.table_names == ["dim_payments"]
    assert column(published_warehouse.table("dim_payments"), "order_id") == ["earlier"]


def test_refresh_completes_report_despite_corrupt_table(
    spark, exports, tmp_path, monkeypatch
):
    def corrupt_payments_file(_):
        next(tmp_path.glob("*/dim_payments/*/*.parquet")).write_text("not Parquet")

    monkeypatch.setattr(Warehouse, "register", corrupt_payments_file)
    source = exports(**VALID_EXPORTS, raw_payments=[("o1", 1)])
    report_df = loads.refresh_and_validate_warehouse(spark, source, str(tmp_path))
    unevaluated_df = report_df.filter("observed IS NULL")["subject", "status"]
    assert report_df.count() == 34
    assert_same_rows(
        unevaluated_df, [("dim_payments", "FAIL"), ("dim_payments.order_id", "FAIL")]
    )


def test_missing_export_affects_only_its_own_checks(spark, exports):
    source = exports(
        **VALID_EXPORTS, raw_order_items=[("o1", 1), ("lost", 1), ("lost", 2)]
    )
    Path(source, "raw_payments.parquet").unlink()
    report = {row[:2]: row[2:] for row in rows(audits.validation_report(spark, source))}
    unevaluated = {
        subject for (_, subject), (observed, _) in report.items() if observed is None
    }
    assert unevaluated == {"dim_payments", "dim_payments.order_id"}
    assert report["orphans", "dim_order_items.order_id"] == (2, "FAIL")
    assert report["orphans", "dim_reviews.order_id"] == (0, "PASS")


def test_cluster_failure_is_raised_and_not_reported_as_bad_data(spark):
    failing_df = spark.range(1).selectExpr("int(raise_error('executor lost')) AS id")
    with pytest.raises(Exception, match="executor lost"):
        run_checks(spark, lambda _: failing_df, [check_not_null("table", "id")])


def test_logs_missing_dimension_values_and_sample_duplicates(spark, exports, caplog):
    points = [(1000, 1.0, 2.0, city, "SP") for city in ("Itá", "ita")]
    source = exports(
        **VALID_EXPORTS,
        raw_geolocation=points,
        indicator_feeds=[feed("selic_rate", "daily")],
    )
    dimensions.build_states(spark, source)
    dimensions.build_economic_indicators(spark, source)
    duplicates.geolocation_duplicate_summary(spark, source)
    assert "states.area_km2 lacks 1 values" in caplog.text
    assert "Skipping the series selic_rate, which is empty" in caplog.text
    assert "economic_indicators.selic_rate lacks 774 values" in caplog.text
    assert "'cities': ['Itá', 'ita'], 'states': ['SP']" in caplog.text
