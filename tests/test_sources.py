"""Tests for file I/O: CSV, other export formats, working directories and versioned tables."""

from __future__ import annotations

import csv
import gzip
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.plans import dimensions, loads, profiles
from tallyhouse.sources.csv_files import read_csv, replace_csv, write_csv
from tallyhouse.sources.exports import Exports, read_reviews_csv
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import EXPORT_SCHEMAS
from tallyhouse.sources.versions import VersionedTable, VersionStore, upsert_by_key
from tallyhouse.sources.workspace import materialize, shared_folder
from tests.marketplace import COMMENTS, make_daily_orders
from tests.support import assert_same_rows, column, configured, rows


@pytest.mark.parametrize("with_line_breaks", [True, False])
def test_csv_round_trip_preserves_free_text(spark, tmp_path, with_line_breaks):
    texts = [*COMMENTS, "\r", "\n", '"', "a\rb", None]
    if not with_line_breaks:
        texts = [text for text in texts if {"\r", "\n"}.isdisjoint(text or "")]
    df = spark.createDataFrame(enumerate(texts), "n int, text string")
    write_csv(df, str(tmp_path / "out"))
    expected = [
        (n, None if text in ("", "NA") else text) for n, text in enumerate(texts)
    ]
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), expected)


def test_csv_header_and_line_ending_are_detected_per_file(spark, tmp_path):
    # Synthetic reviews that mimic the CSV output of three different tools.
    input_dir = tmp_path / "sent by A+B"
    input_dir.mkdir()
    (input_dir / "windows [1].csv").write_bytes(
        '﻿"source_row",extra,review_score,review_comment_message\r\n'
        '1,x,4.0,"two\r\nlines"\r\n2,x,NaN,plain\r\n'.encode()
    )
    (input_dir / "unix 100%.csv").write_bytes(
        b'review_comment_message,review_creation_date,source_row\n"a ""b""\\",2018-01-02 03:04:05,3'
    )
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(b"review_id,source_row\nNone,4\n")
    )
    (input_dir / "nothing.csv").write_bytes(b"")
    assert_same_rows(
        read_reviews_csv(spark, str(input_dir)),
        [
            (1, None, None, 4, None, "two\r\nlines", None, None),
            (2, None, None, None, None, "plain", None, None),
            (3, None, None, None, None, 'a "b"\\', datetime(2018, 1, 2, 3, 4, 5), None),
            (4, None, None, None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("last", "is_split"), [('"x", y', True), ("x\ny", False), ("x\ry", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, record_end, last, is_split
):
    records = [*((i, f"note {i}") for i in range(2000)), (2000, last)]
    with (tmp_path / "notes.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=record_end).writerows(
            [("id", "note"), *records]
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        notes_df = read_csv(spark, str(tmp_path), "id bigint, note string")
        assert_same_rows(notes_df, records)
        assert (
            notes_df.select(F.spark_partition_id()).distinct().count() > 1
        ) == is_split


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "n,x,word,seen\n1,1.5,a,2018-01-02 03:04:05\nNA,2,NA,\n"
    )
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert rows(df) == [(1, 1.5, "a", "2018-01-02 03:04:05"), (None, 2.0, None, None)]


def test_reviews_without_source_row_are_deduplicated_in_file_order(spark, tmp_path):
    reviews_dir = tmp_path / "raw_reviews.csv"
    reviews_dir.mkdir()
    (reviews_dir / "1.csv").write_text("review_id,order_id\nr1,z\nr1,a\n")
    (reviews_dir / "2.csv").write_text(
        "order_id,review_id\n" + "b,r1\n" * 50 + "y,r2\nc,r2\n"
    )
    loaded_df = loads.load_reviews(spark, str(tmp_path)).select("review_id", "order_id")
    assert_same_rows(loaded_df, [("r1", "z"), ("r2", "y")])


def test_dataset_inventory_continues_after_unreadable_dataset(spark, tmp_path, caplog):
    notes_csv = 'id,note\n1,"two\nlines"\n1,"two\nlines"\n,\n'
    (tmp_path / "notes.csv").write_text(notes_csv)
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "a.csv").write_text("x\n1\n")
    (tmp_path / "parts" / "b.csv").write_text("x\n")
    (tmp_path / "readme.txt").write_text("not a dataset")
    # Arbitrary bytes chosen so the file is not valid text.
    (tmp_path / "binary.csv").write_bytes(b"\x00\xff\xfe\x01")
    assert rows(profiles.dataset_inventory(spark, str(tmp_path))) == [
        ("binary", None, None, None, None),
        ("notes", 3, 2, ["id", "note"], len(notes_csv)),
        ("parts", 1, 1, ["x"], 6),
        ("readme.txt", None, None, None, None),
        ("TOTAL", 4, 3, None, len(notes_csv) + 6),
    ]
    assert "binary.csv" in caplog.text and "readme.txt" in caplog.text


def test_dataset_profile_handles_csv_with_unknown_schema(spark, tmp_path):
    (tmp_path / "parcels.csv").write_text(
        "parcel id,kg.net,sent date\n1,0.5,\n1,NA,today\n"
    )
    (tmp_path / "blank.csv").touch()
    profile_df = profiles.dataset_profile(spark, str(tmp_path))
    assert_same_rows(
        profile_df[
            "dataset", "column_name", "inferred_type", "null_count", "unique_pct"
        ],
        [
            ("parcels", "parcel id", "bigint", 0, 50.0),
            ("parcels", "kg.net", "double", 1, None),
            ("parcels", "sent date", "string", 1, None),
        ],
    )


def test_export_overwrites_previous_output_and_preserves_other_files(
    spark, exports, tmp_path
):
    (tmp_path / "keep.txt").write_text("mine")
    for count in (5, 2):
        source = exports(raw_orders=make_daily_orders({date(2017, 1, 1): count}))
        assert (
            dimensions.export_orders_with_date(spark, source, str(tmp_path)).count()
            == count
        )
    assert (tmp_path / "keep.txt").exists()
    current_version = VersionStore(
        Location(spark, str(tmp_path / "orders_with_date"))
    ).current()
    assert read_csv(spark, current_version.path, "order_id string").count() == 2


def test_failed_export_preserves_previous_version(spark, tmp_path):
    dataset = Location(spark, str(tmp_path))
    replace_csv(spark.range(3), dataset)
    with pytest.raises(PySparkException):
        replace_csv(
            spark.range(0, 1, 1, 1).selectExpr("int(raise_error('full')) AS id"),
            dataset,
        )
    assert (
        read_csv(spark, VersionStore(dataset).current().path, "id bigint").count() == 3
    )


def test_feeds_load_from_json_and_holidays_are_optional(spark, tmp_path):
    (tmp_path / "indicator_feeds").mkdir()
    feed_json = '[\n  {"data": "02/01/2017", "valor": "3.25"}\n]\n'
    (tmp_path / "indicator_feeds" / "usd_brl_rate.json").write_text(feed_json)
    indicators_df = dimensions.build_economic_indicators(spark, str(tmp_path))
    assert set(rows(indicators_df.select("usd_brl_rate", "selic_rate"))) == {
        (3.25, None)
    }
    assert (
        sum(column(dimensions.build_calendar(spark, str(tmp_path)), "is_carnival")) == 4
    )
    with pytest.raises(FileNotFoundError, match="raw_orders.csv"):
        Exports(spark, str(tmp_path))["raw_orders"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_versioned_table_ignores_replayed_and_failed_batches_and_compacts_history(
    spark, tmp_path
):
    root = Location(spark, str(tmp_path))
    table = VersionedTable(
        root, "id bigint, batch int", upsert_by_key("id"), snapshot_every=3
    )

    def make_batch(start, value=None):
        return spark.range(start, start + 2, 1, 1).selectExpr(
            "id", f"{value or start} AS batch"
        )

    assert table.read().isEmpty()
    for batch_id in range(5):
        table.write(make_batch(batch_id), batch_id)
    table.write(make_batch(4, value=99), 4)
    with pytest.raises(PySparkException):
        table.write(make_batch(5, value="int(raise_error('disk full'))"))
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert len(table.read().inputFiles()) == 2
    assert len(root.children()) == 5


def test_partial_aggregates_are_counted_once_across_snapshots(spark, tmp_path):
    def sum_totals(batches_df):
        return batches_df.groupBy("id").sum("total").toDF("id", "total")

    root = Location(spark, str(tmp_path))
    table = VersionedTable(
        root, "id bigint, total bigint", sum_totals, snapshot_every=2
    )
    for batch_count in range(1, 6):
        table.write(spark.range(1).selectExpr("id", "1L AS total"))
        assert rows(table.read()) == [(0, batch_count)]


def test_csv_and_parquet_exports_produce_same_load_counts(
    spark, small_sample, tmp_path
):
    original = Exports(spark, small_sample)
    csv_exports = Exports(spark, str(tmp_path / "csv"))
    for name in EXPORT_SCHEMAS:
        write_csv(original[name], str(tmp_path / "csv" / f"{name}.csv"))
        csv_exports[name].write.parquet(str(tmp_path / "parquet" / f"{name}.parquet"))
    counts_df = loads.build_warehouse(spark, str(tmp_path / "csv"))
    assert_same_rows(
        counts_df, rows(loads.build_warehouse(spark, str(tmp_path / "parquet")))
    )
    assert ("dim_reviews", original.reviews.count()) in rows(
        counts_df["table_name", "rows_read"]
    )
