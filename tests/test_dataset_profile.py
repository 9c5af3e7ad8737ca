"""Tests for single-pass type inference and profiling of CSV datasets. All records are synthetic."""

from __future__ import annotations

from tallyhouse.plans import profiles
from tests.support import assert_same_rows


def get_bytes_read(spark) -> int:
    """Return the cumulative bytes read from local files by the whole local-mode Spark session."""
    fs_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(stats.getBytesRead() for stats in fs_class.getAllStatistics())


def test_dataset_is_scanned_once_for_layout_and_once_for_statistics(spark, tmp_path):
    file_size = (tmp_path / "parcels.csv").write_text(
        "parcel_id,kg\n" + "".join(f"p{n // 2},{n}.5\n" for n in range(200_000))
    )
    bytes_before = get_bytes_read(spark)
    profile = profiles.dataset_profile(spark, str(tmp_path))
    assert_same_rows(
        profile["column_name", "inferred_type", "row_count", "distinct_count"],
        [("parcel_id", "string", 200_000, 100_000), ("kg", "double", 200_000, None)],
    )
    assert round((get_bytes_read(spark) - bytes_before) / file_size) == 2


def test_single_value_can_widen_inferred_column_type(spark, tmp_path):
    type_by_value = {
        **dict.fromkeys(["+7", "007", "-9223372036854775808", "NA", ""], "bigint"),
        **dict.fromkeys(["9223372036854775808", "4.0", "5.", ".5", "-1E+3"], "double"),
        **dict.fromkeys(
            [" 1", "1.5 ", '"1\n"', "1e999", "Infinity", "1d", "٣", "-"], "string"
        ),
    }
    lines = [
        [f"c{n}" for n in range(len(type_by_value))],
        ["1"] * len(type_by_value),
        type_by_value,
    ]
    text = "".join(",".join(line) + "\n" for line in lines)
    (tmp_path / "cases.csv").write_text(text, encoding="utf-8")
    profile = profiles.dataset_profile(spark, str(tmp_path))
    assert_same_rows(
        profile["position", "inferred_type"], list(enumerate(type_by_value.values(), 1))
    )


def test_profile_handles_nulls_duplicates_ragged_rows_and_empty_datasets(
    spark, tmp_path
):
    (tmp_path / "odd.csv").write_text(
        "id,value,void_id\n1,x,\n1,x,\n01\nNA,,null\n2,y,,extra\n"
    )
    (tmp_path / "bare.csv").write_text("id,place\n")
    assert_same_rows(
        profiles.dataset_profile(spark, str(tmp_path)),
        [
            ("odd", "id", 1, "bigint", 5, 1, 20.0, 0, 3, 75.0, ["1", "1", "01"]),
            ("odd", "value", 2, "string", 5, 2, 40.0, 0, None, None, ["x", "x", "y"]),
            ("odd", "void_id", 3, None, 5, 5, 100.0, 0, 0, 0.0, []),
            ("bare", "id", 1, None, 0, 0, None, 0, 0, 0.0, []),
            ("bare", "place", 2, None, 0, 0, None, 0, None, None, []),
        ],
    )


def test_skips_dataset_with_parse_error_late_in_file(spark, tmp_path, caplog):
    # The last record is synthetic and deliberately exceeds the parser's column limit.
    (tmp_path / "broken.csv").write_text("n\n" + "1\n" * 5_000 + "1," * 30_000 + "\n")
    (tmp_path / "sound.csv").write_text("n\n1\n")
    profile = profiles.dataset_profile(spark, str(tmp_path))
    assert_same_rows(profile["dataset", "row_count"], [("sound", 1)])
    assert "broken.csv" in caplog.text
