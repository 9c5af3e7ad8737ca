"""Read and write RFC 4180 CSV, matching columns by header name and preserving free text."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.numbers import parse_number, parse_whole_number
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.combining import stored_lookup
from tallyhouse.sources.files import Location, escape_glob
from tallyhouse.sources.versions import VersionStore, resolve_current_location
from tallyhouse.sources.workspace import materialize

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

RAW_RECORD = "raw_record"

_NON_TEXT_PATTERN = re.compile(r"[\x00-\x08\r\ufffd]")
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# monotonically_increasing_id() starts at a multiple of this value in each task.
_ROWS_PER_TASK = 2**33


class InvalidCsvError(ValueError):
    """Raised when the input is not CSV with a valid header."""


@dataclass(frozen=True)
class CsvLayout:
    """A group of files that share a header and line terminator and can be scanned together.

    Large files are splittable across tasks unless they contain multiline values (`spans_lines`).
    """

    columns: list[str]
    record_end: str
    paths: list[str]
    size_bytes: int
    spans_lines: bool


def _decode_file_uri(uri_col: str) -> Column:
    """Decode a percent-encoded file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


def _has_embedded_line_break(line: Column) -> Column:
    """Check whether a line has unbalanced quotes or a non-trailing carriage return."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return (quote_count % 2 == 1) | (
        line.contains("\r") & (F.instr(line, "\r") < F.length(line))
    )


def _scan_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw lines to get each file's header, size and multiline flag."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        "_metadata.file_path",
        "_metadata.file_size",
        F.expr(
            "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS line"
        ),
    )
    # collect_set makes Spark use hash aggregation; without it, Spark would sort every line.
    file_metadata = lines.groupBy("file_path").agg(
        F.min_by("value", "line").alias("header"),
        F.collect_set("file_size")[0].alias("size"),
        F.bool_or(_has_embedded_line_break(F.col("value"))).alias("spans_lines"),
    )
    return materialize(
        file_metadata.withColumn("file_path", _decode_file_uri("file_path"))
    )


def _nullify_tokens(text: Column, null_tokens: Sequence[str]) -> Column:
    return F.when(~text.isin("", *null_tokens), text)


def _try_cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_whole_number(text, data_type.simpleString())
    if isinstance(data_type, TimestampNTZType):
        return parse_time(text)
    return text if isinstance(data_type, StringType) else text.try_cast(data_type)


class CsvDataset:
    """A CSV file, a directory of CSV files, or the current version of a versioned dataset.

    Files are grouped by layout in one pass on construction. By default, Spark would apply one
    file's header to all files, and its line terminator detection rewrites line breaks inside
    quoted values.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        path = resolve_current_location(Location(spark, path)).path
        self._files = _scan_file_metadata(spark, path)
        groups = sorted(
            self._files.groupBy("header", "spans_lines").sum("size").collect()
        )
        if not groups:
            raise FileNotFoundError(
                f"There are no CSV files with any content in {path}"
            )
        self.layouts = [
            CsvLayout(
                columns=self._header_names(header),
                record_end="\r\n" if header.endswith("\r") else "\n",
                paths=(
                    [path]
                    if len(groups) == 1
                    else self._files_with(header, spans_lines)
                ),
                size_bytes=size_bytes,
                spans_lines=spans_lines,
            )
            for header, spans_lines, size_bytes in groups
        ]

    @staticmethod
    def _header_names(header: str) -> list[str]:
        header = header.removeprefix("\ufeff").removesuffix("\r")
        if not 0 < len(header) <= csv.field_size_limit() or _NON_TEXT_PATTERN.search(
            header
        ):
            raise InvalidCsvError("The dataset does not start with a header in UTF-8")
        return next(csv.reader([header]))

    def _files_with(self, header: str, spans_lines: bool) -> list[str]:
        """Collect one layout's file paths to the driver. Only needed when layouts are mixed."""
        matches = (F.col("header") == header) & (F.col("spans_lines") == spans_lines)
        return [
            escape_glob(path)
            for (path,) in self._files[matches].select("file_path").collect()
        ]

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(name for layout in self.layouts for name in layout.columns)
        )

    @property
    def size_bytes(self) -> int:
        return sum(layout.size_bytes for layout in self.layouts)

    def count(self) -> int:
        return sum(self._records(layout).count() for layout in self.layouts)

    def _records(self, layout: CsvLayout) -> DataFrame:
        """Read fields as `_0`, `_1`, etc. `_uneven` holds records with the wrong field count."""
        col_names = [*(f"_{index}" for index in range(len(layout.columns))), "_uneven"]
        options = {
            "header": True,
            "escape": '"',
            "columnNameOfCorruptRecord": "_uneven",
        }
        if layout.spans_lines:
            options |= {"multiLine": True, "lineSep": layout.record_end}
        schema = ", ".join(f"{name} string" for name in col_names)
        return self._spark.read.schema(schema).csv(layout.paths, **options)

    def _numbered_records(self, layout: CsvLayout) -> DataFrame:
        """Read records with a `_position` that increases within and across files, with gaps.

        Each file is read sequentially by a single task, so row IDs follow record order.
        """
        offset = (F.row_number().over(Window.orderBy("file_path")) - 1) * _ROWS_PER_TASK
        file_offsets = self._files.select(
            F.col("file_path").alias("_file"), offset.alias("_start")
        )
        id_cols = {
            "_file": _decode_file_uri("_metadata.file_path"),
            "_row": F.monotonically_increasing_id(),
        }
        return (
            self._records(replace(layout, spans_lines=True))
            .withColumns(id_cols)
            .join(stored_lookup(file_offsets), "_file")
            .withColumn("_position", F.col("_start") + F.col("_row") % _ROWS_PER_TASK)
        )

    def _conformed(
        self,
        layout: CsvLayout,
        fields: StructType,
        null_tokens: Sequence[str],
        position: str | None,
    ) -> DataFrame:
        records = self._records(layout)
        columns = []
        is_malformed = F.col("_uneven").isNotNull()
        csv_text = F.to_csv(
            F.struct(*records.columns[:-1]),
            {"escape": '"', **_PRESERVE_WHITESPACE_OPTIONS},
        )
        for field in fields:
            if field.name in layout.columns:
                text = _nullify_tokens(
                    F.col(f"_{layout.columns.index(field.name)}"), null_tokens
                )
                value = _try_cast_text(text, field.dataType)
                if isinstance(field.dataType, NumericType):
                    is_malformed |= text.isNotNull() & value.isNull()
            elif field.name == position:
                records = self._numbered_records(layout)
                value = F.col("_position")
            else:
                value = F.lit(None).cast(field.dataType)
            columns.append(value.alias(field.name))
        raw_record = F.when(is_malformed, F.coalesce("_uneven", csv_text))
        return records.select(*columns, raw_record.alias(RAW_RECORD))

    def read(
        self,
        schema: str | StructType,
        null_tokens: Sequence[str] = NULL_TOKENS,
        position: str | None = None,
    ) -> DataFrame:
        """Read all records, typed as in `read_csv`. Malformed ones keep their `raw_record` text."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        dfs = (
            self._conformed(layout, fields, null_tokens, position)
            for layout in self.layouts
        )
        return reduce(DataFrame.union, dfs)

    def as_text(self, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
        """Read every column found in the headers as a string."""
        fields = StructType([StructField(name, StringType()) for name in self.columns])
        return self.read(fields, null_tokens).toDF(*self.columns, "_raw").drop("_raw")


def infer_types(texts: DataFrame | Column) -> list[str | None] | Column:
    """Infer the narrowest of "bigint", "double" and "string" that fits each column's values.

    Values are not trimmed, and an all-null column has no type. A DataFrame is scanned eagerly. A
    Column returns an aggregate expression, which can share a scan with other aggregations.
    """

    def infer_type(text: Column) -> Column:
        is_integer = text.rlike(r"^[+-]?\d+\z") & text.try_cast("bigint").isNotNull()
        is_number = parse_number(text).isNotNull() & ~text.rlike(r"\s")
        type_index = F.when(is_integer, 0).when(is_number, 1).when(text.isNotNull(), 2)
        return F.get(F.lit(["bigint", "double", "string"]), F.max(type_index))

    if isinstance(texts, Column):
        return infer_type(texts)
    col_names = [f"_{index}" for index in range(len(texts.columns))]
    return list(
        texts.toDF(*col_names).agg(*(infer_type(F.col(c)) for c in col_names)).first()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    null_tokens: Sequence[str] = NULL_TOKENS,
    position: str | None = None,
) -> DataFrame:
    """Read a `CsvDataset`, matching each file's columns to `schema` by header name.

    Missing columns are null and extra columns are ignored. Empty strings, `null_tokens` and
    unparseable timestamps become null. Files may have a byte-order mark and LF or CRLF line
    endings. If `position` names a schema column that the files lack, it is filled with a
    monotonically increasing record ID. Without a schema, types are inferred in an extra pass.

    A record is malformed if it has an unparseable number or its field count differs from the
    header's. Malformed records fail the job; use `CsvDataset.read` to flag them instead.
    """
    dataset = CsvDataset(spark, path)
    if schema is None:
        dtypes = zip(dataset.columns, infer_types(dataset.as_text(null_tokens)))
        schema = StructType(
            [StructField(n, DataType.fromDDL(t or "string")) for n, t in dtypes]
        )
    error_expr = F.raise_error(
        F.concat(F.lit(f"Malformed record in {path}: "), RAW_RECORD)
    )
    is_valid = F.when(F.col(RAW_RECORD).isNull(), True).otherwise(error_expr)
    return dataset.read(schema, null_tokens, position).filter(is_valid).drop(RAW_RECORD)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV with a header to a new directory and read it back with an explicit schema.

    Strings are preserved, but CSV cannot distinguish empty strings from null. Arrays become JSON.
    """
    json_cols = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    serialized_df = df.withColumns(json_cols)
    options = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    }
    serialized_df.write.options(**options, **_PRESERVE_WHITESPACE_OPTIONS).csv(path)
    return (
        df.sparkSession.read.schema(serialized_df.schema)
        .options(**options, multiLine=True)
        .csv(path)
    )


def replace_csv(df: DataFrame, dataset: Location) -> DataFrame:
    """Overwrite the dataset by publishing `df` as a new CSV version, and read it back."""
    with VersionStore(dataset).draft() as staging_dir:
        return write_csv(df, staging_dir.path)
