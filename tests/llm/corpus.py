"""Helpers for building small corpora. All text here and in these tests is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    "\x00",
    "İstanbul ΣΑΣ ß",
    "東京 👍🏽 é  ",
    "12 34",
)

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "key",
    "line",
    "score",
    "found",
    "dropped",
    "place",
    "_salt",
    "a.b",
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Build a documents DataFrame with conflicting columns added; `ids` defaults to 0..n-1."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted(df: DataFrame, *columns: str, by: str = "doc_id") -> list[tuple]:
    return [
        tuple(row)[1:]
        for row in sorted(df.select(by, *columns).collect(), key=lambda r: r[0])
    ]


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def read_sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a sample table, sorted by its first column."""
    arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
