"""Helpers for keying documents and joining per-document results back to the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combining import join_aggregate, stored_lookup

# The join key includes the text hash, so results match the right text despite duplicate or null ids.
DOCUMENT_KEY = ("doc_id", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash long"


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Return `DOCUMENT_KEY` and `text`, nesting the input row in `row` to avoid name collisions."""
    wrapped = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )
    return wrapped.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text", "row"
    )


def unwrap_documents(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Restore the input rows nested by `wrap_documents`, adding or replacing `columns`."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return wrapped.select(row.alias("row")).select("row.*")


def join_results(
    documents: DataFrame,
    results: DataFrame,
    how: str = "left",
    join_keys: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Join `results`, which has at most one row per document, to the documents.

    The results are materialized eagerly to measure their size. The document texts are shuffled only
    if the results are large.
    """
    return join_aggregate(documents, stored_lookup(results), join_keys, how)


def with_struct_fields(
    df: DataFrame, struct_column: Column, *field_names: str
) -> DataFrame:
    """Add the given struct fields as top-level columns."""
    return df.withColumns({name: struct_column[name] for name in field_names})
