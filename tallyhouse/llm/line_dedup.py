"""Deduplicate lines that appear in many documents, such as menus, notices and signatures.

1. Hash each line's normalized key, and find candidate duplicates with a pair of Bloom filters.
2. Shuffle only the candidate lines. Compare their keys as strings to eliminate false positives,
   and find the first occurrence of each duplicate key.
3. Join the line numbers to drop back to each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    get_value_lengths,
    lengths_to_offsets,
    lengths_to_run_ids,
    unpack_lists,
)
from tallyhouse.llm.bloom import DuplicateBloomFilter
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_results,
    wrap_documents,
    unwrap_documents,
)
from tallyhouse.llm.tasks import map_blocks
from tallyhouse.operators.combining import join_salted
from tallyhouse.sources.workspace import MaterializedTable, materialize_table

WHITE_SPACE = " \t\n\v\f\r"


def _explode_lines(texts: DataFrame, min_length: int, with_keys: bool) -> DataFrame:
    """Return each line's number, hash and optionally key. A `wanted` column selects the lines."""

    def split_lines(block: pa.RecordBatch) -> Iterator[list]:
        lines = pc.split_pattern(block["text"], "\n")
        line_offsets = lengths_to_offsets(get_value_lengths(lines))
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
        if "wanted" in block.column_names:
            line_numbers, counts = unpack_lists(block["wanted"])
            line_indices = np.repeat(line_offsets[:-1], counts) + line_numbers
        else:
            line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        keys = keys.take(line_indices)
        doc_indices = lengths_to_run_ids(get_value_lengths(lines))[line_indices]
        key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, key_bytes), np.uint64).view(
            np.int64
        )
        columns = [
            *block.select(DOCUMENT_KEY).take(doc_indices).columns,
            line_indices - line_offsets[doc_indices],
            hashes,
        ]
        yield [*columns, keys] if with_keys else columns

    schema = f"{DOCUMENT_KEY_SCHEMA}, line int, hash long" + (
        ", key string" if with_keys else ""
    )
    return map_blocks(texts, split_lines, schema, weigh="text")


def _find_candidate_lines(
    texts: DataFrame, min_length: int, bits_per_line: int
) -> MaterializedTable:
    """Return the lines that the Bloom filter flags as possible duplicates, with their keys."""
    line_hashes = materialize_table(_explode_lines(texts, min_length, with_keys=False))
    bloom_filter = DuplicateBloomFilter.build(
        line_hashes.table, line_hashes.rows, bits_per_line
    )
    if bloom_filter.is_broadcast:
        lines = bloom_filter.suspects(_explode_lines(texts, min_length, with_keys=True))
    else:
        # Shuffle the hashes to the filter without their text, then fetch the lines by number.
        by_document = bloom_filter.suspects(line_hashes.table).groupBy(*DOCUMENT_KEY)
        line_numbers = by_document.agg(F.collect_set("line").alias("wanted"))
        lines = _explode_lines(
            join_results(texts, line_numbers, "inner"), min_length, with_keys=True
        )
    candidates = materialize_table(lines.drop("hash"))
    line_hashes.release()
    bloom_filter.stored.release()
    return candidates


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Verify the candidates by exact key and return each document's `dropped` line numbers."""
    position = F.struct(
        F.col("doc_id").isNull().alias("without_id"), *DOCUMENT_KEY, "line"
    )
    per_document = candidates.groupBy("key", *DOCUMENT_KEY).agg(
        F.min("line").alias("line"), F.count("*").alias("lines")
    )
    duplicate_keys = (
        per_document.groupBy("key")
        .agg(
            F.count("*").alias("documents"),
            F.sum("lines").alias("lines"),
            F.min(position).alias("first_place"),
        )
        .filter(F.col("documents") >= min_documents)
        .select("key", "lines", *(["first_place"] if keep_first else []))
    )
    duplicate_lines = join_salted(
        candidates, duplicate_keys, "key", size="lines", vary=position
    )
    if keep_first:
        duplicate_lines = duplicate_lines.filter(position != F.col("first_place"))
    return duplicate_lines.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line").alias("dropped")
    )


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(line_array: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: line_array[i]), "\n"
        )

    # Bind the array to a lambda argument so the text is split once, not once per remaining line.
    return F.transform(F.array(lines), join_remaining_lines)[0]


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    bits_per_line: int = 16,
) -> DataFrame:
    """Remove from `text` every line whose key appears in at least `min_documents` documents.

    Lines are split on "\\n". A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; lines with keys shorter than `min_length` code points are always kept. With
    `keep_first`, the first occurrence in the document with the smallest id is also kept. Adds
    `n_lines` (before deduplication) and `n_dropped`. `bits_per_line` sizes the Bloom filters and
    does not affect the result.

    A null or empty text counts as one empty line. A text is unchanged if no lines are dropped, and
    becomes empty if all are. Rows with the same id and text count as one document.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is found in at least two documents")
    wrapped = wrap_documents(documents)
    candidates = _find_candidate_lines(
        wrapped.select(*DOCUMENT_KEY, "text"), min_length, bits_per_line
    )
    joined = join_results(
        wrapped, _find_lines_to_drop(candidates.table, min_documents, keep_first)
    )
    candidates.release()
    lines = F.split("text", "\n")
    dropped_indices = F.col("dropped")
    return unwrap_documents(
        joined,
        text=F.when(dropped_indices.isNull(), F.col("row.text")).otherwise(
            _remove_lines(lines, dropped_indices)
        ),
        n_lines=F.size(lines).cast("long"),
        n_dropped=F.coalesce(F.array_size(dropped_indices), F.lit(0)).cast("long"),
    )
