"""Detect candidate duplicate hashes using a pair of Bloom filters: seen-once and seen-twice.

Both are blocked Bloom filters: a hash sets one bit in each quarter of a single 64-bit word. Two
filter pairs merge losslessly, since a bit is seen twice if either pair saw it twice or both saw it
once. Each task therefore builds a partial pair, and the pairs are merged by word range. Filters are
sized from the number of hashes, and no machine has to hold an entire filter in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    run_start_mask,
    pack_lists,
    positions_in_run,
    run_starts_and_lengths,
    unpack_lists,
)
from tallyhouse.llm.tasks import map_blocks, map_groups
from tallyhouse.operators.combining import (
    with_broadcast_hint,
    is_broadcastable,
    materialize_with_size,
)
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.workspace import MaterializedTable

QUARTERS = 4
MAX_WORDS_PER_RANGE = 2**16
HASHES_PER_BLOCK = 2**20

# Sparse filter pair: (indices of non-zero words, seen-once words, seen-twice words).
Pair = tuple[np.ndarray, np.ndarray, np.ndarray]


def _word_index(num_words: int) -> Column:
    return F.shiftrightunsigned("hash", 16) % num_words


def _bit_mask() -> Column:
    positions = (
        f"{16 * n} + int(shiftright(hash, {4 * n}) & 15)" for n in range(QUARTERS)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def _merged(word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray) -> Pair:
    """Merge entries that share a word index using pairwise reduction."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    once = once[order]
    twice = twice[order]
    while (is_right := positions_in_run(run_start_mask(word_idx)) % 2 == 1).any():
        left_idx = np.flatnonzero(is_right) - 1
        twice[left_idx] |= twice[is_right] | (once[left_idx] & once[is_right])
        once[left_idx] |= once[is_right]
        word_idx = word_idx[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return word_idx, once, twice


def _build_duplicate_filter_words(fragments: pa.RecordBatch) -> Iterator[list]:
    word_idx, _, twice = _merged(
        *(unpack_lists(fragments[c])[0] for c in ("word", "once", "twice"))
    )
    can_match = twice.view(np.uint16).reshape(-1, QUARTERS).all(axis=1)
    yield [word_idx[can_match], twice[can_match]]


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Seen-twice Bloom filter, stored as a table of only the words that can match a hash."""

    words: int
    stored: MaterializedTable

    @classmethod
    def build(
        cls, df: DataFrame, row_count: int, bits_per_hash: int
    ) -> DuplicateBloomFilter:
        """Build a filter over the `hash` column, sized for `row_count` rows."""
        num_words = row_count * bits_per_hash // 64 + 1
        range_size = min(
            MAX_WORDS_PER_RANGE, num_words // shuffle_partitions(df.sparkSession) + 1
        )

        def build_partial_filters(batch: pa.RecordBatch) -> Iterator[list]:
            word_idx, bits = (column.to_numpy() for column in batch.columns)
            filter_pair = _merged(word_idx, bits, np.zeros_like(bits))
            word_range = filter_pair[0] // range_size
            starts, lengths = run_starts_and_lengths(run_start_mask(word_range))
            yield [
                word_range[starts],
                *(pack_lists(values, lengths) for values in filter_pair),
            ]

        partial_df = map_blocks(
            df.select(_word_index(num_words).alias("word"), _bit_mask().alias("bits")),
            build_partial_filters,
            "word_range long, word array<long>, once array<long>, twice array<long>",
            budget=HASHES_PER_BLOCK,
        )
        merged_df = map_groups(
            partial_df,
            ["word_range"],
            _build_duplicate_filter_words,
            "word long, twice long",
        )
        return cls(num_words, materialize_with_size(merged_df))

    @property
    def is_broadcast(self) -> bool:
        """Whether the filter is small enough to broadcast, avoiding a shuffle of the input rows."""
        return is_broadcastable(self.stored)

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `hash` occurred more than once, plus some false positives."""
        join_condition = (F.col("word") == _word_index(self.words)) & (
            F.col("twice").bitwiseAND(_bit_mask()) == _bit_mask()
        )
        return df.join(with_broadcast_hint(self.stored), join_condition, "left_semi")
