"""Detect benchmark contamination in training documents and drop contaminated documents.

The task that reads a corpus shard builds a word-level suffix array over it, then binary-searches it
for every suffix of every benchmark item. Consecutive hits are merged into maximal exact matches,
which give each document's matched words and its longest match with each item. The corpus is read
once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    run_start_mask,
    slice_by_weight,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    pack_structs,
    concat_ranges,
    unpack_bytes,
)
from tallyhouse.llm.characters import SPACE, split_at_spaces
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    wrap_documents,
    unwrap_documents,
    sanitize_text,
)
from tallyhouse.llm.spans import SPANS_TYPE, covered_length, merge_spans
from tallyhouse.llm.suffixes import SEPARATOR_ID, SuffixArray
from tallyhouse.llm.tasks import map_values
from tallyhouse.operators.combining import union_all
from tallyhouse.sources.workspace import materialize

SHARD_BYTES = 2 * 1024**2
BENCHMARK_BYTES = 16 * 1024**2

_HITS_PER_BATCH = 2**20
_ITEM_BYTES = 64
_MATCH_RESULT_SCHEMA = f"""n_words long, spans {SPANS_TYPE},
    matches array<struct<item_id string, doc_word int, item_word int, length int>>"""

# Lowercase A-Z and map non-alphanumeric ASCII bytes to a space. Non-ASCII bytes are unchanged.
_BYTE_TRANSLATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else SPACE
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = unpack_bytes(texts)
    return split_at_spaces(
        pack_bytes(_BYTE_TRANSLATION_TABLE.take(data), offsets).view(pa.string())
    )


@dataclass(frozen=True)
class _EncodedTexts:
    """Concatenated word ids with a separator after each text. Unknown words become separators."""

    tokens: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> _EncodedTexts:
        words, text_indices = _tokenize(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        tokens = np.full(len(words) + len(texts), SEPARATOR_ID, np.int32)
        word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
        tokens[np.arange(len(words)) + text_indices] = word_ids
        return cls(tokens, lengths_to_offsets(sizes + 1)[:-1], sizes)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        return text_indices, positions - self.starts[text_indices]


class _BenchmarkIndex:
    """Encoded benchmark items and their query suffixes, each at least one window long."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self._ids = pa.array([item_id for item_id, _ in items], pa.string())
        texts = pa.array([text for _, text in items], pa.string())
        self._vocabulary = _tokenize(texts)[0].unique()
        self._items = _EncodedTexts.of(texts, self._vocabulary)
        sizes = self._items.sizes
        windows = np.minimum(sizes, window)
        counts = np.where(sizes > 0, sizes - windows + 1, 0)
        self._suffixes = concat_ranges(self._items.starts, counts)
        self._windows = windows.repeat(counts)

    def _maximal_matches(
        self, shard: _EncodedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each maximal match's start in the shard, its start in the items and its length."""
        suffix_array = SuffixArray(shard.tokens)
        first_ranks, hit_counts = suffix_array.find(
            self._items.tokens, self._suffixes, self._windows
        )

        def select_mismatches(pairs: np.ndarray) -> np.ndarray:
            word_ids = shard.tokens[pairs[0]]
            return pairs[
                :,
                (word_ids == SEPARATOR_ID) | (word_ids != self._items.tokens[pairs[1]]),
            ]

        left_bounds, right_bounds = [np.empty((2, 0), np.int64)], [
            np.empty((2, 0), np.int64)
        ]
        for batch in slice_by_weight(hit_counts, _HITS_PER_BATCH):
            positions = suffix_array.order[
                concat_ranges(first_ranks[batch], hit_counts[batch])
            ]
            hits = np.stack(
                [positions, self._suffixes[batch].repeat(hit_counts[batch])]
            )
            left_bounds.append(select_mismatches(hits - 1))
            right_bounds.append(
                select_mismatches(hits + self._windows[batch].repeat(hit_counts[batch]))
            )

        # For a fixed shard-to-item offset, match starts and ends alternate, so sorting pairs them.
        left_bounds, right_bounds = (
            bounds[:, np.lexsort((bounds[0], bounds[0] - bounds[1]))]
            for bounds in (np.hstack(left_bounds), np.hstack(right_bounds))
        )
        return (
            left_bounds[0] + 1,
            left_bounds[1] + 1,
            right_bounds[0] - left_bounds[0] - 1,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched word spans and longest match per item."""
        shard = _EncodedTexts.of(texts, self._vocabulary)
        shard_starts, item_starts, length = self._maximal_matches(shard)
        (doc, doc_word), (item, item_word) = shard.locate(
            shard_starts
        ), self._items.locate(item_starts)
        order = np.lexsort((item_word, doc_word, -length, item, doc))
        longest = order[run_start_mask(doc[order], item[order])]
        matches = pack_structs(
            item_id=self._ids.take(item[longest]),
            doc_word=doc_word[longest],
            item_word=item_word[longest],
            length=length[longest],
        )
        return pack_structs(
            n_words=shard.sizes,
            spans=merge_spans(doc, doc_word, doc_word + length, len(texts)),
            matches=pack_lists(
                matches, np.bincount(doc[longest], minlength=len(texts))
            ),
        )


def _build_search_columns(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[Column]:
    """Yield a column of search results over `text` for each broadcast-sized benchmark chunk."""
    spark = benchmark.sparkSession

    def build_search_column(items: list) -> Column:
        broadcast_index = spark.sparkContext.broadcast(_BenchmarkIndex(items, window))
        return map_values(
            spark,
            F.col("text"),
            lambda texts: broadcast_index.value.search(texts),
            _MATCH_RESULT_SCHEMA,
            SHARD_BYTES,
        )

    chunk, chunk_bytes = [], 0
    for item in benchmark.select(
        F.col("item_id").cast("string"), sanitize_text()
    ).toLocalIterator():
        item_bytes = len(item[1].encode()) + _ITEM_BYTES
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield build_search_column(chunk)
            chunk, chunk_bytes = [], 0
        chunk.append(tuple(item))
        chunk_bytes += item_bytes
    yield build_search_column(chunk)


def _with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Return the wrapped documents with `n_words`, `n_hit` and `matches` added."""
    wrapped = wrap_documents(documents)
    search_columns = _build_search_columns(benchmark, window, max_bytes)
    results = wrapped.withColumn("found", next(search_columns)).select(
        *wrapped.columns, "found.*"
    )
    # Each additional benchmark chunk costs another corpus scan; only rows with matches are stored.
    extra_results = [
        materialize(
            wrapped.select(*DOCUMENT_KEY, column.alias("more")).filter(
                "size(more.spans) > 0"
            )
        )
        for column in search_columns
    ]
    if extra_results:
        extra_matches = (
            union_all(extra_results)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("more").alias("more"))
        )
        results = join_results(results, extra_matches).withColumns(
            {
                name: F.concat(name, F.coalesce(F.flatten(f"more.{name}"), F.array()))
                for name in ("spans", "matches")
            }
        )
    return results.withColumn("n_hit", covered_length(F.sort_array("spans")))


def _is_contaminated(min_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the items in `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    counts as a hit if it is part of an exact match with `window` consecutive words of an item, or
    with all of a shorter item. Adds `n_words`, `n_hit`, `contaminated` (at least one hit, and hits
    make up at least `min_percent` of the words) and `matches`. `matches` holds the longest match
    per item, the earliest on ties: `item_id` as a string, the zero-based start offsets `doc_word`
    and `item_word`, and `length`.

    At most `benchmark_bytes` of items are broadcast at a time; this does not affect the result.
    A null document or item text has no words. Items with a null id are still searched, and
    duplicate items are reported once.
    """
    return unwrap_documents(
        _with_benchmark_matches(documents, benchmark, window, benchmark_bytes),
        n_words=F.col("n_words"),
        n_hit=F.col("n_hit"),
        contaminated=_is_contaminated(min_percent),
        matches=F.sort_array(F.array_distinct("matches")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated."""
    results = _with_benchmark_matches(documents, benchmark, window, benchmark_bytes)
    return unwrap_documents(results.filter(~_is_contaminated(min_percent)))
