"""Substring deduplication: remove every byte of any long substring that repeats in the corpus.

This is the exact-substring rule of Lee et al., "Deduplicating training data makes language models
better" (ACL 2022). Suffixes only need to be sorted by their first `length` bytes (their window):
the groups still tied at that depth are exactly the duplicate windows.

The most significant digit of the sort is a window's anchor (its minimizer): the smallest hash of
its substrings of a fixed shorter length. Equal windows have equal anchors, as do long runs of
adjacent windows, so each run is shuffled as one piece of text. Spark partitions the pieces by
anchor; a piece whose anchor is unique has no duplicates, so its bytes are not shuffled. Tasks then
finish each group with radix passes over the raw bytes, so hash collisions cannot affect the result.

A skewed anchor with too many windows for one task, such as a passage shared by all documents, is
sorted in parts. Each part forwards one occurrence of each distinct window to the next round, whose
longer anchors distinguish more windows. Eventually the anchor covers the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    run_start_mask,
    slice_by_weight,
    get_value_lengths,
    lengths_to_offsets,
    lengths_to_run_ids,
    pack_bytes,
    concat_ranges,
    run_starts_and_lengths,
    in_multi_row_run,
    unpack_bytes,
)
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_results,
    wrap_documents,
)
from tallyhouse.llm.spans import SPANS_TYPE, covered_length, merge_spans, unpack_spans
from tallyhouse.llm.suffixes import DIGIT_BYTES, radix_digits, sort_to_depth
from tallyhouse.llm.tasks import map_blocks, map_groups
from tallyhouse.operators.combining import join_salted, join_aggregate, union_all
from tallyhouse.sources.workspace import MaterializedTable, materialize_table

WINDOWS_PER_PART = 2**20

# A fragment is a whole text or a slice of one beginning at byte offset `start`.
_FRAGMENT_KEY = (*DOCUMENT_KEY, "start")
_FRAGMENT_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int"

_MAX_PIECE_WINDOWS = 4096
_CACHED_BYTES = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from `width` to `target_width` by doubling."""
    while width < target_width:
        yield (shift := min(width, target_width - width))
        width += shift


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = radix_digits(data, min(length, DIGIT_BYTES)) * _HASH_MULTIPLIER
    for shift in _doubling_shifts(DIGIT_BYTES, length):
        left = hashes[:-shift]
        hashes = ((left ^ left >> 29) + hashes[shift:]) * _HASH_MULTIPLIER
    return hashes[: len(data) - length + 1]


def _pieces(fragments: DataFrame, length: int, slack: int) -> DataFrame:
    """Split fragments into runs of windows sharing an `anchor`, with `offset` and window count.

    Anchors are `slack` bytes shorter than windows. `anchors` is 2 if the anchor recurs within the
    run, meaning the run may contain duplicate windows on its own, and 1 otherwise.
    """

    def split_fragments(block: pa.RecordBatch) -> Iterator[list]:
        data, offsets = unpack_bytes(block["bytes"])
        anchors = hashes = _substring_hashes(data, length - slack)
        for shift in _doubling_shifts(1, slack + 1):
            anchors = np.minimum(anchors[:-shift], anchors[shift:])
        is_start = run_start_mask(anchors)
        ends = offsets[1:] - length + 1
        repeat_pos = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:]
        )
        is_start[offsets[:-1]] = is_start[ends[:-1]] = True
        starts, counts = run_starts_and_lengths(is_start)
        for run in np.flatnonzero(counts > _MAX_PIECE_WINDOWS):
            is_start[starts[run] : starts[run] + counts[run] : _MAX_PIECE_WINDOWS] = (
                True
            )
        starts, counts = run_starts_and_lengths(is_start)
        anchor_counts = np.ones_like(starts)
        anchor_counts[np.searchsorted(starts, repeat_pos, "right") - 1] = 2
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < ends[row_idx]
        piece_columns = (
            starts - offsets[row_idx],
            counts,
            anchors[starts].view(np.int64),
            anchor_counts,
        )
        yield [
            *block.select(_FRAGMENT_KEY).take(row_idx[in_bounds]).columns,
            *(col[in_bounds] for col in piece_columns),
        ]

    schema = f"{_FRAGMENT_SCHEMA}, offset int, windows int, anchor long, anchors int"
    return map_blocks(fragments, split_fragments, schema, "bytes", _CACHED_BYTES)


def _pieces_to_fragments(
    fragments: DataFrame, pieces: DataFrame, length: int
) -> DataFrame:
    """Extract each piece as its own fragment, keeping its `anchor`, `part` and `divided` columns."""

    def extract_pieces(block: pa.RecordBatch) -> Iterator[list]:
        data, offsets = unpack_bytes(block["bytes"])
        flat_pieces = block["wanted"].flatten()
        piece_rows = lengths_to_run_ids(get_value_lengths(block["wanted"]))
        sizes = flat_pieces.field("windows").to_numpy() + length - 1
        for chunk in slice_by_weight(sizes, _CACHED_BYTES):
            row_idx, (offset, _, *partition_columns) = (
                piece_rows[chunk],
                flat_pieces[chunk].flatten(),
            )
            content = data[
                concat_ranges(offsets[row_idx] + offset.to_numpy(), sizes[chunk])
            ]
            yield [
                *block.select(DOCUMENT_KEY).take(row_idx).columns,
                block["start"].to_numpy()[row_idx] + offset.to_numpy(),
                pack_bytes(content, lengths_to_offsets(sizes[chunk])),
                *partition_columns,
            ]

    piece_struct = F.struct("offset", "windows", "anchor", "part", "divided")
    pieces_by_fragment = pieces.groupBy(*_FRAGMENT_KEY).agg(
        F.collect_set(piece_struct).alias("wanted")
    )
    schema = f"{_FRAGMENT_SCHEMA}, bytes binary, anchor long, part int, divided boolean"
    return map_blocks(
        join_aggregate(fragments, pieces_by_fragment, _FRAGMENT_KEY),
        extract_pieces,
        schema,
        "bytes",
    )


def _find_marked_runs(
    is_marked: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the piece index, offset within the piece and length of each run of marked windows."""
    piece_offsets = lengths_to_offsets(window_counts)
    is_start = run_start_mask(is_marked)
    is_start[piece_offsets[:-1]] = True
    starts, lengths = (
        values[is_marked[is_start]] for values in run_starts_and_lengths(is_start)
    )
    piece_idx = np.searchsorted(piece_offsets, starts, "right") - 1
    return piece_idx, starts - piece_offsets[piece_idx], lengths


def _part_start_mask(block: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(block["anchor"].to_numpy(), block["part"].to_numpy())


def _sort_pieces(block: pa.RecordBatch, length: int) -> Iterator[list]:
    """Sort the windows of complete parts, yielding duplicate spans and next-round fragments."""

    def build_spans(
        row_idx: np.ndarray, offset: np.ndarray | int, num_windows: np.ndarray
    ) -> list:
        start = block["start"].to_numpy()[row_idx] + offset
        return [
            *block.select(DOCUMENT_KEY).take(row_idx).columns,
            start,
            start + num_windows + length - 1,
        ]

    data, offsets = unpack_bytes(block["bytes"])
    all_window_counts = np.diff(offsets) - length + 1
    part_ids = np.cumsum(_part_start_mask(block))

    # Deduplicate identical pieces within each part before sorting, keeping their counts.
    content_ids = block["bytes"].dictionary_encode().indices.to_numpy()
    _, distinct_rows, copy_counts = np.unique(
        part_ids << 32 | content_ids, return_index=True, return_counts=True
    )
    window_counts = all_window_counts[distinct_rows]
    order, is_group_start = sort_to_depth(
        data,
        concat_ranges(offsets[distinct_rows], window_counts),
        run_start_mask(np.repeat(part_ids[distinct_rows], window_counts)),
        length,
    )
    is_duplicate = np.repeat(copy_counts > 1, window_counts)
    is_first = np.zeros(len(order), bool)
    is_duplicate[order[in_multi_row_run(is_group_start)]] = is_first[
        order[is_group_start]
    ] = True

    piece_idx, run_offsets, run_lengths = _find_marked_runs(is_duplicate, window_counts)
    yield [
        *build_spans(distinct_rows[piece_idx], run_offsets, run_lengths),
        pa.nulls(len(piece_idx)),
    ]
    duplicate_rows = np.delete(np.arange(len(block)), distinct_rows)
    yield [
        *build_spans(duplicate_rows, 0, all_window_counts[duplicate_rows]),
        pa.nulls(len(duplicate_rows)),
    ]

    is_split = block["divided"].to_numpy(zero_copy_only=False)[distinct_rows]
    if is_split.any():
        piece_idx, run_offsets, run_lengths = _find_marked_runs(
            is_first & np.repeat(is_split, window_counts), window_counts
        )
        sizes = run_lengths + length - 1
        pending_bytes = data[
            concat_ranges(offsets[distinct_rows[piece_idx]] + run_offsets, sizes)
        ]
        yield [
            *build_spans(distinct_rows[piece_idx], run_offsets, run_lengths),
            pack_bytes(pending_bytes, lengths_to_offsets(sizes)),
        ]


def _run_round(
    fragments: DataFrame, length: int, slack: int, windows_per_part: int
) -> MaterializedTable:
    """Run one round, returning duplicate spans (null `bytes`) and unresolved spans (with `bytes`)."""
    pieces = materialize_table(_pieces(fragments, length, slack))
    repeated_anchors = (
        pieces.table.groupBy("anchor")
        .agg(F.sum("anchors").alias("pieces"), F.sum("windows").alias("all_windows"))
        .filter("pieces > 1")
        .selectExpr(
            "anchor", "pieces", f"int(ceil(all_windows / {windows_per_part})) AS parts"
        )
    )
    piece_key = F.struct(*_FRAGMENT_KEY, "offset")
    # Anchors and pieces both scale with the corpus, so never broadcast either side.
    candidates = join_salted(
        pieces.table,
        repeated_anchors,
        "anchor",
        "pieces",
        piece_key,
        may_broadcast=False,
    )
    partition_columns = {
        "part": F.pmod(F.xxhash64(piece_key), "parts").cast("int"),
        "divided": candidates.parts > 1,
    }
    candidate_fragments = _pieces_to_fragments(
        fragments, candidates.withColumns(partition_columns), length
    )

    def sort_parts(block: pa.RecordBatch) -> Iterator[list]:
        starts, sizes = run_starts_and_lengths(_part_start_mask(block))
        for chunk in slice_by_weight(
            np.add.reduceat(get_value_lengths(block["bytes"]), starts),
            4 * _CACHED_BYTES,
        ):
            yield from _sort_pieces(
                block.slice(starts[chunk.start], sizes[chunk].sum()), length
            )

    spans = map_groups(
        candidate_fragments,
        ["anchor", "part"],
        sort_parts,
        f"{_FRAGMENT_SCHEMA}, end int, bytes binary",
    )
    result = materialize_table(spans, open=F.count("bytes"))
    pieces.release()
    return result


def _run_rounds(
    texts: DataFrame, length: int, windows_per_part: int
) -> Iterator[MaterializedTable]:
    fragments = texts.selectExpr(*DOCUMENT_KEY, "0 AS start", "binary(text) AS bytes")
    fragments = fragments.filter(F.length("bytes") >= length)
    slack = length * 3 // 4
    while True:
        yield (result := _run_round(fragments, length, slack, windows_per_part))
        if not result.measures["open"]:
            return
        fragments = result.table.filter("bytes IS NOT NULL").select(
            *_FRAGMENT_KEY, "bytes"
        )
        slack //= 16


def _merge(block: pa.RecordBatch) -> Iterator[list]:
    yield [
        *block.select(DOCUMENT_KEY).columns,
        merge_spans(*unpack_spans(block["spans"]), len(block)),
    ]


def _remove_spans(block: pa.RecordBatch) -> Iterator[list]:
    data, offsets = unpack_bytes(block["text"])
    row_idx, starts, ends = unpack_spans(block["removed"])
    boundaries = np.column_stack(
        [offsets[row_idx] + starts, offsets[row_idx] + ends]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    cumulative_removed = lengths_to_offsets(ends - starts)[
        lengths_to_offsets(get_value_lengths(block["removed"]))
    ]
    yield [
        block["doc_id"],
        block["removed"],
        pack_bytes(kept_bytes, offsets - cumulative_removed),
    ]


def drop_repeated_substrings(
    documents: DataFrame, length: int = 200, windows_per_part: int = WINDOWS_PER_PART
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but
    never cross document boundaries. All occurrences are removed, including the first. Returns each
    row's `doc_id`, `removed` (the merged spans), `kept` (the remaining bytes, which may be split
    mid-character) and `n_removed`. `windows_per_part` bounds memory per task and does not affect
    the result.

    Nothing is removed from a text that is null, empty or shorter than `length`. Duplicate rows
    count as separate occurrences.
    """
    if length < 1 or windows_per_part < 2:
        raise ValueError(
            "A window has at least one byte, and a part at least two windows"
        )
    texts = wrap_documents(documents).select(*DOCUMENT_KEY, "text")
    round_results = list(_run_rounds(texts, length, windows_per_part))
    spans = union_all(result.table.filter("bytes IS NULL") for result in round_results)
    spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    with_spans = join_results(
        texts,
        map_blocks(
            spans, _merge, f"{DOCUMENT_KEY_SCHEMA}, removed {SPANS_TYPE}", "spans"
        ),
    )
    for result in round_results:
        result.release()
    with_spans = with_spans.select(
        "doc_id", "text", F.coalesce("removed", F.array()).alias("removed")
    )
    deduplicated = map_blocks(
        with_spans,
        _remove_spans,
        f"doc_id long, removed {SPANS_TYPE}, kept binary",
        "text",
    )
    return deduplicated.withColumn("n_removed", covered_length(F.col("removed")))
