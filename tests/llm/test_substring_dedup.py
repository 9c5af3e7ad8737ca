"""Tests for substring deduplication against a brute-force count of every window."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.substring_dedup import drop_repeated_substrings
from tallyhouse.llm.suffixes import sort_to_depth
from tests.llm.brute_force import encoded, remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
    sha256,
)


def assert_matches_brute_force(spark, texts, length, ids=None, **options):
    ids = ids or range(len(texts))
    deduped_rows = drop_repeated_substrings(
        documents(spark, texts, ids), length, **options
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), row.kept, row.n_removed)
        for row in deduped_rows
    ]
    expected = [
        (doc_id, spans, retained_bytes, len(encoded(text)) - len(retained_bytes))
        for doc_id, text, (spans, retained_bytes) in zip(
            ids, texts, remove_duplicate_substrings(texts, length)
        )
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"abcdefg"]), min_size=21),
    st.integers(1, 21),
)
def test_radix_sort_orders_and_groups_windows(parts, depth):
    data = b"".join(parts)
    starts = np.arange(len(data) - depth + 1)
    order, is_group_start = sort_to_depth(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    windows = [data[i : i + depth] for i in order]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert is_group_start.tolist() == [
        prev != curr for prev, curr in zip([None, *windows], windows)
    ]


def test_handles_edge_cases_periodic_texts_and_repeats_near_min_length(spark):
    passage = generate_text("passage", 200)
    split_passage = generate_text("halved", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        f"X{passage[:200]}Y",
        f"Z{passage[:200]}",
        f"Q{passage[300:499]}Q",
    ]
    texts += [
        f"R{passage[300:499]}R",
        split_passage[:400],
        split_passage[400:],
        split_passage[250:550],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "é" * 30_000,
        "xyz" * 68,
        "uvw" * 67,
        generate_text(1, 25) * 3,
    ]
    texts += [f"{passage[600:850]} {generate_text(2, 60_000)} {passage[600:850]}"]
    assert_matches_brute_force(spark, texts, 200)


def test_high_frequency_passage_is_sorted_in_chunks(spark, without_broadcasts):
    passage = generate_text("passage", 30)
    texts = [
        f"{generate_text(n % 45, 40)}{passage}{generate_text(n % 50 + 100, 40)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(n, 9, 'xy')} {generate_text('long', 60)} {generate_text(-n, 9, 'xy')}"
        for n in range(60)
    ]
    assert_matches_brute_force(spark, texts, 200, windows_per_part=16)


@pytest.mark.parametrize("length", [1, 7, 20])
def test_short_windows_with_duplicate_rows_and_null_ids(spark, length):
    texts = [generate_text(n, 40, "ab") for n in (0, 0, 1, 2, 3, 4)] + ["q"]
    assert_matches_brute_force(spark, texts, length, ids=[1, 1, 1, None, None, 2, 3])


def test_sample_dedup_matches_brute_force(spark, small_sample):
    texts = [row["text"] for row in read_sample_rows(small_sample, "documents")]
    report_df = jobs.substring_dedup(spark, small_sample)
    assert collect_sorted(
        report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (
            len(encoded(text)),
            len(encoded(text)) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for text, (spans, retained_bytes) in zip(
            texts, remove_duplicate_substrings(texts, 200)
        )
    ]
