"""Tests for decontamination against a brute-force reference. Benchmark items are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import (
    BENCHMARK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.suffixes import SEPARATOR_ID, SuffixArray
from tests.llm.brute_force import find_benchmark_overlap
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, table
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id string, text string"


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@given(
    st.lists(st.sampled_from([SEPARATOR_ID, 1, 1, 1, 2, 2])),
    st.lists(st.integers(1, 2), min_size=1),
)
def test_binary_search_finds_every_occurrence(tokens, pattern):
    index = SuffixArray(np.array([*tokens, SEPARATOR_ID]))
    starts = np.arange(len(pattern))
    match_ranges = index.find(np.array(pattern), starts, len(pattern) - starts)
    for suffix, first, count in zip((pattern[i:] for i in starts), *match_ranges):
        positions = [
            i for i in range(len(tokens)) if tokens[i : i + len(suffix)] == suffix
        ]
        assert sorted(index.order[first : first + count]) == positions


@pytest.mark.parametrize("benchmark_bytes", [BENCHMARK_BYTES, 400])
def test_overlap_matches_brute_force_for_any_benchmark_chunk_size(
    spark, benchmark_bytes
):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A_", "é, ", "É\n", "7-"], k=n_words))

    items = [
        (str(n % 7), make_text(n_words))
        for n, n_words in enumerate([3, 4, 5, 6, 9, 20, 30, 12])
    ]
    items += [items[0], (None, "b b b b b b b"), ("empty", "?!"), ("null", None)]
    texts = [*EDGE_CASE_TEXTS, *map(make_text, range(60)), "b " * 30_000]
    input_df = documents(spark, texts)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    report_df = find_contamination(
        input_df, benchmark_df, window=5, benchmark_bytes=benchmark_bytes
    )
    actual = collect_sorted(report_df, "n_words", "n_hit", "matches.item_id")
    assert [
        (n_words, n_hit, set(ids)) for n_words, n_hit, ids in actual
    ] == find_benchmark_overlap(texts, items, 5)


def test_reports_longest_match_per_item(spark):
    benchmark_df = table(
        spark, [("q", make_numbered_words(0, 50)), ("r", "W45; w46")], ITEMS_SCHEMA
    )
    texts = [
        f"x {make_numbered_words(0, 13)} x {make_numbered_words(30, 48)}",
        make_numbered_words(0, 12),
        make_numbered_words(12, 24),
    ]
    report_df = find_contamination(documents(spark, texts).coalesce(1), benchmark_df)
    assert collect_sorted(report_df, "n_hit", "matches") == [
        (31, [("q", 15, 30, 18), ("r", 30, 0, 2)]),
        (0, []),
        (0, []),
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = make_numbered_words(0, 13)
    texts = [
        passage + " x" * 247,
        passage + " x" * 248,
        passage,
        passage,
        None,
        "x",
        "x",
    ]
    input_df = documents(spark, texts, ids=[1, 2, None, 2, None, 3, 3])
    clean_df = drop_contaminated(input_df, table(spark, [("q", passage)], ITEMS_SCHEMA))
    assert clean_df.columns == input_df.columns
    assert_same_rows(
        clean_df["doc_id", "found"], [(doc_id, "mine") for doc_id in (2, None, 3, 3)]
    )
    assert drop_contaminated(input_df, table(spark, [], ITEMS_SCHEMA)).count() == len(
        texts
    )
