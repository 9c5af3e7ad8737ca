"""Tests for line deduplication and the Bloom filters that select duplicate candidates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import DuplicateBloomFilter
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tests.llm.brute_force import remove_duplicate_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from tests.support import assert_same_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(0, 21_000, 1, 5).select(
        "id", F.xxhash64(F.col("id") % 20_000).alias("hash")
    )
    candidate_ids = {
        row.id
        for row in DuplicateBloomFilter.build(df, 21_000, 16).suspects(df).collect()
    }
    duplicate_ids = {*range(1000), *range(20_000, 21_000)}
    assert (
        duplicate_ids <= candidate_ids
        and len(candidate_ids - duplicate_ids) < 0.02 * 19_000
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_dedup_is_exact_with_saturated_bloom_filter(spark, either_plan, keep_first):
    variants = ("Share this", "  SHARE THIS\r", "\vshare this\f")
    texts = [
        f"{generate_text(n, 5)}\n{variants[n % 3]}\n\nnote {n % 14}\nshare this"
        for n in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Été",
        "été",
        "ÉTÉ",
        "alone\n" * 5,
        generate_text(1, 50_000).replace(" ", "\n"),
    ]
    input_df = documents(spark, texts)
    deduped_df = drop_repeated_lines(
        input_df, 3, keep_first=keep_first, bits_per_line=1
    )
    assert collect_sorted(deduped_df.fillna(""), "n_lines", "n_dropped", "text") == [
        (n_lines, n_lines - len(retained_lines), "\n".join(retained_lines))
        for n_lines, retained_lines in remove_duplicate_lines(texts, 3, keep_first)
    ]


def test_duplicate_rows_count_once_and_shared_or_null_ids_stay_separate(
    spark, either_plan
):
    texts = ["own\nmenu", "own\nmenu", "menu\nother", "x\nmenu", "menu", None]
    input_df = documents(spark, texts, ids=[1, 1, 1, None, None, 2])
    deduped_df = drop_repeated_lines(input_df, min_documents=2)
    assert deduped_df.columns == [*input_df.columns, "n_lines", "n_dropped"]
    expected = [
        (1, "own"),
        (1, "own"),
        (1, "other"),
        (None, "x"),
        (None, ""),
        (2, None),
    ]
    assert_same_rows(
        deduped_df["doc_id", "text", "dropped"], [(*row, "mine") for row in expected]
    )


def test_keeps_duplicate_lines_below_min_length(spark):
    texts = [f"{n}\nüü\nüüü" for n in range(2)]
    deduped_df = drop_repeated_lines(
        documents(spark, texts), min_documents=2, min_length=3
    )
    assert collect_sorted(deduped_df, "text") == [("0\nüü",), ("1\nüü",)]
