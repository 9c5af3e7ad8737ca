"""Tests for k-NN toxicity scoring. The "insults" are synthetic nonsense words."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.block_max import BlockMaxIndex
from tallyhouse.llm.toxicity import (
    drop_toxic,
    fit_calibration_curve,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import column

INSULTS = ("zorx", "quux", "vrexy", "wuzz")
LABELS_SCHEMA = "doc_id long, toxic int"


def build_block_max_index(dense: np.ndarray) -> BlockMaxIndex:
    rows, terms = np.nonzero(dense)
    return BlockMaxIndex(
        terms, dense[rows, terms], (dense > 0).sum(axis=1), dense.shape[1]
    )


@pytest.mark.parametrize("levels", [3, 1024])
def test_index_matches_full_scan_including_ties(levels):
    rng = np.random.default_rng(levels)
    dense = rng.integers(1, levels, (3000, 40)) * (rng.random((3000, 40)) < 0.1) / 1024
    index = build_block_max_index(dense)
    for query in dense[:100]:
        scores = dense @ query
        expected_ids = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        actual_ids, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )


def test_index_prunes_low_scoring_blocks(monkeypatch):
    index = build_block_max_index(np.linspace(0.1, 1, 6400)[:, None])
    blocks_read = []
    score_fn = index._scores
    monkeypatch.setattr(
        index, "_scores", lambda *args: blocks_read.extend(args[0]) or score_fn(*args)
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [6399, 6398]
    assert len(blocks_read) < 10


def test_calibration_recovers_logistic_coefficients():
    votes = np.linspace(0, 1, 11)
    probs = 1 / (1 + np.exp(5 - 9 * votes))
    curve = fit_calibration_curve(
        np.tile(votes, 2), np.repeat([1, 0], 11), 1e6 * np.append(probs, 1 - probs)
    )
    assert curve == pytest.approx([-5, 9], abs=0.01)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    def make_text(doc_id: int) -> str:
        insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 5 == 0 else []
        return " ".join([generate_text(doc_id, 40, "abc"), *insults])

    return list(map(make_text, range(300)))


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (1, None), (0, 0), (5, 1), (999, 1)]
    return table(
        spark, [(n, int(n % 5 == 0)) for n in range(200)] + edge_cases, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, texts, labels):
    return fit_toxicity(documents(spark, texts), labels, neighbours=5)


def test_evidence_lists_nearest_examples_by_tf_idf_cosine(spark, texts, model):
    vocabulary = model.terms
    term_counts = [Counter(text.split()) for text in texts]
    idf = [
        1 + math.log(301 / (1 + sum(term in counts for counts in term_counts)))
        for term in vocabulary
    ]
    tf = [
        [counts[term] and 1 + math.log(counts[term]) for term in vocabulary]
        for counts in term_counts
    ]
    vectors = np.array(tf) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    assert set(INSULTS) <= set(vocabulary)

    scored = collect_sorted(
        score_toxicity(documents(spark, texts), model), "score", "evidence"
    )
    for doc_id, (score, evidence) in list(enumerate(scored))[200:]:
        cosines = vectors[:200] @ vectors[doc_id]
        expected = pytest.approx(sorted(cosines[cosines > 0], reverse=True)[:5])
        assert [example.similarity for example in evidence] == expected
        assert [cosines[example.doc_id] for example in evidence] == expected
        assert (score >= 0.3) == (doc_id % 5 == 0)


def test_drop_toxic_keeps_edge_cases_and_detects_trailing_insult(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "xy " * 300_000,
        "xy " * 300_000 + "“ZORX!”",
        "zorx",
        "zorx",
    ]
    input_df = documents(spark, texts, ids=[None, *range(8), 20, 21, 21])
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns and set(
        column(filtered_df, "doc_id")
    ) == {None, *range(8)}


def test_model_respects_term_and_posting_limits(
    spark, without_broadcasts, texts, labels
):
    model = fit_toxicity(documents(spark, texts), labels, max_terms=1, max_postings=9)
    assert len(model.terms) == 1 and len(model.examples.doc_ids) == 9


def test_scores_are_low_without_toxic_examples(spark):
    input_df = documents(spark, ["a b", "a b", None])
    model = fit_toxicity(
        input_df, table(spark, [(0, 0), (1, 0), (2, 0)], LABELS_SCHEMA)
    )
    assert all(
        0 < score < 0.12 for score in column(score_toxicity(input_df, model), "score")
    )


def test_held_out_f1_meets_threshold_without_label_leakage(spark, sample):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample, "labels")
    }
    scored = jobs.toxicity_scores(spark, sample).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in true_labels
    }
    assert not held_out.keys() & {row.nearest_example for row in scored}
    confusion = Counter(
        (true_labels[doc_id], predicted) for doc_id, predicted in held_out.items()
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.7
    )
