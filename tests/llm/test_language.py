"""Tests for language identification using rank-order n-gram profiles."""

from __future__ import annotations

from collections import Counter

import pytest
import regex

from tallyhouse.llm import jobs
from tallyhouse.llm.language import identify_language, learn_profiles
from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
    table,
)

ALPHABETS = {"xa": "aeinrst", "xb": "aeiouéçlm", "xc": "авгдеик"}


def build_ngram_profile(text: str, size: int) -> dict[str, int]:
    padded = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predictions_and_scores_match_out_of_place_distance(spark):
    size = 60
    train_texts = {
        lang: generate_text(lang, 300, alphabet) for lang, alphabet in ALPHABETS.items()
    }
    examples = [*train_texts.items(), (None, "zzz " * 500), ("xa", None)]
    profiles = learn_profiles(table(spark, examples, "lang string, text string"), size)
    texts = [
        generate_text(n, n, alphabet).title()
        for alphabet in ALPHABETS.values()
        for n in (1, 9, 30_000)
    ]
    texts += ["Ein 3. Test, é!", "東京", texts[0]]

    def predict_language(text: str) -> tuple:
        doc_profile = build_ngram_profile(text, size)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - r) if g in ranks else size
                    for g, r in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in (
                (lang, build_ngram_profile(train_text, size))
                for lang, train_text in train_texts.items()
            )
        )
        return lang, pytest.approx(1 - distance / len(doc_profile) / size)

    non_alpha_texts = [None, "", " \n", "12 - 34", "👍́"]
    result_df = identify_language(
        documents(spark, texts + non_alpha_texts), profiles, size
    )
    assert collect_sorted(result_df, "lang_pred", "score") == [
        *map(predict_language, texts),
        *[("und", 0)] * 5,
    ]


def test_language_is_undetermined_without_labelled_examples(spark):
    profiles = learn_profiles(
        table(spark, [(None, "words")], "lang string, text string")
    )
    result_df = identify_language(documents(spark, ["words"], ids=[None]), profiles)
    assert collect_sorted(result_df, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy_meets_threshold(spark, sample):
    predictions = collect_sorted(
        jobs.language_id(spark, sample), "held_out", "lang_pred"
    )
    pairs = zip(predictions, read_sample_rows(sample, "documents"), strict=True)
    is_correct = [
        predicted == row["lang"] for (held_out, predicted), row in pairs if held_out
    ]
    assert len(is_correct) > len(predictions) / 4 and sum(is_correct) >= 0.98 * len(
        is_correct
    )
