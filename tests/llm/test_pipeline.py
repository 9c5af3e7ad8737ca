"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallyhouse.sources.workspace import materialize
from tests.llm.brute_force import build_tokenizer
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import assert_same_rows, column

DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long, lang string, n_lines string"
CLEAN_DOCS = {n: generate_text(n, 400, "abc") for n in range(40)}
TOXIC_DOCS = {n: f"{generate_text(n, 20, 'abc')} zorx" for n in range(100, 130)}
BENCHMARK_QUESTION = generate_text("question", 30)

# The long footer makes the duplicate differ from its original and dilutes the benchmark overlap.
# Both cases are detected only if line deduplication has already removed the footer.
FOOTER = "\n" + generate_text("footer", 1000, "abc")
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[0].upper(),
    201: BENCHMARK_QUESTION + FOOTER,
    202: None,
    203: FOOTER,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *((n, text + FOOTER) for n, text in (CLEAN_DOCS | TOXIC_DOCS).items()),
        *EDGE_CASE_DOCS.items(),
    ]
    rows = [
        (n, text, text and len(text)) for n, text in [*texts, texts[1], (None, "no id")]
    ]
    labels = [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS]
    tables = {
        "documents": with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus))
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "NOT n_chars <=> length(text) OR n_lines IS NOT NULL"
        ).isEmpty()
        removed_ids[name], docs_df = (
            set(column(docs_df, "doc_id")) - set(column(result_df, "doc_id")),
            result_df,
        )
    assert removed_ids == {
        "toxicity": set(TOXIC_DOCS),
        "line_dedup": set(),
        "simhash_near_dedup": {200, 203},
        "decontamination": {201},
    }


def test_pipeline_returns_token_ids_of_cleaned_texts(spark, corpus):
    encode = build_tokenizer().encode_ordinary
    expected_texts = CLEAN_DOCS | {202: "", None: "no id"}
    tokens_df = corpus_pipeline.run(spark, corpus)["doc_id", "token_ids"]
    assert_same_rows(
        tokens_df, [(doc_id, encode(text)) for doc_id, text in expected_texts.items()]
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
