"""Tests for job output schemas and, where a reference SQL query exists, job results."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.types import StructType

from tallyhouse.llm import cli, jobs, statements
from tests.support import assert_same_rows, rows

EXPECTED_SCHEMAS = {
    jobs.line_dedup: "doc_id long, n_lines long, n_dropped long, kept_sha256 string",
    jobs.language_id: "doc_id long, held_out boolean, lang_pred string, score double",
    jobs.warc_round_trip: """page_id long, payload_bytes long, payload_digest string,
        record_type string, refers_to long, error string""",
    jobs.toxicity_scores: """doc_id long, held_out boolean, score double, predicted int,
        nearest_example long, similarity double""",
    jobs.bpe_round_trip: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    jobs.simhash_groups: "doc_id long, fingerprint string, component_id long",
    jobs.substring_dedup: """doc_id long, n_bytes long, n_removed long, n_spans long,
        kept_sha256 string""",
    jobs.html_main_text: "page_id long, url string, text string, n_chars long",
    jobs.benchmark_overlap: """doc_id long, n_words long, n_hit long, n_items long,
        items_sha256 string, contaminated boolean""",
    jobs.nearest_neighbours: "query_id long, rank int, vec_id long, score double",
}
REFERENCE_QUERIES = {
    jobs.line_dedup: statements.LINE_DEDUP,
    jobs.warc_round_trip: statements.WARC_ROUND_TRIP,
    jobs.benchmark_overlap: statements.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[job]).simpleString()
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_sample_output_matches_reference_query(spark, small_sample, job):
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{small_sample}/{name}.parquet").create_view(name)
    assert_same_rows(
        job(spark, small_sample), connection.execute(REFERENCE_QUERIES[job]).fetchall()
    )


def test_cli_exposes_all_jobs_and_writes_output(spark, small_sample, tmp_path):
    assert set(cli.JOBS) == set(EXPECTED_SCHEMAS)
    output_path = str(tmp_path / "articles")
    cli.main(["html_main_text", small_sample, output_path])
    assert_same_rows(
        spark.read.parquet(output_path), rows(jobs.html_main_text(spark, small_sample))
    )
