"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Each
job reads full tables and returns an auditable report, with texts represented as SHA-256 digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, toxicity, vector_search
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.html_extraction import extract_text
from tallyhouse.llm.language import identify_language, learn_profiles
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.merge_replay import Vocabulary
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.substring_dedup import drop_repeated_substrings
from tallyhouse.llm.vector_index import build_index
from tallyhouse.llm.warc_reading import read_warc, resolve_revisits
from tallyhouse.llm.warc_writing import write_warc
from tallyhouse.operators.combining import estimate_size_bytes
from tallyhouse.sources.workspace import output_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_BYTES_PER_CORE = 1024**2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if the scan would use fewer tasks than there are cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = estimate_size_bytes(df) // _BYTES_PER_CORE
    return (
        df.repartition(min(n_partitions, n_cores))
        if 1 < n_partitions < 3 * n_cores
        else df
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC32 of the id, reproducible in other tools. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _sha256(column: Column | str, alias: str) -> Column:
    return F.sha2(column, 256).alias(alias)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that appear in ten or more documents and report the removals per document."""
    deduplicated = drop_repeated_lines(
        read_table(spark, folder, "documents"), min_documents=10
    )
    text_digest = _sha256(F.coalesce("text", F.lit("")), "kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_digest)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles trained on two thirds of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_language(
        documents, learn_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and report the result for each page."""
    warc_dir = output_folder(spark, output_dir, "warc").path
    write_warc(read_table(spark, folder, "pages"), warc_dir)
    payload_columns = F.length("payload").cast("long").alias("payload_bytes"), _sha256(
        "payload", "digest"
    )
    columns = [
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        "error",
        *payload_columns,
    ]
    records = read_warc(spark, warc_dir, columns)
    return resolve_revisits(records, "page_id", "payload_bytes", "digest").selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(digest, original.digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "error",
    )


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents, using three quarters of the folder's labels."""
    labels = read_table(spark, folder, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~_in_fold(2, 4)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and report its nearest labelled example."""
    documents = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(
        documents, train_toxicity_model(spark, documents, folder)
    )
    return scored.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.get("evidence", 0)["doc_id"].alias("nearest_example"),
        F.get("evidence", 0)["similarity"].alias("similarity"),
    )


def load_multilingual_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the BPE ranks from the local `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    rank_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.read_vocabulary(spark, f"file:{rank_path.absolute()}")


def tokenize_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    return bpe.encode(documents, vocabulary, and_decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), "ids_sha256"
        ),
        _sha256("decoded", "decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    vocabulary = load_multilingual_vocabulary(spark, tokenizer_dir)
    return tokenize_documents(read_table(spark, folder, "documents"), vocabulary).drop(
        "token_ids"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by linking SimHash fingerprints within Hamming distance 4."""
    documents = read_table(spark, folder, "documents")
    groups = group_near_duplicates(documents, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and report the removals per document."""
    return drop_repeated_substrings(
        read_table(spark, folder, "documents"), length=200
    ).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("kept", "kept_sha256"),
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word-level 13-gram overlap with the benchmark items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return find_contamination(documents, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        _sha256(F.array_join(item_ids, ","), "items_sha256"),
        "contaminated",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.search(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )
