"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

Every stage takes the Spark session, the documents and the input table directory. All stages except
the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.workspace import materialize_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more, using a model trained on `labels`.

    Null and empty texts score the same as any text with no predictive words. Duplicate rows get
    the same score.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and update `n_chars` on modified rows.

    All rows are kept, even if their text becomes empty. Null text stays null.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    cleaned_df = drop_repeated_lines(nested_df, min_documents=10)
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", F.length("text").cast("long"))
    document = F.when(F.col("n_dropped") > 0, updated_doc).otherwise(F.col("document"))
    return cleaned_df.select(document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id in each near-duplicate group.

    Texts that are null or have no words form a single group. Exact duplicate rows are also grouped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark_df = jobs.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, window=13, min_percent=5)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids` and digests of the ids and decoded text. Null text yields no tokens."""
    return jobs.tokenize_documents(docs, jobs.load_multilingual_vocabulary(spark))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize_table(stage(spark, docs, sf_dir))
        if previous:
            previous.release()
        docs, previous = materialized.table, materialized
    return docs
