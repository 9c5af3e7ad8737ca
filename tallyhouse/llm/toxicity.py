"""Toxicity scoring with a k-nearest-neighbour classifier over TF-IDF cosine similarity.

Abuse is typically a few words in a long text, so neighbours over the full vocabulary would only
match a document's language and topic. The vectors therefore use only terms associated with the
label. The exact nearest labelled examples are retrieved from a block-max index, and their votes are
weighted by similarity. A logistic regression fitted on cross-validated votes calibrates the result
to a probability, and the examples are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_run_ids,
    pack_lists,
    pack_structs,
)
from tallyhouse.llm.block_max import BlockMaxIndex
from tallyhouse.llm.documents import join_results, sanitize_text, with_struct_fields
from tallyhouse.llm.tasks import map_blocks, map_values
from tallyhouse.llm.terms import (
    NUM_FOLDS,
    SparseRows,
    count_terms,
    inverse_document_frequencies,
    select_terms,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.workspace import MaterializedTable, materialize_table

TOXICITY_THRESHOLD = 0.3


class ExampleIndex:
    """A nearest-neighbour index over the TF-IDF vectors of labelled examples."""

    def __init__(self, rows: pa.StructArray, idf: np.ndarray, neighbours: int) -> None:
        vectors = SparseRows.unpack(rows.field("terms"), rows.field("counts")).tf_idf(
            idf
        )
        # Cluster examples by their highest-weighted term to keep the block-max bounds tight.
        row_ids = lengths_to_run_ids(vectors.lengths)
        top_entries = np.lexsort((-vectors.values, row_ids))[run_start_mask(row_ids)]
        order = row_ids[
            top_entries[
                np.lexsort((-vectors.values[top_entries], vectors.indexes[top_entries]))
            ]
        ]
        vectors = vectors.take(order)
        self.doc_ids = rows.field("doc_id").to_numpy()[order]
        self.toxic = rows.field("label").to_numpy()[order]
        self.idf, self.neighbours = idf, neighbours
        self._index = BlockMaxIndex(
            vectors.indexes, vectors.values, vectors.lengths, len(idf)
        )

    def nearest(self, term_counts: SparseRows) -> SparseRows:
        """Return the indexes and cosine similarities of the nearest examples for each row."""
        queries = term_counts.tf_idf(self.idf)
        offsets = lengths_to_offsets(queries.lengths)
        results = [(np.empty(0, np.int64), np.empty(0))]
        lengths = np.zeros_like(queries.lengths)
        for row in np.flatnonzero(queries.lengths):
            entries = slice(offsets[row], offsets[row + 1])
            results.append(
                self._index.nearest(
                    queries.indexes[entries], queries.values[entries], self.neighbours
                )
            )
            lengths[row] = len(results[-1][0])
        return SparseRows(*map(np.concatenate, zip(*results)), lengths)

    def votes(self, nearest: SparseRows) -> np.ndarray:
        """Return each row's weighted fraction of toxic votes.

        Adding 1 to the denominator prevents distant examples alone from producing a high score.
        """
        row_ids = lengths_to_run_ids(nearest.lengths)
        weights = nearest.values**2
        num_rows = len(nearest.lengths)
        toxic_weights = np.bincount(
            row_ids, weights * self.toxic[nearest.indexes], num_rows
        )
        return toxic_weights / (np.bincount(row_ids, weights, num_rows) + 1)


def _logistic(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    examples: ExampleIndex
    intercept: float
    slope: float

    @property
    def terms(self) -> list[str]:
        """The terms used for scoring. Other vocabulary terms were only used in cross-validation."""
        return self.vocabulary.filter(self.examples.idf > 0).to_pylist()

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and evidence for each text."""
        nearest = self.examples.nearest(count_terms(texts, self.vocabulary))
        evidence = pack_structs(
            doc_id=self.examples.doc_ids[nearest.indexes],
            toxic=self.examples.toxic[nearest.indexes],
            similarity=nearest.values,
        )
        return pack_structs(
            score=_logistic(self.intercept + self.slope * self.examples.votes(nearest)),
            evidence=pack_lists(evidence, nearest.lengths),
        )


def _get_distinct_labelled_texts(
    documents: DataFrame, labels: DataFrame
) -> MaterializedTable:
    """Deduplicate labelled texts so that duplicates become a single example in a single fold."""
    valid_labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(toxic) != 0) AS label"
    ).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    distinct_df = (
        join_results(texts_df, valid_labels_df, "inner", ["doc_id"])
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.expr("int(avg(label) >= 0.5) AS label"))
    )
    return materialize_table(
        distinct_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )


def _compute_term_counts(
    labelled_df: DataFrame, vocabulary: pa.Array
) -> MaterializedTable:
    def count_block_terms(block: pa.RecordBatch) -> Iterator[list]:
        counts = count_terms(block["text"], vocabulary)
        list_columns = (
            pack_lists(values, counts.lengths)
            for values in (counts.indexes, counts.values)
        )
        yield [*block.select(["doc_id", "label", "fold"]).columns, *list_columns]

    schema = "doc_id long, label int, fold int, terms array<int>, counts array<int>"
    return materialize_table(
        map_blocks(labelled_df, count_block_terms, schema, weigh="text")
    )


def _sample_examples(
    term_counts_df: DataFrame, max_examples: int, max_postings: int
) -> pa.StructArray:
    """Sample examples in `doc_id` hash order, within both `max_examples` and `max_postings`."""
    ordered_df = term_counts_df.filter("size(terms) > 0").orderBy(
        F.xxhash64("doc_id"), "doc_id", "terms"
    )
    posting_counts = (
        ordered_df.select(F.size("terms")).limit(max_examples).toArrow()[0].to_numpy()
    )
    sample_size = int(np.searchsorted(posting_counts.cumsum(), max_postings, "right"))
    return (
        ordered_df.select(F.struct("*"))
        .limit(sample_size)
        .toArrow()[0]
        .combine_chunks()
    )


def _cross_validated_votes(
    term_counts_df: DataFrame, fold_models: list[ExampleIndex]
) -> np.ndarray:
    """Compute out-of-fold votes and return them as rows of (vote, label, text count)."""
    broadcast_models = term_counts_df.sparkSession.sparkContext.broadcast(fold_models)

    def compute_votes(block: pa.RecordBatch) -> Iterator[list]:
        for fold, model in enumerate(broadcast_models.value):
            held_out = block.filter(pc.equal(block["fold"], fold))
            nearest = model.nearest(
                SparseRows.unpack(held_out["terms"], held_out["counts"])
            )
            yield [model.votes(nearest).round(3), held_out["label"]]

    votes_df = map_blocks(
        term_counts_df, compute_votes, "vote double, label int", weigh="terms"
    )
    vote_counts = np.array(
        sorted(votes_df.groupBy("vote", "label").count().collect())
    ).reshape(-1, 3)
    broadcast_models.destroy()
    return vote_counts


def fit_calibration_curve(
    votes: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return its intercept and slope.

    A weak prior regularizes the fit when there are few or no labels.
    """
    prior = np.array([-2.0, 4.0])
    prior_precision = 0.25
    design = np.column_stack([np.ones_like(votes), votes])
    coefficients = prior.copy()
    for _ in range(100):
        probs = _logistic(design @ coefficients)
        gradient = design.T @ (sample_weights * (probs - labels)) + prior_precision * (
            coefficients - prior
        )
        hessian = (
            design.T * sample_weights * probs * (1 - probs)
        ) @ design + prior_precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 50,
    max_terms: int = 20_000,
    max_examples: int = 100_000,
    max_postings: int = 1_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that appear in `labels` (`doc_id`, `toxic`).

    Term selection and calibration use all labelled texts; document frequencies use all documents.
    The model is broadcast, so it is limited to `max_terms` terms and a random sample of at most
    `max_examples` examples with at most `max_postings` postings in total.

    Labels with a null value or id are ignored, and an id with conflicting labels counts as toxic.
    Duplicate texts become one example with their majority label, toxic on a tie. Unless both
    classes are present, every text gets the same score: approximately the fraction of toxic
    examples, or 0.12 if there are no examples.
    """
    labelled = _get_distinct_labelled_texts(documents, labels)
    vocabulary, term_masks = select_terms(labelled.table, labelled.rows, max_terms)
    idf, term_counts = run_concurrently(
        documents.sparkSession,
        lambda: inverse_document_frequencies(documents, vocabulary),
        lambda: _compute_term_counts(labelled.table, vocabulary),
    )
    labelled.release()
    sample = _sample_examples(term_counts.table, max_examples, max_postings)
    *fold_models, full_model = (
        ExampleIndex(
            sample.filter(pc.not_equal(sample.field("fold"), fold)),
            idf * term_mask,
            neighbours,
        )
        for fold, term_mask in enumerate(term_masks)
    )
    coefficients = fit_calibration_curve(
        *_cross_validated_votes(term_counts.table, fold_models).T
    )
    term_counts.release()
    return ToxicityModel(vocabulary, full_model, *coefficients)


def _prediction_column(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_values(
        documents.sparkSession,
        sanitize_text(),
        lambda texts: broadcast_model.value.assess(texts),
        "score double, evidence array<struct<doc_id long, toxic int, similarity double>>",
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability as `score` and the nearest examples as `evidence`.

    Only `text` is read. A text that is null, empty or shares no term with any example gets no
    evidence and no toxic votes. Ties between equally similar examples are broken deterministically.
    """
    return with_struct_fields(
        documents, _prediction_column(documents, model), "score", "evidence"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below `threshold`. Does not trigger a shuffle."""
    return documents.filter(_prediction_column(documents, model)["score"] < threshold)
