"""Sparse TF-IDF vectorization and feature selection for binary text classification.

A term is a lowercased sequence of letters, marks and digits. It is selected if a likelihood-ratio
test shows that its presence is positively or negatively associated with the label (Dunning,
Computational Linguistics 1993). Dropping all other terms improves nearest-neighbour classifiers
(Yang and Pedersen, "A comparative study on feature selection in text categorization", ICML 1997).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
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
    concat_ranges,
    unpack_lists,
)
from tallyhouse.llm.characters import as_text, normalize_code_points, split_at_spaces
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.tasks import map_blocks
from tallyhouse.sources.workspace import materialize_table

# Cross-validation holds out each fold in turn. Holding out index NUM_FOLDS keeps all folds.
NUM_FOLDS = 4

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
_COUNT_BLOCK_BYTES = 4 * 1024**2
_LABEL_FOLD_COLUMNS = [
    [f"label_{label}_fold_{fold}" for fold in range(NUM_FOLDS)] for label in (0, 1)
]


@dataclass(frozen=True)
class SparseRows:
    """Sparse row vectors, stored as concatenated `indexes` and `values` with per-row `lengths`."""

    indexes: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def unpack(cls, indexes: pa.Array, values: pa.Array) -> SparseRows:
        return cls(unpack_lists(indexes)[0], *unpack_lists(values))

    def take(self, row_ids: np.ndarray) -> SparseRows:
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[row_ids], self.lengths[row_ids]
        )
        return SparseRows(
            self.indexes[entries], self.values[entries], self.lengths[row_ids]
        )

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to L2-normalized (1 + log count) * idf, dropping terms with zero IDF."""
        has_idf = idf[self.indexes] > 0
        term_ids = self.indexes[has_idf]
        row_ids = lengths_to_run_ids(self.lengths)[has_idf]
        weights = (1 + np.log(self.values[has_idf])) * idf[term_ids]
        norms = np.sqrt(np.bincount(row_ids, weights**2))
        lengths = np.bincount(row_ids, minlength=len(self.lengths))
        return SparseRows(term_ids, weights / norms[row_ids], lengths)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized = [
        as_text(normalize_code_points(_WORD_CHARACTERS, text))
        for text in texts.to_pylist()
    ]
    return split_at_spaces(pa.array(normalized, pa.string()))


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count the occurrences of each vocabulary term in each text."""
    tokens, row_ids = _tokenize(texts)
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (row_ids << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return SparseRows(
        pairs & 0xFFFFFFFF, counts, np.bincount(pairs >> 32, minlength=len(texts))
    )


def _count_document_frequencies(block: pa.RecordBatch) -> Iterator[list]:
    """Count the texts that contain each term, by label and fold."""
    tokens, row_ids = _tokenize(block["text"])
    tokens = tokens.dictionary_encode()
    pairs = np.sort(row_ids << 32 | tokens.indices.to_numpy())
    pairs = pairs[run_start_mask(pairs)]
    label_fold_ids = (NUM_FOLDS * block["label"].to_numpy() + block["fold"].to_numpy())[
        pairs >> 32
    ]
    num_terms = len(tokens.dictionary)
    counts = np.bincount(
        label_fold_ids * num_terms + (pairs & 0xFFFFFFFF),
        minlength=2 * NUM_FOLDS * num_terms,
    )
    yield [tokens.dictionary, *counts.reshape(2 * NUM_FOLDS, num_terms)]


def _association_score(held_out_fold: int, totals: Mapping[str, int | None]) -> Column:
    """Return the G-test statistic comparing a term's label distribution with that of all terms."""
    columns_by_label = [
        names[:held_out_fold] + names[held_out_fold + 1 :]
        for names in _LABEL_FOLD_COLUMNS
    ]
    label_totals = [
        sum(totals[name] or 0 for name in names) for names in columns_by_label
    ]
    if not all(label_totals):
        return F.lit(0.0)
    observed = [f"({' + '.join(names)})" for names in columns_by_label]
    expected = [
        f"({' + '.join(observed)}) * {total / sum(label_totals)}D"
        for total in label_totals
    ]
    summands = (
        f"if({obs} > 0, {obs} * ln({obs} / ({exp})), 0)"
        for obs, exp in zip(observed, expected)
    )
    return 2 * F.expr(" + ".join(summands))


def select_terms(
    labelled_df: DataFrame, num_texts: int, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Select the most discriminative terms from rows of `text`, `label` (0 or 1) and `fold`.

    The significance threshold keeps the per-term false positive rate below 1 / `num_texts`, since
    a larger corpus has more terms to test. Returns the terms and, for each held-out fold, a mask
    of those selected by the remaining folds.
    """
    threshold = 2 * math.log(num_texts + 2)
    sums = {name: F.sum(name) for names in _LABEL_FOLD_COLUMNS for name in names}
    schema = ", ".join(["term string", *(f"{name} int" for name in sums)])
    block_counts_df = map_blocks(
        labelled_df, _count_document_frequencies, schema, "text", _COUNT_BLOCK_BYTES
    )
    frequencies = materialize_table(
        block_counts_df.groupBy("term").agg(*(sums[name].alias(name) for name in sums)),
        **sums,
    )
    scores = F.array(
        *(
            _association_score(fold, frequencies.measures)
            for fold in range(NUM_FOLDS + 1)
        )
    )
    selected = (
        frequencies.table.select("term", scores.alias("strengths"))
        .filter(F.array_max("strengths") >= threshold)
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    frequencies.release()
    scores, _ = unpack_lists(selected["strengths"].combine_chunks())
    return (
        selected["term"].combine_chunks(),
        scores.reshape(-1, NUM_FOLDS + 1).T >= threshold,
    )


def inverse_document_frequencies(
    documents: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    """Compute smoothed IDF over all rows: 1 + log((1 + documents) / (1 + document frequency))."""
    total_index = len(vocabulary)

    def count_documents(block: pa.RecordBatch) -> Iterator[list]:
        term_ids = count_terms(block["text"], vocabulary).indexes
        unique_term_ids, counts = np.unique(term_ids, return_counts=True)
        yield [np.append(unique_term_ids, total_index), np.append(counts, len(block))]

    texts_df = documents.select(sanitize_text().alias("text"))
    block_counts_df = map_blocks(
        texts_df, count_documents, "term int, texts int", weigh="text"
    )
    frequencies = np.ones(total_index + 1)
    for term_id, count in block_counts_df.groupBy("term").sum("texts").collect():
        frequencies[term_id] += count
    return 1 + np.log(frequencies[total_index] / frequencies[:total_index])
