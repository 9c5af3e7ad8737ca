"""Language identification using n-gram rank-order profiles.

A profile lists a text's most frequent character n-grams in descending order of frequency. Each
document is assigned the language whose profile is nearest to its own by out-of-place distance: the
sum of absolute rank differences over the document's n-grams (Cavnar and Trenkle, "N-gram-based text
categorization", SDAIR 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.characters import SPACE, normalize_code_points
from tallyhouse.llm.documents import sanitize_text, with_struct_fields
from tallyhouse.llm.tasks import map_blocks, map_values
from tallyhouse.sources.workspace import materialize_table

UNDETERMINED = "und"
PROFILE_SIZE = 1000

# Size limit for the broadcast rank table (languages x distinct n-grams, four bytes per cell).
MAX_RANK_CELLS = 64 * 1024**2

_LETTER = regex.compile(r"\p{L}")
_WORD_CHARACTERS = r"[\p{L}\p{M}]"
_CODE_POINT_BITS = 21


def extract_ngrams(text: str) -> np.ndarray:
    """Return the character 1-, 2- and 3-grams of each space-padded word, packed as integers."""
    codes = normalize_code_points(_WORD_CHARACTERS, f" {text} ").astype(np.int64)
    in_word = codes != SPACE
    bigrams = codes[:-1] << _CODE_POINT_BITS | codes[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | codes[2:]
    return np.concatenate(
        [codes[in_word], bigrams[in_word[:-1] | in_word[1:]], trigrams[in_word[1:-1]]]
    )


def _count_ngrams(block: pa.RecordBatch) -> Iterator[list]:
    for language in block["lang"].unique():
        texts = block["text"].filter(pc.equal(block["lang"], language))
        ngrams, counts = np.unique(
            extract_ngrams(" ".join(texts.to_pylist())), return_counts=True
        )
        yield [pa.repeat(language, len(ngrams)), ngrams, counts]


def learn_profiles(examples: DataFrame, profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Return each language's top `profile_size` n-grams as `lang`, `ngram` and zero-based `rank`.

    The full `text` of every example is counted. Examples with a null `lang` are ignored. Frequency
    ties are broken by n-gram length, then by code points.
    """
    labelled = examples.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    counts = map_blocks(
        labelled, _count_ngrams, "lang string, ngram long, n long", weigh="text"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    )
    top_ngrams = totals.withColumn("place", row_number).filter(
        F.col("place") <= profile_size
    )
    return top_ngrams.selectExpr("lang", "ngram", "place - 1 AS rank")


@dataclass(frozen=True)
class _RankTable:
    """Lookup table of n-gram ranks per language, -1 if absent. Unknown n-grams use the last row."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def collect(cls, profiles: DataFrame, profile_size: int) -> _RankTable:
        materialized = materialize_table(profiles.filter(F.col("rank") < profile_size))
        cells = materialized.table.selectExpr(
            "count(DISTINCT lang) * count(DISTINCT ngram)"
        ).first()[0]
        if cells > MAX_RANK_CELLS:
            raise ValueError(
                f"The profiles need {cells:,} cells; use shorter or fewer profiles"
            )
        arrow_table = materialized.table.toArrow()
        materialized.release()
        languages, column_indices = np.unique(
            arrow_table["lang"].to_numpy(), return_inverse=True
        )
        ngrams, row_indices = np.unique(
            arrow_table["ngram"].to_numpy(), return_inverse=True
        )
        ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.int32)
        ranks[row_indices, column_indices] = arrow_table["rank"].to_numpy()
        return cls(
            list(languages),
            np.append(ngrams, np.iinfo(np.int64).max),
            ranks,
            profile_size,
        )

    def nearest(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        ngrams, counts = np.unique(extract_ngrams(text), return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[: self.size]
        row_indices = np.searchsorted(self.grams, ngrams)
        ranks = self.ranks[
            np.where(self.grams[row_indices] == ngrams, row_indices, -1)[top_indices]
        ]
        rank_diffs = np.where(
            ranks < 0, self.size, np.abs(ranks - np.arange(len(top_indices))[:, None])
        )
        distances = rank_diffs.sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (
            len(top_indices) * self.size
        )


def identify_language(
    documents: DataFrame, profiles: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score`, using only the `text` column.

    The score is 1 if the document and language profiles match, and 0 if they share no n-grams.
    Ties go to the first language by name. Null texts and texts without letters get "und" and a
    score of 0, as do all texts if `profiles` is empty.
    """
    spark = documents.sparkSession
    broadcast_ranks = spark.sparkContext.broadcast(
        _RankTable.collect(profiles, profile_size)
    )
    prediction = map_values(
        spark,
        sanitize_text(),
        lambda texts: [
            broadcast_ranks.value.nearest(text) for text in texts.to_pylist()
        ],
        "lang_pred string, score double",
    )
    return with_struct_fields(documents, prediction, "lang_pred", "score")
