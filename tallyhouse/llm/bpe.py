"""Byte-level BPE encoding and decoding of a corpus, producing the same token ids as `tiktoken`.

Encoding operates on distinct words rather than full texts. Spark counts words across the corpus,
and BPE merges are applied once to each repeated word (`merge_replay`). The resulting lexicon is
broadcast and used to encode the texts within each partition. Words missing from it are encoded per
batch, so the lexicon size does not affect the output and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    slice_by_weight,
    get_value_lengths,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.merge_replay import Vocabulary, encode_words
from tallyhouse.llm.tasks import BLOCK_BYTES, map_blocks
from tallyhouse.llm.word_splitting import split_words
from tallyhouse.sources.files import Location
from tallyhouse.sources.workspace import materialize_table

# Applying BPE merges has a per-rank overhead, so batch many texts together to amortize it.
REPLAY_BYTES = 8 * 1024**2

LEXICON_BYTES = 8 * 1024**2
_ENTRY_BYTES = 8

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a `.tiktoken` rank file from any file system that Spark supports."""
    return Vocabulary.parse(Location(spark, path).read_text())


@dataclass(frozen=True)
class Lexicon:
    """Lookup table from distinct words to their precomputed token ids."""

    words: pa.Array
    token_ids: pa.Array

    def look_up(self, words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
        """Return the token ids of distinct words, encoding any that are not in the lexicon."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(indices < 0)
        indices[missing] = len(self.words) + np.arange(len(missing))
        new_token_ids = encode_words(words.take(missing), vocabulary).cast(
            self.token_ids.type
        )
        return pa.concat_arrays([self.token_ids, new_token_ids]).take(indices)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts and return the dictionary-encoded words and the word count of each text."""
    chunks = slice_by_weight(get_value_lengths(texts), BLOCK_BYTES)
    words, counts = zip(*(split_words(texts[chunk]) for chunk in chunks))
    return pa.concat_arrays(words).dictionary_encode(), np.concatenate(counts)


def _count_words(block: pa.RecordBatch) -> Iterator[list]:
    words, _ = _dictionary_encode_words(block["text"])
    yield [words.dictionary, np.bincount(words.indices.to_numpy())]


def build_lexicon(
    documents: DataFrame, vocabulary: Vocabulary, max_bytes: int = LEXICON_BYTES
) -> Lexicon:
    """Build a lexicon of the corpus's most frequent repeated words, limited to `max_bytes`."""
    texts_df = documents.select(sanitize_text().alias("text"))
    counts_df = map_blocks(
        texts_df, _count_words, "word binary, n long", "text", REPLAY_BYTES
    )
    freq_buckets_df = counts_df.groupBy("word").agg(
        F.floor(F.log2(F.sum("n"))).alias("octave")
    )
    repeated_words = materialize_table(freq_buckets_df.filter("octave > 0"))
    sizes = repeated_words.table.groupBy("octave").agg(
        F.sum(F.length("word") + _ENTRY_BYTES)
    )
    sizes = dict(sorted(sizes.collect(), reverse=True))
    top_buckets = [
        bucket
        for bucket, total in zip(sizes, accumulate(sizes.values()))
        if total <= max_bytes
    ]

    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    entries = map_blocks(
        repeated_words.table.filter(F.col("octave").isin(top_buckets)).select("word"),
        lambda block: [
            [block["word"], encode_words(block["word"], vocabulary_bc.value)]
        ],
        "word binary, token_ids array<int>",
        weigh="word",
    ).toArrow()
    vocabulary_bc.destroy()
    repeated_words.release()
    return Lexicon(*(column.combine_chunks() for column in entries.columns))


def _decode_token_ids(token_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    list_offsets = lengths_to_offsets(get_value_lengths(token_ids))
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, byte_offsets = unpack_bytes(token_bytes)
    decoded = pack_bytes(data, byte_offsets[list_offsets])
    if not token_bytes.null_count:
        return decoded
    unknown_cumsum = lengths_to_offsets(
        token_bytes.is_null().to_numpy(zero_copy_only=False)
    )
    return pc.if_else(np.diff(unknown_cumsum[list_offsets]) > 0, None, decoded)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    lexicon: Lexicon | None = None,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning `doc_id` and `token_ids`. Null or empty text yields no tokens.

    Each match of the split pattern is encoded independently, with no special tokens. Ties between
    pairs are merged leftmost first. If no prebuilt `lexicon` is given, one is built from `documents`.
    `and_decode` adds the same `decoded` column as `decode`, without a second Python worker.
    """
    lexicon = lexicon or build_lexicon(documents, vocabulary)
    lookups_bc = documents.sparkSession.sparkContext.broadcast((lexicon, vocabulary))

    def encode_block(block: pa.RecordBatch) -> Iterator[list]:
        local_lexicon, local_vocab = lookups_bc.value
        words, counts = _dictionary_encode_words(block["text"])
        encoded = local_lexicon.look_up(words.dictionary, local_vocab)
        word_offsets = lengths_to_offsets(counts)
        for chunk in slice_by_weight(get_value_lengths(block["text"]), BLOCK_BYTES):
            ids = encoded.take(
                words.indices[word_offsets[chunk.start] : word_offsets[chunk.stop]]
            )
            lengths = np.diff(
                lengths_to_offsets(get_value_lengths(ids))[
                    lengths_to_offsets(counts[chunk])
                ]
            )
            token_ids = pack_lists(ids.flatten(), lengths)
            decoded = (
                [_decode_token_ids(token_ids, local_vocab.tokens)] if and_decode else []
            )
            yield [block["doc_id"][chunk], token_ids, *decoded]

    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return map_blocks(
        texts_df,
        encode_block,
        _DECODED_SCHEMA if and_decode else _ENCODED_SCHEMA,
        "text",
        REPLAY_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ids to bytes, returning `doc_id`, `token_ids` and `decoded`.

    A null list decodes to empty bytes. A null or out-of-vocabulary id makes `decoded` null.
    """
    tokens_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_block(block: pa.RecordBatch) -> Iterator[list]:
        yield [*block.columns, _decode_token_ids(block["token_ids"], tokens_bc.value)]

    token_ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_blocks(token_ids_df, decode_block, _DECODED_SCHEMA, weigh="token_ids")
