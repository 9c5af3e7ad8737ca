"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.merge_replay import Vocabulary, encode_words
from tallyhouse.llm.word_splitting import SPLIT_PATTERN, split_words
from tests.llm.brute_force import encoded, build_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
    sha256,
    table,
)
from tests.support import assert_same_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [
    *" \n\t \x1c'sSdelé東1²!👍́",
    "'re",
    "'ll",
    "'ve",
    "'m",
    "'t",
    "  ",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return jobs.load_multilingual_vocabulary(spark)


@settings(max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_split_words_matches_regex(texts):
    matches = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    words, counts = split_words(pa.array(["skipped", *texts])[1:])
    assert words.to_pylist() == [
        word.encode() for text_matches in matches for word in text_matches
    ]
    assert counts.tolist() == list(map(len, matches))


@settings(max_examples=500)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, min_size=4),
    st.lists(st.text("ab", min_size=5, max_size=30), min_size=1),
)
def test_encode_words_matches_tiktoken_for_any_merge_order(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    actual = encode_words(pa.array(map(str.encode, words + tokens)), Vocabulary(ranks))
    assert actual.to_pylist() == list(
        map(build_tokenizer(ranks).encode_ordinary, words + tokens)
    )


def test_lower_rank_pair_created_by_merge_takes_priority():
    vocabulary = Vocabulary(BYTE_RANKS | {b"aba": 256, b"ab": 257})
    assert encode_words(pa.array([b"abab"]), vocabulary).to_pylist() == [
        [256, ord("b")]
    ]


@pytest.mark.parametrize("lexicon_bytes", [0, 100, bpe.LEXICON_BYTES])
def test_edge_case_and_long_texts_round_trip_for_any_lexicon_size(
    spark, vocabulary, lexicon_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's",
        "a" * 20_001,
        " " * 9_999 + "x",
        generate_text(0, 30_000),
    ]
    texts += ["often seen " * 500] * 2
    ids = [None, *range(len(texts) - 3), 99, 99]
    input_df = documents(spark, texts, ids)
    lexicon = bpe.build_lexicon(input_df, vocabulary, lexicon_bytes)
    assert sum(map(len, lexicon.words.to_pylist())) <= lexicon_bytes
    assert (b" often" in lexicon.words.to_pylist()) == (lexicon_bytes > 0)
    token_ids = map(build_tokenizer().encode_ordinary, (text or "" for text in texts))
    expected = list(zip(ids, token_ids, map(encoded, texts)))
    assert_same_rows(
        bpe.decode(bpe.encode(input_df, vocabulary, lexicon), vocabulary), expected
    )
    assert_same_rows(
        bpe.encode(input_df, vocabulary, lexicon, and_decode=True), expected
    )


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], None, [], [104, 256], [-1], [None]]
    input_df = table(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = collect_sorted(bpe.decode(input_df, Vocabulary(BYTE_RANKS)), "decoded")
    assert decoded == [(b"hi",), (b"",), (b"",), (None,), (None,), (None,)]


def test_sample_encoding_matches_tiktoken(spark, small_sample):
    texts = [row["text"] for row in read_sample_rows(small_sample, "documents")]
    report_df = jobs.bpe_round_trip(spark, small_sample)
    assert collect_sorted(report_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for text, ids in zip(texts, build_tokenizer().encode_ordinary_batch(texts))
    ]
