"""Brute-force, in-memory reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from tallyhouse.llm.jobs import RANK_FILE
from tallyhouse.llm.word_splitting import SPLIT_PATTERN

Texts = Sequence[str | None]


def encoded(text: str | None) -> bytes:
    return (text or "").encode()


def remove_duplicate_lines(
    texts: Texts, min_documents: int, keep_first: bool = False
) -> list:
    """Return the original line count and the retained lines for each text."""
    doc_lines = [encoded(text).split(b"\n") for text in texts]
    doc_freq = Counter(
        key for lines in doc_lines for key in {line.strip().lower() for line in lines}
    )
    results, seen = [], set()
    for lines in doc_lines:
        retained_lines = []
        for line in lines:
            key = line.strip().lower()
            if (
                not key
                or doc_freq[key] < min_documents
                or (keep_first and key not in seen)
            ):
                retained_lines.append(line.decode())
            seen.add(key)
        results.append((len(lines), retained_lines))
    return results


def simhash(text: str | None) -> int:
    words = encoded(text).lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def cluster_fingerprints(
    fingerprints: Mapping[int, int], radius: int
) -> dict[int, int]:
    """Map each id to its component's minimum id, linking fingerprints within the Hamming radius."""
    ids = np.array(sorted(fingerprints))
    values = np.array([fingerprints[node_id] for node_id in ids], np.uint64)
    component_ids = {}
    for start in range(len(ids)):
        stack = [start]
        while stack:
            if ids[i := stack.pop()] not in component_ids:
                component_ids[int(ids[i])] = int(ids[start])
                stack.extend(
                    np.flatnonzero(np.bitwise_count(values ^ values[i]) <= radius)
                )
    return component_ids


def remove_duplicate_substrings(texts: Texts, length: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and the retained bytes for each text."""
    encoded_texts = list(map(encoded, texts))
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


def find_benchmark_overlap(
    texts: Texts, items: Sequence[tuple], window: int
) -> list[tuple[int, int, set]]:
    """Return the word count, matched word count and matching benchmark item ids for each text."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encoded(text).lower())
        )

    results = []
    for doc_words in map(tokenize, texts):
        matched_positions, item_ids = set(), set()
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items
        ):
            size = min(window, len(item_words))
            ngrams = {
                item_words[i : i + size] for i in range(len(item_words) - size + 1)
            } - {()}
            for i in range(len(doc_words) - size + 1):
                if doc_words[i : i + size] in ngrams:
                    matched_positions.update(range(i, i + size))
                    item_ids.add(item_id)
        results.append((len(doc_words), len(matched_positions), item_ids))
    return results


def build_tokenizer(ranks: dict[bytes, int] | None = None) -> tiktoken.Encoding:
    """Build a tiktoken encoding from `ranks`, defaulting to the rank file used by the jobs."""
    if ranks is None:
        lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def top_k_by_inner_product(
    vectors: Mapping[int, list[float]], query_ids: Sequence[int], k: int
) -> dict:
    """Return the top-k (id, inner product) pairs for each query, excluding the query itself."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], float)
    results = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        top_indices = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if ids[i] != query_id
        ][:k]
        results[query_id] = list(
            zip(ids[top_indices].tolist(), scores[top_indices].tolist())
        )
    return results
