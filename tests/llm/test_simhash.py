"""Tests for SimHash fingerprints, BK-tree search and near-duplicate clustering."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import jobs, simhash
from tallyhouse.llm.bk_trees import Forest, build_trees
from tallyhouse.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import assert_same_rows, rows


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints by repeatedly flipping a few bits of an earlier one."""
    rng, values = random.Random(count), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64))


@given(st.text("aAbÉé \n\v\x1c "))
def test_fingerprint_matches_brute_force(text):
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == brute_force.simhash(text)


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**7, 10**9, 10**11])
)
def test_fingerprints_within_radius_share_a_shard_at_any_corpus_size(bits, n_points):
    difference = sum(1 << bit for bit in bits)
    assert any(mask & difference == 0 for mask in simhash.shard_masks(4, n_points, 256))


def test_bk_tree_search_returns_exactly_the_values_within_radius():
    unsigned = make_clustered_fingerprints(600)
    values = unsigned.view(np.int64)
    sizes = np.array([1, 200, len(unsigned) - 201])
    tree_ids = np.repeat(np.arange(3), sizes)
    matches = Forest(values, build_trees(values, sizes), sizes).search(
        values, tree_ids, 4
    )
    distance = np.bitwise_count(unsigned[:, None] ^ unsigned)
    left, right = np.nonzero(
        (0 < distance) & (distance <= 4) & (tree_ids[:, None] == tree_ids)
    )
    assert sorted(zip(*matches)) == sorted(zip(values[left], values[right]))


def test_splitting_oversized_shards_preserves_components(spark, either_plan):
    unsigned = make_clustered_fingerprints(400)
    values = unsigned.view(np.int64).tolist()
    fingerprints_df = table(spark, zip(values), "fingerprint long")
    edges_df = simhash.link_fingerprints(
        fingerprints_df, len(values), radius=4, tree_size=4
    )
    actual_ids = dict(rows(connected_components(edges_df)))
    expected_ids = brute_force.cluster_fingerprints(dict(zip(values, unsigned)), 4)
    id_pairs = {(actual_ids.get(value, value), expected_ids[value]) for value in values}
    assert len(id_pairs) == len(dict(id_pairs)) == len(set(expected_ids.values()))


def test_resharding_skewed_fingerprints_keeps_near_duplicates_colocated(
    spark, either_plan
):
    # Only two of the five bit blocks vary, so three shards initially contain every fingerprint.
    rng = random.Random(0)
    varying_bits = [bit for bit in range(64) if bit % 5 in (0, 3)]
    variants = [
        sum(1 << bit for bit in rng.sample(varying_bits, 7)) for _ in range(1500)
    ]
    unsigned = np.unique(np.array(variants, np.uint64))
    values = unsigned.view(np.int64).tolist()
    fingerprints_df = table(spark, zip(values), "fingerprint long")
    shards = defaultdict(set)
    for shard, value, n_trees in rows(
        simhash.shard_points(fingerprints_df, len(values), 4, tree_size=4)
    ):
        assert n_trees <= simhash.MAX_TREES
        shards[value].add(shard)
    near_pairs = np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= 4)
    assert len(near_pairs) > 2 * len(values)
    assert all(
        shards[values[left]] & shards[values[right]] for left, right in near_pairs
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(
    spark, without_broadcasts
):
    base = generate_text(0, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base.upper()] * 30,
        *(f"{base} {generate_text(n, n)}" for n in range(40)),
    ]
    texts += [generate_text(1, 50_000), generate_text(2, 3)]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    expected_ids = brute_force.cluster_fingerprints(fingerprints, 4)
    groups_df = simhash.group_near_duplicates(documents(spark, texts), tree_size=4)
    actual = [
        (fp % 2**64, component_id)
        for fp, component_id in collect_sorted(groups_df, "fingerprint", "component_id")
    ]
    assert actual == [(fingerprints[n], expected_ids[n]) for n in fingerprints]
    assert len(set(expected_ids.values())) < len(set(fingerprints.values()))


def test_dedup_keeps_exactly_one_row_per_group(spark, either_plan):
    a, b, c, d = (generate_text(n, 2000) for n in range(4))
    input_rows = [
        (2, a),
        (1, a + " more"),
        (None, a),
        (3, b),
        (3, b),
        (2, c),
        (None, d),
        (None, d),
    ]
    ids, texts = zip(*input_rows, (8, None), (9, " "))
    deduped_df = simhash.drop_near_duplicates(documents(spark, texts, ids))
    expected = [(1, a + " more"), (3, b), (2, c), (None, d), (8, None)]
    assert_same_rows(
        deduped_df["doc_id", "text", "place"], [(*row, "mine") for row in expected]
    )


def test_sample_groups_match_brute_force(spark, small_sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_sample, "documents")
    }
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected_ids = brute_force.cluster_fingerprints(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", expected_ids[doc_id])
        for doc_id in texts
    ]
    assert_same_rows(jobs.simhash_groups(spark, small_sample), expected)
