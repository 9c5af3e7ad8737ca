"""Tests comparing exact quantiles and connected components with brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.duplicates import shared_review_order_groups
from tallyhouse.plans.geography import city_alias_groups
from tests import brute_force as slow
from tests.support import assert_same_rows, run_duckdb_query, rows

QUANTILE_PROBABILITIES = {
    "lowest": 0.0,
    "q1": 0.25,
    "middle": 0.5,
    "p99": 0.99,
    "highest": 1.0,
}


@pytest.mark.parametrize("sort_limit", [5, 10_000])
def test_quantiles_are_exact_regardless_of_sort_limit(spark, sort_limit):
    rng = random.Random(4)
    samples = {
        "smooth": [rng.gauss(0, 1) for _ in range(3000)],
        "mostly tied": [2.5] * 900 + [rng.uniform(0, 5) for _ in range(101)],
        "wild": [1e150, -1e150] + [1 + rng.random() / 1e9 for _ in range(500)],
        "tiny": [5e-324, 0.0, -0.0] * 10,
        "single": [7.0],
        None: [1.0, 2.0],
    }
    missing = [
        (name, x) for name in ("single", "void") for x in (None, math.nan, -math.inf)
    ]
    records = [(name, x) for name, sample in samples.items() for x in sample] + missing
    df = spark.createDataFrame(records, "name string, x double")
    quantiles_df = exact_quantiles(
        df, ["name"], "x", QUANTILE_PROBABILITIES, sort_limit
    )
    actual = {name: stats for name, *stats in rows(quantiles_df)}
    assert actual.keys() == samples.keys()
    for name, sample in samples.items():
        expected = np.quantile(sample, list(QUANTILE_PROBABILITIES.values()))
        assert actual[name][0] == len(sample)
        assert actual[name][1:] == pytest.approx(expected, rel=1e-14, abs=1e-320)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(2000, leaf) for leaf in range(1000, 1500)]
    random_edges = [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(180)]
    edges = chain_edges + star_edges + random_edges
    df = spark.createDataFrame(edges * 2 + [(9000, 9000), (9001, None)], "a int, b int")
    actual = slow.group_by_key(
        (component, node) for node, component in rows(connected_components(df))
    )
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, slow.components(edges))
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_shared_review_order_groups_is_empty_for_empty_input(spark, empty):
    assert shared_review_order_groups(spark, empty).isEmpty()


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_shared_review_order_groups(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT DISTINCT review_id, order_id FROM raw_reviews WHERE order_id NOT NULL"
    records = run_duckdb_query(data_dir, sql).fetchall()
    linked_orders = [
        orders for orders in slow.group_by_key(records).values() if len(orders) > 1
    ]
    expected = []
    for group in slow.components(linked_orders):
        review_ids = {review_id for review_id, order_id in records if order_id in group}
        expected += [
            (order_id, min(group), len(group), len(review_ids)) for order_id in group
        ]
    assert_same_rows(shared_review_order_groups(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["odd", "small_sample"])
def test_city_alias_groups(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "FROM raw_geolocation WHERE geolocation_city NOT NULL AND geolocation_state NOT NULL"
    point_city_pairs = [
        ((state, *point), (state, slow.fold(city)))
        for *point, city, state in run_duckdb_query(data_dir, sql).fetchall()
    ]
    counts = Counter(key for _, key in point_city_pairs)
    colocated_cities = [
        keys
        for (_, *point), keys in slow.group_by_key(point_city_pairs).items()
        if all(x is not None and math.isfinite(x) for x in point)
        and point[1:] != [0, 0]
    ]
    expected = []
    for group in slow.components(colocated_cities + [[key] for key in counts]):
        _, canonical_city = min(group, key=lambda key: (-counts[key], key))
        expected += [(*key, counts[key], canonical_city, len(group)) for key in group]
    assert_same_rows(city_alias_groups(spark, data_dir), expected)
