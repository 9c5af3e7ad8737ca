"""Tests that the key relationship audit shuffles key values only once. All rows are synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.plans import audits
from tallyhouse.sql_statements import sql_statements
from tests.support import assert_matches_sql, configured
from tests.test_hot_keys_and_retries import LARGE_SCALE_CONF

ROW_COUNT = 5_000


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_key_values_are_shuffled_once_regardless_of_skew(spark, exports):
    export_dir = exports(
        raw_orders=[(f"o{n}", "hot") for n in range(ROW_COUNT)],
        raw_reviews=[(n, "hot", f"o{n}") for n in range(ROW_COUNT)],
    )
    relationships = audits.key_relationships(spark, export_dir)
    assert sorted(row.join_rows for row in relationships.collect()) == [
        ROW_COUNT,
        ROW_COUNT,
        ROW_COUNT**2,
        ROW_COUNT**2,
    ]
    assert (
        2 * ROW_COUNT
        < count_shuffled_rows(relationships._jdf.queryExecution().executedPlan())
        < 2.1 * ROW_COUNT
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF, {"spark.sql.unionOutputPartitioning": "false"}]
)
def test_relationships_match_sql_with_dirty_keys_and_uneven_table_sizes(
    spark, exports, settings
):
    export_dir = exports(
        raw_orders=[
            *((str(n), str(n % 7)) for n in range(ROW_COUNT)),
            ("1", "1"),
            ("", None),
        ],
        raw_order_items=[("1", 1, "1", "1"), ("01", 2, None, ""), (None, None, "SP")],
        raw_customers=[
            ("1", "1", 1, None, "SP"),
            ("1", "only here", None, None, "only here"),
        ],
        raw_geolocation=[
            (n % 900, None, None, None, "sp" if n % 2 else "SP")
            for n in range(ROW_COUNT)
        ],
        state_figures=[("SP", "Upland", "Coast")],
    )
    with configured(spark, settings):
        relationships = audits.key_relationships(spark, export_dir)
        assert_matches_sql(
            relationships, export_dir, sql_statements()["key_relationships"]
        )
