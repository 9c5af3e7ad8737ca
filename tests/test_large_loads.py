"""Check that key validation on large tables shuffles only keys, not rows. All data is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.operators import combining, constraints
from tallyhouse.plans import loads
from tallyhouse.sources.exports import Exports
from tallyhouse.sql_statements import sql_statements
from tallyhouse.warehouse.staging import Staging
from tests.marketplace import write_exports, write_table
from tests.support import assert_matches_sql, assert_same_rows, configured
from tests.test_hot_keys_and_retries import LARGE_SCALE_CONF, get_executed_plan

ROWS, PARENTS = 40_000, 2_000
STATES = [("SP", "Upland", "Coast")]
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def only_states_and_categories_are_small(monkeypatch):
    monkeypatch.setattr(combining, "MAX_BROADCAST_BYTES", 20_000)


def generate_random_ids(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.randbytes(32).hex() for _ in range(count)]


def test_csv_records_are_validated_without_shuffle(spark, tmp_path, capsys):
    product_ids = generate_random_ids(PARENTS, 1)
    seller_ids = generate_random_ids(PARENTS, 2)
    valid_foreign_keys = f"{product_ids[1]},{seller_ids[1]}"
    lines = [
        "order_id,order_item_id,product_id,seller_id,price",
        *(
            f"o{n},1,{product_ids[1 + n % 9]},{seller_ids[n % 7]},1"
            for n in range(ROWS)
        ),
        f"twice,1,{valid_foreign_keys},2",
        f"twice,1,{product_ids[1]},lost,3",
        f"of_a_repeated_product,1,{product_ids[0]},,4",
        f"unnumbered,,{valid_foreign_keys},5",
        "unlinked,1,,,6",
        f"unlinked,1,{valid_foreign_keys},7,50",
    ]
    write_exports(
        tmp_path,
        state_figures=STATES,
        raw_products=[(product_id,) for product_id in [*product_ids, product_ids[0]]],
        raw_sellers=[(seller_id,) for seller_id in seller_ids],
    )
    (tmp_path / "raw_order_items.parquet").unlink()
    (tmp_path / "raw_order_items.csv").write_text("\n".join(lines))
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        checked_df = Staging(Exports(spark, str(tmp_path))).checked("dim_order_items")
        assert "Exchange hashpartitioning" not in get_executed_plan(checked_df, capsys)
    assert_same_rows(
        checked_df.groupBy("reasons", "price").count(),
        [
            ([], 1.0, ROWS),
            (["primary_key"], 2.0, 1),
            (["primary_key", "seller_id"], 3.0, 1),
            (["product_id"], 4.0, 1),
            (["primary_key"], 5.0, 1),
            ([], 6.0, 1),
            (["malformed"], None, 1),
        ],
    )


@pytest.mark.parametrize(
    "name", ["build_warehouse", "constraint_violations", "stream_order_load"]
)
def test_large_table_validation_matches_sql_on_edge_cases(
    spark, odd, name, monkeypatch
):
    monkeypatch.setattr(constraints, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(combining, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(all_jobs()[name](spark, odd), odd, sql_statements()[name])


def test_finds_all_invalid_keys_above_broadcast_limit_using_skew_join(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(constraints, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(combining, "MAX_BROADCAST_ROWS", 100)
    items = [(f"o{n // 2}", 1, f"p{n if n % 3 else 0}") for n in range(24_000)]
    for part in range(4):
        file = tmp_path / "raw_order_items.parquet" / f"{part}.parquet"
        write_table(file, "raw_order_items", items[part::4])
    products = [(f"p{n}",) for n in range(1, 24_000, 3)]
    source = write_exports(tmp_path, raw_products=products)
    with configured(spark, LARGE_SCALE_CONF):
        checked_df = Staging(Exports(spark, source)).checked("dim_order_items")
        reasons = sorted(row.reasons for row in checked_df.collect())
    assert (
        reasons == [["primary_key"]] * 8_000 + [["primary_key", "product_id"]] * 16_000
    )
    assert re.search(
        r"skew=true\) \[coalesce\(product_id#", get_executed_plan(checked_df, capsys)
    )


def test_customer_foreign_key_check_does_not_shuffle_orders(spark, exports, capsys):
    customer_ids = generate_random_ids(ROWS, 1)
    order_fields = ("created", "2017-01-01 10:00:00")
    orders = [
        (*ids, *order_fields) for ids in zip(generate_random_ids(ROWS, 2), customer_ids)
    ]
    source = exports(
        state_figures=STATES,
        raw_customers=[
            (customer_id,) for customer_id in [*customer_ids[1:], customer_ids[1]]
        ],
        raw_orders=[*orders, orders[2]],
    )
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        checked_df = Staging(Exports(spark, source)).checked("fact_orders")
        assert "Exchange hashpartitioning" not in get_executed_plan(checked_df, capsys)
    expected_counts = [([], ROWS - 3), (["customer_id"], 2), (["primary_key"], 2)]
    assert_same_rows(checked_df.groupBy("reasons").count(), expected_counts)


def test_stored_ids_compress_to_under_60_percent_of_text_size(spark, exports, tmp_path):
    order_ids = generate_random_ids(ROWS, 1)
    source = exports(raw_payments=[(order_id, 1) for order_id in order_ids])
    loaded_df = loads.load_payments(spark, source, str(tmp_path))
    assert_same_rows(
        loaded_df.select("order_id"), [(order_id,) for order_id in order_ids]
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored_bytes < 0.6 * sum(map(len, order_ids))
