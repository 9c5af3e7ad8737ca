"""Read-only data quality audits of the source exports."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY, money, sum_money
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators import keysets, profiling
from tallyhouse.operators.categories import category_sales_impact
from tallyhouse.operators.checks import run_checks
from tallyhouse.operators.cleaning import parse_timestamps
from tallyhouse.operators.combining import broadcast_lookup, union_all
from tallyhouse.operators.constraints import (
    REASONS,
    violations_by_key,
    violations_by_rule,
)
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.schemas import CATEGORY, MILESTONES, RAW_EXPORTS
from tallyhouse.warehouse.staging import Staging
from tallyhouse.warehouse.tables import ORDER_STATUSES, TABLES
from tallyhouse.warehouse.validation import FOREIGN_KEYS, VALIDATION_SUITE

# Columns with these suffixes are candidate join keys.
JOIN_KEY_SUFFIXES = ("_id", "_prefix", "_state", "_code", "category_name")


def validation_report(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Run the warehouse validation suite on the cleaned exports without rejecting any rows."""
    staging = Staging(Exports(spark, source), period)
    return run_checks(spark, staging.cleaned, VALIDATION_SUITE)


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders, items, payments and reviews that a load would reject, by violated rule."""
    staging = Staging(Exports(spark, source))
    return union_all(
        violations_by_key(staging.checked(name), TABLES[name].key).select(
            F.lit(TABLES[name].export).alias("table_name"), "*"
        )
        for name in ("fact_orders", "dim_order_items", "dim_payments", "dim_reviews")
    )


def load_rejection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that each rule would reject during a load, to help prioritize fixes."""
    staging = Staging(Exports(spark, source))
    checked = union_all(
        staging.checked(name).select(F.lit(name).alias("table_name"), REASONS)
        for name, table in TABLES.items()
        if table.export in RAW_EXPORTS
    )
    return violations_by_rule(checked, by=["table_name"])


def orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the orphaned values of each foreign key, for reporting to the source data owners."""
    exports = Exports(spark, source)
    reports = []
    for table, fk in FOREIGN_KEYS:
        child = TABLES[table].export
        parent = TABLES[fk.parent].export
        orphans = keysets.find_orphan_keys(
            exports[child], fk.column, exports[parent], fk.parent_key
        )
        labels = f"'{child}' AS child_table", f"'{fk.column}' AS child_column"
        reports.append(orphans.selectExpr(*labels, "*"))
    return union_all(reports)


def key_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Infer join keys between the exports from their values and profile each candidate join."""
    exports, candidates = Exports(spark, source), {}
    for name in (*RAW_EXPORTS, "category_names", "state_figures"):
        keys = [
            column
            for column in exports[name].columns
            if column.endswith(JOIN_KEY_SUFFIXES)
        ]
        candidates[name] = exports[name].select(keys)
    return keysets.profile_join_candidates(candidates)


def order_status_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by status and flag whether the warehouse accepts each status."""
    orders = Exports(spark, source).orders
    audit = profiling.domain_audit(orders, "order_status", ORDER_STATUSES)
    return audit.withColumnsRenamed(
        {"row_count": "order_count", "row_pct": "order_pct"}
    )


def order_timeline_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List every pair of an order's milestone timestamps that is out of sequence."""
    orders = parse_timestamps(Exports(spark, source).orders, list(MILESTONES.values()))
    milestone_pairs = [
        F.struct(
            F.lit(earlier).alias("earlier_step"),
            F.lit(later).alias("later_step"),
            seconds_between(MILESTONES[later], MILESTONES[earlier]).alias(
                "seconds_early"
            ),
        )
        for earlier, later in combinations(MILESTONES, 2)
    ]
    return orders.select("order_id", F.inline(F.array(*milestone_pairs))).filter(
        "seconds_early > 0"
    )


def order_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's item and freight charges with its payments.

    The three tables are unioned and aggregated instead of joined, so skewed orders are partially
    aggregated before the shuffle and there is no fan-out between items and payments.
    """
    exports = Exports(spark, source)
    due_per_seller = exports.items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("items"),
        F.sum(money("price") + money("freight_value")).alias("due"),
    )
    entries = union_all(
        [
            exports.orders.selectExpr("order_id", "1 AS known"),
            due_per_seller,
            exports.payments.select("order_id", money("payment_value").alias("paid")),
        ]
    )
    totals = entries.groupBy("order_id").agg(
        F.expr("coalesce(max(known), 0) AS is_known_order"),
        F.expr("coalesce(sum(items), 0) AS item_count"),
        F.count("seller_id").alias("seller_count"),
        F.count("paid").alias("payment_count"),
        sum_money("due").alias("amount_due"),
        sum_money("paid").alias("amount_paid"),
    )
    return totals.selectExpr(
        "*",
        f"CAST(amount_paid - amount_due AS {MONEY}) AS difference",
        """CASE WHEN item_count = 0 THEN 'no_items'
                WHEN payment_count = 0 THEN 'no_payments'
                WHEN difference = 0 THEN 'matched'
                WHEN difference > 0 THEN 'overpaid'
                ELSE 'underpaid' END AS outcome""",
    )


def category_lookup_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find product categories that are missing from the translation lookup table."""
    exports = Exports(spark, source)
    return keysets.missing_lookup_keys(
        exports.products, exports.categories, CATEGORY
    ).selectExpr(
        "used_keys AS product_categories",
        "lookup_keys AS lookup_categories",
        "missing_count",
        "missing_keys AS missing_categories",
        "null_rows AS null_category_products",
    )


def uncategorised_product_completeness(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Report column completeness for products with a null category."""
    report = profiling.null_segment_completeness(
        Exports(spark, source).products, CATEGORY
    )
    return report.withColumnsRenamed(
        {"segment_rows": "uncategorised", "other_rows": "categorised"}
    )


def category_gap_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize sales of products whose category is null or missing from the lookup table."""
    exports = Exports(spark, source)
    unmatched_products = exports.products.join(
        broadcast_lookup(exports.categories), CATEGORY, "left_anti"
    )
    return category_sales_impact(unmatched_products, exports.items)
