"""Market basket analysis: find items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.workspace import materialize_with_metrics


def association_rules(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int = 2
) -> DataFrame:
    """Compute confidence and lift for ordered item pairs found in at least `min_baskets` baskets.

    Runs eagerly. To avoid a row-level self-join, each basket is reduced to its itemset, whose size
    is bounded by the number of distinct items regardless of row count. Identical itemsets are
    aggregated, and pairs are generated from the distinct itemsets, which are far fewer than baskets.
    """
    baskets = df.groupBy(basket_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("kinds")
    )
    itemsets, metrics = materialize_with_metrics(
        baskets.groupBy("kinds").agg(F.count("*").alias("baskets")),
        total=F.sum("baskets"),
    )
    exploded = itemsets.select(
        F.explode("kinds").alias("antecedent"), "kinds", "baskets"
    )
    support = exploded.groupBy("antecedent").agg(
        F.sum("baskets").alias("antecedent_baskets")
    )
    pairs = (
        exploded.withColumn(
            "consequent", F.explode(F.array_remove("kinds", F.col("antecedent")))
        )
        .groupBy("antecedent", "consequent")
        .agg(F.sum("baskets").alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_baskets)
    )
    return (
        pairs.join(support, "antecedent")
        .join(support.toDF("consequent", "consequent_baskets"), "consequent")
        .selectExpr(
            *pairs.columns,
            "antecedent_baskets",
            "consequent_baskets",
            "pair_baskets / antecedent_baskets AS confidence",
            f"confidence * {metrics['total'] or 0} / consequent_baskets AS lift",
        )
    )
