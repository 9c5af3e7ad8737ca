"""Predict a product's category from its weight and dimensions.

The model is Gaussian naive Bayes on log-transformed features. Each feature's variance is pooled
across categories to avoid overconfidence in categories with few products. Missing features are
omitted from a product's score rather than imputed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.sources.workspace import materialize, materialize_with_metrics

FEATURE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# The model is sent to every task, so larger models are split into batches of about this size.
CATEGORIES_PER_PASS = 20_000

_MIN_VARIANCE = 1e-6


def _log_transform(feature: str) -> Column:
    return F.ln(finite_or_null(feature))


def _fit(
    training: DataFrame, label: str, features: Sequence[str]
) -> tuple[DataFrame, int, dict[str, float]]:
    """Return per-category log priors and scaled means, the category count, and the feature scales.

    After scaling, a feature's squared distance from the category mean is its negative
    log-likelihood, up to a constant.
    """
    moments = [F.expr("ln(count(*)) AS log_prior")]
    pooled_metrics = {}
    for name in features:
        moments += [
            F.count(_log_transform(name)).alias(f"n_{name}"),
            F.avg(_log_transform(name)).alias(name),
            F.var_pop(_log_transform(name)).alias(f"var_{name}"),
        ]
        pooled_metrics[name] = F.avg(name)
        pooled_metrics[f"var_{name}"] = F.expr(
            f"try_divide(sum(n_{name} * var_{name}), sum(n_{name}) - count(var_{name}))"
        )
    category_stats = training.groupBy(F.col(label).alias("category")).agg(*moments)
    model, metrics = materialize_with_metrics(category_stats, **pooled_metrics)
    scales = {
        name: math.sqrt(2 * max(metrics[f"var_{name}"] or 0.0, _MIN_VARIANCE))
        for name in features
    }
    scaled_means = [
        (F.coalesce(name, F.lit(metrics[name])) / scale).alias(name)
        for name, scale in scales.items()
    ]
    return model.select("category", "log_prior", *scaled_means), metrics["rows"], scales


def _update_best_category(
    products: DataFrame, model: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Update each product's `best` score and category if a category in `model` scores higher."""
    categories = model.select(
        F.sort_array(F.collect_list(F.struct(*model.columns)))
    ).scalar()
    squared_distance = " + ".join(
        f"coalesce(pow(scaled_{name} - c.{name}, 2), 0)" for name in features
    )
    scored = products.withColumn("model", categories).selectExpr(
        "*",
        f"transform(model, c -> c.log_prior - ({squared_distance})) AS scores",
        "array_max(scores) AS score",
        "get(model, int(array_position(scores, score)) - 1).category AS winner",
    )
    best = F.greatest("best", F.struct("score", "winner"))
    return scored.withColumn("best", best).select(*products.columns)


def predict_categories(
    training: DataFrame,
    products: DataFrame,
    label: str,
    features: Sequence[str] = FEATURE_COLUMNS,
    categories_per_pass: int = CATEGORIES_PER_PASS,
) -> DataFrame:
    """Add to `products` the likeliest `predicted_category`; null if there is nothing to learn."""
    model, num_categories, scales = _fit(training, label, features)
    num_passes = max(math.ceil(num_categories / categories_per_pass), 1)
    scaled_features = {
        f"scaled_{name}": _log_transform(name) / scale for name, scale in scales.items()
    }
    scored = products.withColumns({**scaled_features, "best": F.lit(None)})
    for pass_index in range(num_passes):
        model_batch = model.filter(
            F.pmod(F.xxhash64("category"), num_passes) == pass_index
        )
        scored = _update_best_category(
            materialize(scored) if pass_index else scored, model_batch, features
        )
    return scored.select(
        *products.columns, F.col("best.winner").alias("predicted_category")
    )
