"""Parse, cast and deduplicate raw export data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.functions.times import parse_time, parse_time_as_date
from tallyhouse.sources.schemas import PURCHASED


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Parse columns as timestamps. Invalid values become null or, if `strict`, fail the job."""
    parsed = {name: parse_time(name) for name in columns}
    if strict:
        for name, timestamp in parsed.items():
            parse_error = F.raise_error(
                F.concat(F.lit(f"Unreadable time in {name}: "), name)
            )
            parsed[name] = F.when(
                F.col(name).isNotNull(), F.coalesce(timestamp, parse_error)
            )
    return df.withColumns(parsed)


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column to an expensive expression and drop the rows where it is null.

    A plain filter would be pushed down and evaluate the expression twice. `explode` prevents that.
    """
    return df.withColumn(name, F.explode(F.array(expr))).filter(F.col(name).isNotNull())


def purchase_date(orders: DataFrame, timestamp_col: str = PURCHASED) -> Column:
    """Return the calendar join key, derived from a raw or already parsed timestamp column."""
    is_string = dict(orders.dtypes)[timestamp_col] == "string"
    return (
        parse_time_as_date(timestamp_col)
        if is_string
        else F.col(timestamp_col).cast("date")
    )


def add_purchase_date(orders: DataFrame, timestamp_col: str = PURCHASED) -> DataFrame:
    return orders.withColumn("purchase_date", purchase_date(orders, timestamp_col))


def conform_columns(
    df: DataFrame,
    schema: str | StructType,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename and cast columns to the schema, filling missing ones with null and dropping extras."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    renamed = df.withColumnsRenamed(dict(column_mapping or {}))
    exprs = (
        F.col(name) if name in renamed.columns else F.lit(None)
        for name in target_schema.names
    )
    return renamed.select(
        *(
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, target_schema)
        )
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    Spark also applies the `row_number` limit before the shuffle, so even a hot key shuffles
    only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in double columns, so missing values are treated alike."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows after normalizing NaN and infinity to null."""
    return non_finite_to_null(df).distinct()


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate on `review_id`, keeping the first record in export order."""
    return dedup_keep_first(reviews, ["review_id"], ["source_row"])


def get_valid_review_scores(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, then return `order_id` and `review_score` where the score is valid."""
    deduplicated = dedup_reviews(reviews).select("order_id", "review_score")
    return deduplicated.filter("review_score BETWEEN 1 AND 5")
