"""Full-table data profiling: missing values, uniqueness, example values and distributions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null, flag, zero_if_null, percentage
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.times import parse_time, whole_days_between
from tallyhouse.operators.combining import (
    aggregate_into_rows,
    broadcast_if_small,
    union_all,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.tables import literal_table

DAYS_PER_YEAR = 365.25
EXAMPLE_COUNT = 3
EXAMPLE_LENGTH = 50
_INITIAL_SAMPLE_ROWS = 200

# An aggregate function that reduces a column to a single value.
Aggregate = Callable[[Column], Column]


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def _non_finite_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL expression that replaces NaN and infinities with null."""
    exprs = {name: f"`{name}`" for name in df.columns}
    for name in _float_columns(df):
        exprs[name] = f"IF(abs(`{name}`) < double('inf'), `{name}`, NULL)"
    return exprs


def column_examples(df: DataFrame) -> dict[str, list[str]]:
    """Collect a few non-null values per column as truncated strings. Runs eagerly.

    A sample of the first rows covers most columns. Sparse columns are queried separately, and each
    scan stops once it has enough values.
    """
    string_exprs = {
        name: f"left(string({value_expr}), {EXAMPLE_LENGTH})"
        for name, value_expr in _non_finite_to_null_exprs(df).items()
    }
    sample_rows = df.selectExpr(*string_exprs.values()).take(_INITIAL_SAMPLE_ROWS)
    examples = {}
    for index, (name, string_expr) in enumerate(string_exprs.items()):
        values = [row[index] for row in sample_rows if row[index] is not None]
        if len(values) < EXAMPLE_COUNT and len(sample_rows) == _INITIAL_SAMPLE_ROWS:
            non_null_df = df.selectExpr(f"{string_expr} AS example").dropna()
            values = [row.example for row in non_null_df.take(EXAMPLE_COUNT)]
        examples[name] = values[:EXAMPLE_COUNT]
    return examples


def profile_columns(
    df: DataFrame, id_columns: Sequence[str] | None = None, **further: Aggregate
) -> DataFrame:
    """Return one row per column with its type, null count, examples and, for IDs, uniqueness.

    `id_columns` defaults to every column with "id" in its name. Examples are collected eagerly.
    See `column_counts` for the additional aggregates in `further`.
    """
    if id_columns is None:
        id_columns = [name for name in df.columns if "id" in name.lower()]
    examples = column_examples(df)
    column_metadata = literal_table(
        df.sparkSession,
        [
            (
                name,
                dtype,
                int("date" in name.lower() or "time" in name.lower()),
                examples[name],
            )
            for name, dtype in df.dtypes
        ],
        "column_name string, data_type string, is_time_column int, examples array<string>",
    )
    return (
        column_counts(df, id_columns, **further)
        .join(F.broadcast(column_metadata), "column_name")
        .select(
            "column_name",
            "data_type",
            *further,
            "row_count",
            "null_count",
            "null_pct",
            "is_time_column",
            "distinct_count",
            "unique_pct",
            "examples",
        )
    )


def _column_counts_wide(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    agg_exprs = {}
    for name, value_expr in _non_finite_to_null_exprs(df).items():
        distinct_expr = (
            f"count(DISTINCT {value_expr})" if name in id_columns else "bigint(NULL)"
        )
        agg_exprs[name] = [
            F.expr(f"count({value_expr}) AS value_count"),
            F.expr(f"{distinct_expr} AS distinct_count"),
        ]
    return aggregate_into_rows(
        df, "column_name", agg_exprs, F.count("*").alias("row_count")
    )


def _column_counts_unpivoted(
    df: DataFrame, id_columns: Sequence[str], further: Mapping[str, Aggregate]
) -> DataFrame:
    """Compute column counts and additional aggregates in long format.

    In wide format, every column's aggregation buffers would be shuffled for each distinct ID.
    """
    column_index = F.col("place")
    value = F.col("value")
    unpivoted = df.select(
        F.posexplode(F.array(*map(F.expr, _non_finite_to_null_exprs(df).values())))
    )
    # Pad each column with one null so it has an output row even if the table is empty.
    padding = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    is_id = column_index.isin(
        [index for index, name in enumerate(df.columns) if name in id_columns]
    )
    return (
        unpivoted.union(padding)
        .toDF("place", "value")
        .groupBy(column_index)
        .agg(
            F.lit(df.columns)[column_index].alias("column_name"),
            (F.count("*") - 1).alias("row_count"),
            F.count(value).alias("value_count"),
            F.when(is_id, F.count_distinct(F.when(is_id, value))).alias(
                "distinct_count"
            ),
            *(aggregate(value).alias(name) for name, aggregate in further.items()),
        )
        .drop("place")
    )


def column_counts(
    df: DataFrame, id_columns: Sequence[str] = (), **further: Aggregate
) -> DataFrame:
    """Count missing values in every column and exact distinct values in ID columns, in one scan.

    `further` adds named aggregates to the same scan and requires all columns to have the same type.
    """
    if further:
        counts = _column_counts_unpivoted(df, id_columns, further)
    else:
        counts = _column_counts_wide(df, id_columns)
    unique_pct = zero_if_null(percentage("distinct_count", "value_count"))
    return (
        counts.withColumn("null_count", F.col("row_count") - F.col("value_count"))
        .withColumn("null_pct", percentage("null_count", "row_count"))
        .withColumn(
            "unique_pct", F.when(F.col("distinct_count").isNotNull(), unique_pct)
        )
    )


def id_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct count, also as a percentage of its non-null count."""
    counts = column_counts(df.select(*columns), columns)
    return counts.select("column_name", "value_count", "distinct_count", "unique_pct")


def approx_id_uniqueness(df: DataFrame) -> DataFrame:
    """Estimate `id_uniqueness` for columns ending in "_id" with one HyperLogLog sketch per task."""
    agg_exprs = {}
    for name in (name for name in df.columns if name.endswith("_id")):
        estimate = F.least(F.hll_sketch_estimate(distinct_sketch(name)), F.count(name))
        agg_exprs[name] = [
            F.count(name).alias("value_count"),
            estimate.alias("approx_distinct"),
        ]
    unique_pct = zero_if_null(percentage("approx_distinct", "value_count"))
    return aggregate_into_rows(df, "column_name", agg_exprs).withColumn(
        "unique_pct", unique_pct
    )


def time_range(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with total and non-null counts, time bounds and the span in days and years."""
    bounds = df.agg(
        F.count("*").alias("row_count"),
        F.count(time_col).alias("timed_rows"),
        F.min(time_col).alias("earliest"),
        F.max(time_col).alias("latest"),
    )
    days = whole_days_between("earliest", "latest")
    return bounds.withColumns(
        {"span_days": days, "span_years": F.round(days / DAYS_PER_YEAR, 1)}
    )


def profile_unparseable_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count unparseable timestamps by column and `pattern` ("9" for a digit, "a" for a word)."""
    pattern = F.regexp_replace(F.regexp_replace("text", "[0-9]", "9"), "[A-Za-z]+", "a")
    return (
        df.unpivot([], list(columns), "column_name", "text")
        .filter(F.col("text").isNotNull() & parse_time("text").isNull())
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(F.count("*").alias("row_count"), F.min("text").alias("example"))
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    return (
        column_counts(df)
        .filter("null_count > 0")
        .select("column_name", "null_count", "null_pct")
    )


def null_segment_completeness(df: DataFrame, column: str) -> DataFrame:
    """Measure the completeness of every other column in the rows where `column` is null."""
    in_segment = f"`{column}` IS NULL"
    agg_exprs = {
        name: [
            F.expr(f"count({value_expr}) FILTER (WHERE {in_segment}) AS filled_count")
        ]
        for name, value_expr in _non_finite_to_null_exprs(df.drop(column)).items()
    }
    row_counts = F.expr(f"count_if({in_segment}) AS segment_rows"), F.count(
        column
    ).alias("other_rows")
    return aggregate_into_rows(df, "column_name", agg_exprs, *row_counts).withColumns(
        {
            "null_count": F.col("segment_rows") - F.col("filled_count"),
            "completeness_pct": percentage("filled_count", "segment_rows"),
        }
    )


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the `row_count` and percentage (to two decimals) of each value, including null."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    total = counts.select(F.sum("row_count")).scalar()
    return counts.withColumn("row_pct", F.round(percentage("row_count", total), 2))


def domain_audit(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return the `value_distribution` with an `is_allowed` flag for each value."""
    is_allowed = flag(F.col(column).isin(list(allowed_values)))
    return value_distribution(df, column).withColumn("is_allowed", is_allowed)


def _moments(column: str, measure_id: int) -> list[Column]:
    value = finite_or_null(column)
    return [
        F.lit(measure_id).alias("measure"),
        F.count(value).alias("value_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def describe_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute summary statistics and exact quartiles for every floating-point column in `tables`.

    Columns are indexed and unpivoted so they all share the same quartile passes, which run eagerly.
    """
    stats_dfs, value_dfs, measure_count = [], [], 0
    for table_name, df in tables.items():
        if columns := _float_columns(df):
            agg_exprs = {
                name: _moments(name, index)
                for index, name in enumerate(columns, start=measure_count)
            }
            table_label = F.lit(table_name).alias("table_name")
            stats_dfs.append(
                aggregate_into_rows(df, "column_name", agg_exprs, table_label)
            )
            unpivoted = df.select(F.posexplode(F.array(*columns)))
            value_dfs.append(
                unpivoted.selectExpr(
                    f"pos + {measure_count} AS measure", "col AS value"
                )
            )
            measure_count += len(columns)
    probabilities = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    quartiles = exact_quantiles(
        union_all(value_dfs), ["measure"], "value", probabilities
    )
    return (
        union_all(stats_dfs)
        .join(
            broadcast_if_small(quartiles.drop("value_count"), measure_count),
            "measure",
            "left",
        )
        .select(
            "table_name",
            "column_name",
            "value_count",
            "null_count",
            "mean_value",
            "std_value",
            "min_value",
            *probabilities,
            "max_value",
        )
    )
