"""Helpers for writing Parquet tables and building small literal DataFrames."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

LOAD_TIME = "created_at"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the query plan.

    Unlike `createDataFrame`, this needs no Python workers and has a size the optimizer knows.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed_rows = F.from_json(F.lit(rows_json), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append `df` with a load timestamp and return the number of rows written.

    Rebalancing keeps the file count per partition low while still splitting very large partitions.
    """
    observation = Observation()
    output_df = df.hint("rebalance", *partition_by).withColumn(
        LOAD_TIME, F.current_timestamp()
    )
    observed_df = output_df.observe(observation, F.count("*").alias("rows"))
    # Use a random attempt ID: a commit includes all pending files with its ID, even a killed run's.
    write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    observed_df.write.mode("append").options(**write_options).partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get["rows"]
