"""Shared working directories that are accessible to all executors and survive executor loss."""

from __future__ import annotations

import atexit
import logging
import re
import shutil
import tempfile
import uuid
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import write_parquet

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


@cache
def _warn_of_local_path(path: str) -> None:
    log.warning(
        "%s is a local path; it must be one mount on every machine of the cluster", path
    )


def shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may do without: it gets a temporary folder for the process.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not is_local_mode:
            _warn_of_local_path(checkpoint_dir)
        return Location(spark, checkpoint_dir)
    if is_local_mode:
        return Location(spark, _local_temp_folder())
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location under the shared directory."""
    return shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> Location:
    """Return a job's output location: `output_dir` if set, or a new directory for an ad hoc run."""
    if output_dir:
        return Location(spark, output_dir)
    folder = new_folder(spark, prefix)
    log.info("No output folder was given; writing to %s", folder.path)
    return folder


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table in the shared directory, with metrics collected during the write."""

    table: DataFrame
    measures: dict[str, Any]
    _folder: Location

    @property
    def rows(self) -> int:
        return self.measures["rows"]

    def release(self) -> None:
        """Delete the files now instead of at application exit. They must not be read afterwards."""
        self._folder.remove()


def _write_intermediate(df: DataFrame) -> tuple[DataFrame, Location]:
    folder = new_folder(df.sparkSession, "step")
    materialized_df = write_parquet(df, folder.path)
    folder.remove_at_exit()
    return materialized_df, folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. The files are deleted at application exit.
    """
    return _write_intermediate(df)[0]


def materialize_table(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `df`, collecting the row count (`rows`) and any `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    materialized_df, folder = _write_intermediate(
        df.observe(observation, *metric_exprs)
    )
    return MaterializedTable(materialized_df, observation.get, folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the DataFrame and metrics from `materialize_table`, keeping the files until exit."""
    materialized = materialize_table(df, **metrics)
    return materialized.table, materialized.measures
