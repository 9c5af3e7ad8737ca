"""Utilities for running NumPy and Arrow code in Spark tasks on blocks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import run_start_mask, slice_by_weight, get_value_lengths
from tallyhouse.sources.workspace import new_folder

# This block size limits a task's temporary arrays to a few tens of megabytes.
BLOCK_BYTES = 1024**2
_ROW_BYTES = 512

# Spark's default batch limit is 64 MB, and both the JVM and the worker hold each batch off-heap.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024**2

# Takes a block of rows and yields output blocks, each as a list of columns.
BlockFunction = Callable[[pa.RecordBatch], Iterable[Sequence[Any]]]
Batches = Iterator[pa.RecordBatch]

_contexts_with_package: set[SparkContext] = set()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("tallyhouse"), "tallyhouse"
        ):
            archive.writestr(name, source)
    return buffer.getvalue()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so executors do not need it installed."""
    if spark.sparkContext not in _contexts_with_package:
        folder = new_folder(spark, "code")
        archive = folder / f"{folder.name}.zip"
        archive.write_bytes(_zip_package())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(archive.path)
        _contexts_with_package.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and set a small Arrow batch size limit unless one is already configured."""
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and release unused memory on exit.

    Spark reuses Python workers across tasks, so each would otherwise stay at its peak memory usage.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def map_values(
    spark: SparkSession,
    values: Column,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    budget: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to a string or array column in blocks of `budget` bytes or elements."""
    _prepare_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            blocks = (
                func(batch[row_slice])
                for row_slice in slice_by_weight(get_value_lengths(batch), budget)
            )
            return pa.concat_arrays(
                [_to_arrow_array(block, arrow_type) for block in ([], *blocks)]
            )

    return F.arrow_udf(process_batch, spark_type)(values)


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _map_in_arrow(
    df: DataFrame,
    rebatch: Callable[[Batches], Batches],
    func: BlockFunction,
    schema: str,
) -> DataFrame:
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            for columns in chain.from_iterable(map(func, rebatch(batches))):
                yield pa.record_batch(
                    list(map(_to_arrow_array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: BlockFunction,
    schema: str,
    weigh: str | None = None,
    budget: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to blocks of `budget` rows, or `budget` bytes or elements of column `weigh`."""

    def rebatch_by_size(batches: Batches) -> Batches:
        buffer, buffered_size = [], 0
        for batch in batches:
            row_sizes = (
                get_value_lengths(batch[weigh]) + 1
                if weigh
                else np.ones(len(batch), np.int64)
            )
            for row_slice in slice_by_weight(row_sizes, budget):
                slice_size = row_sizes[row_slice].sum()
                if buffer and buffered_size + slice_size > budget:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_size = [], 0
                buffer.append(batch[row_slice])
                buffered_size += slice_size
        if buffer:
            yield pa.concat_batches(buffer)

    return _map_in_arrow(df, rebatch_by_size, func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BlockFunction, schema: str
) -> DataFrame:
    """Apply `func` to blocks of complete groups, sorted by their numeric, non-null `keys`.

    Unlike `applyInArrow`, this has no per-group overhead. The caller must limit the group size.
    """

    def rebatch_by_group(batches: Batches) -> Batches:
        buffer = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*buffer, batch])
            last_group_start = np.flatnonzero(
                run_start_mask(*(rows[key].to_numpy() for key in keys))
            )[-1]
            buffer = [rows[last_group_start:]]
            if last_group_start:
                yield rows[:last_group_start]
        yield from buffer

    return _map_in_arrow(
        df.repartition(*keys).sortWithinPartitions(*keys),
        rebatch_by_group,
        func,
        schema,
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    weigh: str,
) -> DataFrame:
    """Stream each partition's rows through `func` for record-by-record processing.

    Output batch size is bounded by the byte size of the output column `weigh`.
    """
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch[offset : offset + 256]
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        buffer, buffered_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffered_bytes += _ROW_BYTES + len(row.get(weigh) or b"")
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
