"""Helpers for running streaming queries and writing their output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.versions import Merge, VersionedTable

# State keyed by order or geolocation row outgrows the heap. RocksDB keeps it on disk, and
# changelog checkpointing uploads only each micro-batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB state for queries started in this block, unless configured otherwise."""
    unset_keys = [
        key for key in _LARGE_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _LARGE_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run(
    writer: DataStreamWriter, folder: Location, trigger_interval: str | None
) -> None:
    """Process all available data and stop, or keep running at an interval such as "5 minutes"."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=(folder / "checkpoint").path
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_stream_to_table(
    stream: DataFrame,
    folder: Location,
    trigger_interval: str | None,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    merge: Merge | None = None,
) -> DataFrame:
    """Append each micro-batch to a table, or merge it if `merge` is given, and return the table.

    Writes are idempotent by batch id, so a batch replayed after a restart is stored only once.
    Spark disables adaptive query execution for stateful streams, so their joins cannot split
    skewed keys. Put such steps in `prepare`, which runs on each micro-batch as a batch query.
    """
    schema = prepare(literal_table(stream.sparkSession, [], stream.schema)).schema
    table = VersionedTable(folder / "table", schema.toNullable().toDDL(), merge)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(prepare(batch_df), batch_id)

    run(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        folder,
        trigger_interval,
    )
    return table.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    `dropDuplicates` would send every duplicate of a hot key to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
