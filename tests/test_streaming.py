"""Streams give the batch result whatever the files' order and however often they are stopped."""

from __future__ import annotations

import pytest

from tallyhouse.sources.exports import Exports
from tallyhouse.sources.files import Location
from tallyhouse.sql_statements import sql_statements
from tallyhouse.streaming import jobs, running
from tests.marketplace import generate_dirty_marketplace, write_exports, write_table
from tests.support import assert_matches_sql

STREAMING_JOB_SOURCES = {
    jobs.stream_order_load: ["raw_orders"],
    jobs.stream_daily_orders: ["raw_orders"],
    jobs.stream_geolocation_dedup: ["raw_geolocation"],
    jobs.stream_order_payment_match: ["raw_orders", "raw_payments"],
    jobs.stream_category_revenue: ["raw_order_items"],
}


def delete_last_commit(output):
    """Leave the checkpoint as a crash would after the sink's write, so the batch is replayed."""
    commit = max(output.glob("*/checkpoint/commits/[0-9]*"))
    for file in commit.parent.glob(f"*{commit.name}*"):
        file.unlink()


@pytest.mark.parametrize("job", STREAMING_JOB_SOURCES, ids=lambda job: job.__name__)
def test_restarts_and_replays_change_nothing(spark, odd, tmp_path, job):
    tables = generate_dirty_marketplace()
    source = tmp_path / "source"
    output = tmp_path / "output"

    def deliver_and_run(part):
        for export in STREAMING_JOB_SOURCES[job]:
            path = source / f"{export}.parquet" / f"{part}.parquet"
            write_table(path, export, tables[export][part::2])
        return job(spark, write_exports(source, **tables), str(output))

    deliver_and_run(1)
    delete_last_commit(output)
    assert_matches_sql(deliver_and_run(0), odd, sql_statements()[job.__name__])


def test_a_backlog_is_cut_into_batches_and_repeats_across_them_are_dropped(
    spark, tmp_path
):
    for part in range(3):
        points = [(1000 + part,), (1001 + part,), (None,), (None,)]
        file = tmp_path / "raw_geolocation.parquet" / f"{part}.parquet"
        write_table(file, "raw_geolocation", points)
    stream = Exports(
        spark, str(tmp_path), ["raw_geolocation"], bytes_per_batch=1
    ).geolocation
    folder = Location(spark, str(tmp_path / "output"))
    assert (
        running.write_stream_to_table(
            running.deduplicate_stream(stream), folder, None
        ).count()
        == 5
    )
    assert len((folder / "table").children()) == 3


def test_state_settings_do_not_outlive_the_stream(spark):
    provider = "spark.sql.streaming.stateStore.providerClass"
    with running.large_state(spark):
        assert "RocksDB" in spark.conf.get(provider)
    assert "RocksDB" not in spark.conf.get(provider)


def test_a_stream_refuses_a_folder_without_its_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_geolocation"):
        jobs.stream_geolocation_dedup(spark, str(tmp_path))
