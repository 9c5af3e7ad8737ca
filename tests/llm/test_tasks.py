"""Tests for the batch and block size limits that bound per-task memory."""

from __future__ import annotations

import pytest

from tallyhouse.llm import tasks
from tests.support import column, configured

TEXT_BYTES = 100_000


@pytest.fixture
def long_texts(spark):
    return spark.range(100, numPartitions=1).selectExpr(
        f"lpad(id, {TEXT_BYTES}, 'x') AS text"
    )


def batch_sizes(df):
    """Return, for each row, the size of the batch in which the worker received it."""
    size_col = tasks.map_values(
        df.sparkSession, df.text, lambda batch: [len(batch)] * len(batch), "int", 2**30
    )
    return column(df.select(size_col.alias("rows")), "rows")


def test_default_byte_limit_caps_batch_size_for_long_texts(spark, long_texts):
    spark.conf.unset(tasks.BATCH_BYTES_CONFIG_KEY)
    sizes = batch_sizes(long_texts)
    assert len(sizes) == 100 and max(sizes) <= tasks.BATCH_BYTES // TEXT_BYTES + 1


def test_respects_batch_byte_limit_from_session_config(spark, long_texts):
    with configured(spark, {tasks.BATCH_BYTES_CONFIG_KEY: "32m"}):
        assert set(batch_sizes(long_texts)) == {100}


def test_map_blocks_combines_batches_up_to_byte_limit(long_texts):
    blocks_df = tasks.map_blocks(
        long_texts, lambda block: [[[len(block)]]], "rows int", "text", 45 * TEXT_BYTES
    )
    sizes = column(blocks_df, "rows")
    assert sum(sizes) == 100 and 30 < max(sizes) < 45
