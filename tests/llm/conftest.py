"""Fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tallyhouse.operators import combining
from tests.support import configured

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force salted shuffle joins so small tables exercise the query plans used at scale."""
    monkeypatch.setattr(combining, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(combining, "MIN_SALTED_ROWS", 2)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture(scope="session")
def empty_corpus(small_sample, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
