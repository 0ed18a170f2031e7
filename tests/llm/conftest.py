"""A session fixture with thresholds low enough that small inputs span many chunks, shards, buckets and blocks."""

import pytest

from kithstar import settings
from kithstar.llm import (
    decontamination,
    divergence,
    extraction,
    repeats,
    search,
    shards,
    tasks,
    warc_reader,
)

TIGHT_LLM_LIMITS = {
    settings.HOT_KEY_ROWS: 20,
    settings.BROADCAST_ROWS: 1,
    tasks.CHUNK_BYTES: 3_000,
    shards.BUCKET_KEYS: 2_000,
    repeats.MERGE_PIECES: 8,
    extraction.BROADCAST_BYTES: 1,
    warc_reader.SPLIT_BYTES: 700,
    decontamination.BENCHMARK_BYTES: 4_000,
    search.INDEX_BYTES: 4_000,
    divergence.SLICE_COUNTS: 500,
}


@pytest.fixture(scope="session")
def cramped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    for setting, value in TIGHT_LLM_LIMITS.items():
        session.conf.set(setting.key, value)
    return session
