"""Fixtures for Spark sessions, datasets and background execution of slow tests.

On small data, scheduling overhead dominates a Spark job's runtime. A test can therefore declare its Spark computation
in a ``computed`` marker; these run concurrently in a thread pool, and the ``outcome`` fixture returns the test's result.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from kithstar import settings
from kithstar.session import build_session
from tests import odd_tables
from tests.support import Workbench

BACKGROUND_THREADS = 6
BACKGROUND_TIMEOUT_SECONDS = 1_200

# Thresholds low enough for small tables to exercise every code path for hot keys, hubs and long lists.
TIGHT_LIMITS = {
    settings.HOT_KEY_ROWS: 20,
    settings.SLICE_SIZE: 4,
    settings.HUB_SIZE: 12,
    settings.BROADCAST_ROWS: 1,
    settings.PAGE_ITEMS: 5,
}

SAMPLES = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}


class DatasetFolders(dict):
    """Maps dataset names to folders. Requesting a sample dataset that is not configured skips the test."""

    def __missing__(self, name: str):
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {SAMPLES[name]}")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    resource_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    # Data volume tests sum their stage metrics afterwards, so concurrent tests must not evict those stages.
    retention_conf = {
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "5000",
    }
    session = build_session(
        "local[*]", {**resource_conf, **checkpoint_conf, **retention_conf}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session with low thresholds and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    for setting, value in TIGHT_LIMITS.items():
        session.conf.set(setting.key, value)
    return session


@pytest.fixture(scope="session")
def workbench(spark, tight, tmp_path_factory):
    scratch = tmp_path_factory.mktemp("workbench")
    data_root = os.environ.get("TEST_DATA_DIR")
    folders = DatasetFolders(
        {
            name: Path(data_root, folder)
            for name, folder in SAMPLES.items()
            if data_root
        },
        odd=odd_tables.write(scratch / "odd", odd_tables.build_tables()),
        empty=odd_tables.write(scratch / "empty", {}),
    )
    return Workbench(spark, tight, folders, scratch)


@pytest.fixture(scope="session", autouse=True)
def background(request, workbench):
    pool = ThreadPoolExecutor(BACKGROUND_THREADS)
    futures = {}
    for test in request.session.items:
        if marker := test.get_closest_marker("computed"):
            func, *args = marker.args
            futures[test.nodeid] = pool.submit(func, workbench, *args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, background):
    return background[request.node.nodeid].result(BACKGROUND_TIMEOUT_SECONDS)


def pytest_collection_modifyitems(items):
    """Order ``computed`` tests last so the other tests overlap with the background computations."""
    items.sort(key=lambda test: test.get_closest_marker("computed") is not None)
