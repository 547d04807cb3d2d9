"""Shared fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hazecast import settings
from hazecast.session import local_session_builder
from tests.helpers import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST change in the data, which must not affect results.

    The session starts outside the repository so its Python workers cannot import the package.
    """
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        session = (
            local_session_builder("hazecast tests", cores=8)
            .master("local[*]")
            .config("spark.sql.session.timeZone", "America/New_York")
            .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
            .config("spark.sql.ui.retainedExecutions", "10")
            .getOrCreate()
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the smallest realistic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths for hot keys, large lookups and large histograms."""
    thresholds = {
        settings.HOT_KEY_ROWS: 40,
        settings.BROADCAST_BYTES: 0,
        settings.HISTOGRAM_BYTES: 0,
    }
    with configured(spark, thresholds):
        yield


@pytest.fixture(scope="module")
def started_cases():
    """Yield a thread pool and a mapping from submitted test cases to their futures."""
    pool = ThreadPoolExecutor(max_workers=3)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run ``func(**params)`` concurrently for all cases of a test and return this case's result.

    Jobs on tiny tables mostly wait for planning and scheduling, so they parallelize well.
    """
    pool, futures = started_cases

    def run_concurrently(func):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(func, **case.callspec.params)
        return futures[request.node].result()

    return run_concurrently
