"""Shared fixtures for the Spark session and input data directories."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from spokeflow.queries import forecasts
from spokeflow.session import get_session
from spokeflow.sources import folders
from spokeflow.sources.batches import BatchTable
from tests.awkward import make_edge_case_tables
from tests.support import to_pandas, write_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder under TEST_DATA_DIR to read"
    )


def pytest_collection_modifyitems(items):
    """Run the full-size model tests last, giving the models time to train in the background."""
    items.sort(key=lambda item: "full_size" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # For many short queries, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A half-hour UTC offset and DST shift expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city(request) -> str:
    """Return the city dataset directory for the selected scale."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def full_size(spark, city):
    """Start the two 400-tree queries and yield a function that fetches their results.

    The queries spend most of their time waiting, so they run concurrently with other tests.
    """
    queries = forecasts.forecast_net_demand, forecasts.fit_forecast_trees
    pool = ThreadPoolExecutor(len(queries))
    futures = {query: pool.submit(query, spark.newSession(), city) for query in queries}
    yield lambda query: to_pandas(futures[query].result())
    pool.shutdown(wait=False)


@pytest.fixture(scope="session", autouse=True)
def start_training_early(request):
    if any("full_size" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("full_size")


@pytest.fixture
def stop_before(monkeypatch, tmp_path):
    """Return a context manager that fails a job between writing its data and a matching marker."""

    @contextmanager
    def inject_failure(marker_pattern: str):
        original_mark = folders.mark

        def mark_or_fail(spark, path):
            if str(tmp_path) in path and re.search(marker_pattern, path):
                raise RuntimeError("stopped on purpose")
            original_mark(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(folders, "mark", mark_or_fail)
            yield

    return inject_failure


@pytest.fixture
def files_read(monkeypatch) -> list[str]:
    """Return a list that accumulates the input files of every `BatchTable.read` call."""
    files, original_read = [], BatchTable.read

    def read_and_record_files(*args):
        df = original_read(*args)
        files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(BatchTable, "read", read_and_record_files)
    return files
