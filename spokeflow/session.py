"""Spark session creation and helpers for running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_MAX_CONCURRENT_ACTIONS = 8

_conf_override_lock = Lock()
_conf_override_counts: Counter[tuple[str, str]] = Counter()


def get_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Results do not depend on it."""
    conf = {**_RECOMMENDED_CONF, **(options or {})}
    builder = SparkSession.builder.appName("spokeflow").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core, for stages Spark cannot size automatically.

    On a cluster this is at least `spark.sql.shuffle.partitions`, as executors may not be up yet.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the options that are not already set in the session.

    Overrides are reference counted across threads; an option is unset when its last context exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _conf_override_lock:
        override_keys = [
            k
            for k in options
            if _conf_override_counts[session_id, k] or spark.conf.get(k, None) is None
        ]
        for key in override_keys:
            _conf_override_counts[session_id, key] += 1
            spark.conf.set(key, options[key])
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_counts[session_id, key] -= 1
                if not _conf_override_counts[session_id, key]:
                    del _conf_override_counts[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently so that short stages share the cluster."""
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
