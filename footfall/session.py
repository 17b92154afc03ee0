"""SparkSession helpers and settings tuned for these jobs.

The settings are not required for correctness: every function also works with your own session.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions caused by hot spot keys, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to skip the sort when runtime statistics show every partition fits in a hash table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming and daily jobs repeat the same plans. Reusing their generated classes avoids recompilation.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by the value set by each active ``with`` block.
_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block. Blocks in different threads may exit in any order."""
    token = object()
    with _OVERRIDES_LOCK:
        for name, value in settings.items():
            _OVERRIDES.setdefault((spark, name), {None: spark.conf.get(name, None)})[
                token
            ] = value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            for name in settings:
                del _OVERRIDES[spark, name][token]
                *earlier_values, value = _OVERRIDES[spark, name].values()
                if not earlier_values:
                    del _OVERRIDES[spark, name]
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that they share the cluster, and return their results.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
