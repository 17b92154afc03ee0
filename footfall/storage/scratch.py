"""Scratch storage under the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there so that they survive executor loss. Each scratch directory gets
a unique random name, and only these directories are ever deleted.
"""

import atexit
import contextlib
import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from footfall.session import session_settings
from footfall.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# Once a DataFrame is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a scratch directory path that does not exist yet and is deleted on process exit."""
    path = _new_scratch_path(spark, label)
    atexit.register(_delete_scratch_folder, *files.resolve_path(spark, path))
    return path


@contextlib.contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch directory path that does not exist yet and is deleted when the ``with`` block exits."""
    path = _new_scratch_path(spark, label)
    try:
        yield path
    finally:
        _delete_scratch_folder(*files.resolve_path(spark, path))


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``rows`` once by writing it to scratch storage and reading it back.

    This truncates the lineage and, unlike caching, gives downstream steps exact sizes and column pruning.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, label))


@contextlib.contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for intermediate results, which are deleted when the block exits."""
    table_ids = itertools.count()
    with scratch_scope(spark, label) as folder, session_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda rows: _write_and_read_back(rows, f"{folder}/{next(table_ids)}")


def iterate_until_converged(
    initial: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_converged: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` until convergence, materializing each iteration and then deleting the previous one."""
    spark = initial.sparkSession
    path = scratch_folder(spark, label)
    current = _write_and_read_back(initial, path)
    while not is_converged(current):
        previous_path = path
        path = scratch_folder(spark, label)
        current = _write_and_read_back(step(current), path)
        _delete_scratch_folder(*files.resolve_path(spark, previous_path))
    return current


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_get_scratch_root(spark)}/footfall-{label}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def _delete_scratch_folder(file_system, location) -> None:
    # The JVM may already have shut down at exit, in which case the directory is left behind.
    with contextlib.suppress(Py4JError, OSError):
        file_system.delete(location, True)
