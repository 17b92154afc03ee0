"""Shared streaming utilities for reading landing zones and running queries checkpointed in the warehouse.

A landing zone is append-only, and its files must be written atomically. Without an ``interval``, a query
processes the available data and stops, so a scheduler can run it repeatedly. With an interval such as
'5 minutes', it keeps running on a processing-time trigger.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.session import session_settings
from footfall.storage import files
from footfall.storage.scratch import scratch_scope
from footfall.storage.tables import BatchId
from footfall.storage.warehouse import Warehouse

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming files, with an optional limit on the number of files per micro-batch."""

    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory as a stream, oldest files first."""
        rate_limits = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default the file source silently skips files more than a week older than the newest one.
        return (
            spark.readStream.schema(schema)
            .options(maxFileAge="36500d", **rate_limits)
            .parquet(self.folder)
        )


def checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location of the named streaming query."""
    return f"{warehouse.root}/_checkpoints/{name}"


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint, using the RocksDB state store."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(warehouse.spark, _ROCKSDB_STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_folder(warehouse, name))
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must tolerate a replay of the last one.

    Each micro-batch is materialized first, after applying ``reduce`` if given. This lets ``process_batch`` reuse
    it without recomputation and binds it to the warehouse's session, where AQE can handle skew.
    """
    spark = warehouse.spark

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = files.read_json_metadata(
            spark, f"{checkpoint_folder(warehouse, name)}/metadata"
        )["id"]
        batch_df = reduce(batch_df) if reduce else batch_df
        with scratch_scope(spark, name) as scratch_dir:
            batch_df.write.parquet(scratch_dir)
            process_batch(
                spark.read.schema(batch_df.schema).parquet(scratch_dir),
                BatchId(query_id, batch_number),
            )

    return start(
        stream_df.writeStream.foreachBatch(handle_batch), warehouse, name, interval
    )
