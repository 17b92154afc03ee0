"""Stored tables partitioned by date, by load name, or by any other column.

Each table supports one writer at a time. Writes are atomic and can be retried after a failure.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.dates import on_days
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.joins import get_shuffle_partitions
from footfall.operators.rows import delete_insert
from footfall.storage import files
from footfall.storage.partitions import NULL_PARTITION, PartitionedFolder

Days = Iterable[date | None]

_LOAD_COLUMN = "load"

# Writes to at most this many partitions skip the rebalance shuffle.
_FEW_PARTITIONS = 2


class SchemaMismatchError(ValueError):
    """Raised when a batch's schema does not match that of the target table."""

    def __init__(self, path: str, columns: list[str]):
        super().__init__(
            f"the batch and {path} differ in these columns: {', '.join(columns)}"
        )
        self.columns = columns


class BatchId(NamedTuple):
    """Identifies a batch by its writer, such as a streaming query, and its sequence number."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


def differing_columns(left: StructType, right: StructType) -> list[str]:
    """Return sorted names of columns missing from one schema or differing in type, ignoring order and nullability."""
    left_cols, right_cols = (
        {(field.name, field.dataType.simpleString()) for field in side}
        for side in (left, right)
    )
    return sorted({name for name, _ in left_cols ^ right_cols})


class StagedTable:
    """A partitioned table with atomic multi-partition commits.

    A commit writes its rows once to a staging directory and records them in the table's journal, at which point
    readers see the whole change. The staged data is then renamed into place, by the next write if this one fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        file_format: str = "parquet",
        **options,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = PartitionedFolder(spark, path, column, file_format, options)
        self._journal = f"{path}/_journal.json"

    def partitions(self, among: Iterable[str] | None = None) -> set[str]:
        """Return the non-empty partitions, optionally limited to ``among``, without opening any of them."""
        return {name for _, names in self._visible(among) for name in names}

    def read_partitions(self, among: Iterable[str] | None = None) -> DataFrame:
        """Read all partitions, or only those in ``among``. A table that was never written reads as empty."""
        base_df, *staged_dfs = (
            folder.read(self.schema, names) for folder, names in self._visible(among)
        )
        return base_df.unionByName(*staged_dfs) if staged_dfs else base_df

    def has_applied(self, batch_id: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        applied = files.read_json_metadata(self.spark, self._journal).get("applied", {})
        return batch_id is not None and batch_id.number <= applied.get(
            batch_id.writer, -1
        )

    def commit(
        self,
        df: DataFrame,
        drop_partitions: Iterable[str] = (),
        batch_id: BatchId | None = None,
    ) -> None:
        """Atomically drop ``drop_partitions`` and append ``df``, unless ``batch_id`` was already applied."""
        if self.has_applied(batch_id):
            self.complete()
            return
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        # The DataFrame may read an earlier commit's staged files, so write it before those files are moved.
        self._staged(staging_dir).create(df)
        self.complete()
        journal = files.read_json_metadata(self.spark, self._journal)
        replaced = self.partitions(among=drop_partitions)
        journal["applied"] = journal.get("applied", {}) | dict(
            [batch_id] if batch_id else []
        )
        journal["empty"] = sorted(
            replaced.union(journal.get("empty", []))
            - self._staged(staging_dir).partitions()
        )
        journal["pending"] = {"folder": staging_dir, "replaced": sorted(replaced)}
        files.write_note(self.spark, self._journal, journal)
        self.complete()
        files.remove_own(self.spark, self.path, [staging_dir])

    def complete(self) -> None:
        """Move the pending commit's staged files into place, if any. This does not change what readers see."""
        journal = files.read_json_metadata(self.spark, self._journal)
        if pending := journal.pop("pending", None):
            if pending["replaced"]:
                self._folder.empty(pending["replaced"])
                files.write_note(
                    self.spark,
                    self._journal,
                    {**journal, "pending": {**pending, "replaced": []}},
                )
            self._folder.take_files(self._staged(pending["folder"]))
            files.write_note(self.spark, self._journal, journal)

    def _visible(
        self, among: Iterable[str] | None
    ) -> list[tuple[PartitionedFolder, set[str]]]:
        among = None if among is None else set(among)
        journal = files.read_json_metadata(self.spark, self._journal)
        existing = self._folder.partitions(among).difference(journal.get("empty", []))
        pending = journal.get("pending")
        if not pending:
            return [(self._folder, existing)]
        staged = self._staged(pending["folder"])
        return [
            (self._folder, existing - set(pending["replaced"])),
            (staged, staged.partitions(among)),
        ]

    def _staged(self, staging_dir: str) -> PartitionedFolder:
        return replace(self._folder, path=f"{self.path}/{staging_dir}")


class LoadTable(StagedTable):
    """A table with one partition per named load. Rewriting a load replaces it, so reruns are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        **options,
    ):
        super().__init__(spark, path, schema, _LOAD_COLUMN, file_format, **options)

    def loads(self) -> set[str]:
        """Return the names of the non-empty loads."""
        return self.partitions()

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given loads."""
        return self.read_partitions(loads)

    def add(
        self, df: DataFrame, load_name: str, drop_loads: Iterable[str] = ()
    ) -> None:
        """Write ``df`` as one load and drop ``drop_loads`` in the same commit."""
        self.commit(
            df.select(*self.schema.names, F.lit(load_name).alias(_LOAD_COLUMN)),
            {load_name, *drop_loads},
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.add(df, "all", self.loads())


class DailyTable(StagedTable):
    """A date-partitioned table whose read and write costs scale with the number of days accessed.

    Writes shuffle their input by date unless ``dealt`` indicates that it is already clustered by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str,
        **options,
    ):
        super().__init__(
            spark, path, schema, date_column, **{"compression": "zstd", **options}
        )
        self.date_column = date_column

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the whole table, or only the given days."""
        return self.read_partitions(
            None if days is None else _to_partition_values(days)
        )

    def days(self) -> set[date | None]:
        """Return the dates of the non-empty partitions."""
        return {
            None if name == NULL_PARTITION else date.fromisoformat(name)
            for name in self.partitions()
        }

    def check_schema(self, batch_df: DataFrame) -> None:
        """Raise ``SchemaMismatchError`` unless the batch matches the schema of the stored files."""
        expected = self.schema
        if partitions := self.partitions():
            paths = [
                folder.location(name)
                for folder, names in self._visible([min(partitions)])
                for name in names
            ]
            stored_schema = self.spark.read.parquet(
                *paths, recursiveFileLookup=True
            ).schema
            expected = schemas.schema(stored_schema, **{self.date_column: schemas.DATE})
        self._require_columns(batch_df, expected)

    def overwrite(self, df: DataFrame, dealt: bool = False) -> None:
        """Overwrite the whole table with ``df``."""
        self._require_columns(df, self.schema)
        self.commit(self._arranged(df, dealt=dealt), self.partitions())

    def replace_days(self, df: DataFrame, days: Days, dealt: bool = False) -> None:
        """Overwrite only the partitions for ``days`` with their rows in ``df``, truncating those that have none."""
        self._require_columns(df, self.schema)
        if days := set(days):
            self.commit(
                self._arranged(df.filter(on_days(self.date_column, days)), days, dealt),
                _to_partition_values(days),
            )

    def append(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        days: Days | None = None,
        dealt: bool = False,
    ) -> None:
        """Append ``df`` by column name, without reading or rewriting existing rows.

        A schema mismatch is rejected, and an already applied ``batch_id`` is skipped. Passing the
        ``days`` that ``df`` covers avoids a shuffle when there are only a few.
        """
        self.check_schema(df)
        self.commit(self._arranged(df, days, dealt), batch_id=batch_id)

    def extend_days(
        self, days: Days, get_new_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``get_new_rows(existing rows for days)``, for example to insert only rows not yet stored."""
        if days := set(days):
            self.append(get_new_rows(self.read(days)), days=days)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on the date column and ``keys``."""
        key = F.struct(self.date_column, *keys)
        self.rewrite_days(
            collect_distinct_days(df, self.date_column),
            lambda target: delete_insert(target, df, key),
        )

    def rewrite_days(
        self,
        days: Days,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Overwrite the partitions for ``days`` with the result of applying ``transform`` to their rows.

        ``transform`` must only return rows for these days. An already applied ``batch_id`` is skipped,
        which makes a transform that adds or counts rows safe to replay.
        """
        if days := set(days):
            updated_df = transform(self.read(days))
            self._require_columns(updated_df, self.schema)
            self.commit(
                self._arranged(updated_df), _to_partition_values(days), batch_id
            )

    def compact(self, days: Days, target_bytes: int = 128 * 1024**2) -> None:
        """Compact the partitions for ``days`` that have multiple files averaging under 1/8 of ``target_bytes``.

        Compaction is idempotent, preserves all rows, and leaves the files of other partitions untouched.
        """
        self.complete()
        file_counts = {}
        for partition in self.partitions(among=_to_partition_values(days)):
            sizes = [
                file.size
                for file in files.list_data_files(
                    self.spark, self._folder.location(partition)
                )
            ]
            if len(sizes) > 1 and 8 * sum(sizes) < len(sizes) * target_bytes:
                file_counts[partition] = math.ceil(sum(sizes) / target_bytes)
        if file_counts:
            partition = F.coalesce(
                F.col(self.date_column).cast("string"), F.lit(NULL_PARTITION)
            )
            num_files = F.from_json(F.lit(json.dumps(file_counts)), "map<string, int>")[
                partition
            ]
            df = self.read_partitions(file_counts).withColumn(
                "_file", F.pmod(F.hash(F.input_file_name()), num_files)
            )
            num_tasks = max(
                get_shuffle_partitions(self.spark),
                sum(n for n in file_counts.values() if n > 1),
            )
            self.commit(
                df.repartition(num_tasks, self.date_column, "_file").drop("_file"),
                file_counts,
            )

    def _arranged(
        self, df: DataFrame, days: Days | None = None, dealt: bool = False
    ) -> DataFrame:
        df = df.selectExpr(*self.schema.names)
        if dealt or (days is not None and len(set(days)) <= _FEW_PARTITIONS):
            return df
        # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
        return df.hint("rebalance", self.date_column)

    def _require_columns(self, df: DataFrame, expected: StructType) -> None:
        if mismatched_columns := differing_columns(df.schema, expected):
            raise SchemaMismatchError(self.path, mismatched_columns)


def _to_partition_values(days: Days) -> set[str]:
    return {day.isoformat() if day else NULL_PARTITION for day in days}
