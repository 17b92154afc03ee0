"""Hive-style partitioned directory. Stored rows are only deleted through Spark's dynamic partition overwrite."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import session_settings
from footfall.storage import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Every file has a fixed write overhead, so keep AQE from coalescing many small partitions into one task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# By default Spark launches one file listing task per partition.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class PartitionedFolder:
    """A directory laid out as ``<column>=<partition>/<files>``."""

    spark: SparkSession
    path: str
    column: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def partitions(self, among: Iterable[str] | None = None) -> set[str]:
        """Return the existing partition values, optionally limited to ``among``, without opening any partition."""
        prefix = f"{self.column}="
        names = files.list_child_names(self.spark, self.path)
        existing = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return existing if among is None else existing.intersection(among)

    def location(self, partition: str) -> str:
        """Return the directory path of a partition."""
        return f"{self.path}/{self.column}={partition}"

    def read(self, schema: StructType, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions, which must exist, without listing files in any other partition."""
        locations = [self.location(partition) for partition in sorted(partitions)]
        if not locations:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **self.options
        )
        with session_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return reader.load(locations, self.file_format).selectExpr(*schema.names)

    def create(self, df: DataFrame) -> None:
        """Write ``df`` to this directory, which must not exist yet."""
        with session_settings(self.spark, _PARALLEL_WRITE_SETTINGS):
            df.write.options(**self.options).save(
                self.path, self.file_format, partitionBy=self.column
            )

    def empty(self, partitions: Sequence[str]) -> None:
        """Truncate the given partitions in a single job, keeping their directories.

        Dynamic overwrite only replaces partitions that receive a row, so a placeholder file is written
        to each one and then deleted.
        """
        partition_col = F.split(F.lit("/".join(partitions)), "/")[F.col("id")].alias(
            self.column
        )
        placeholder_df = self.spark.range(len(partitions)).select(
            F.lit("").alias("placeholder"), partition_col
        )
        placeholder_df.write.save(
            self.path,
            "text",
            "overwrite",
            self.column,
            partitionOverwriteMode="dynamic",
        )
        placeholder_files = files.list_part_files(
            self.spark, self.path, self._names(partitions), ".txt*"
        )
        files.remove_own(self.spark, self.path, placeholder_files)

    def take_files(self, staged: "PartitionedFolder") -> None:
        """Move all files from ``staged`` into the matching partitions of this directory, without copying data."""
        incoming = staged.partitions()
        existing = self.partitions()
        files_to_append = files.list_part_files(
            self.spark, staged.path, self._names(incoming & existing)
        )
        files.move_children(
            self.spark,
            staged.path,
            self.path,
            [*self._names(incoming - existing), *files_to_append],
        )

    def _names(self, partitions: Iterable[str]) -> list[str]:
        return [f"{self.column}={partition}" for partition in sorted(partitions)]
