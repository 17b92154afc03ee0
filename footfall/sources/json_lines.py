"""Lossless JSON Lines export and import for exchanging tables with other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.inputs import read_table
from footfall.storage.scratch import scratch_folder

# Spark's default format would truncate timestamps to milliseconds.
_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Even the fastest gzip level compresses the repeated field names well. Gzip isn't splittable, so keep files small.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write a new folder of gzipped UTF-8 files with one JSON object per row, including null fields."""
    df.write.options(ignoreNullFields="false", **_OPTIONS, **_COMPRESSION_OPTIONS).json(
        folder
    )


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_json_lines``, failing on any line that doesn't match the schema."""
    return spark.read.schema(schema).options(mode="FAILFAST", **_OPTIONS).json(folder)


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw weather table in ``data_dir`` as JSON Lines and read it back."""
    weather = read_table(spark, data_dir, "weather")
    folder = scratch_folder(spark, "json")
    write_json_lines(weather, folder)
    return read_json_lines(spark, folder, weather.schema)
