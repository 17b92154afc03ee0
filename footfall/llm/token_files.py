"""Store a tokenized corpus as binary files that support random access to any token.

A store is a directory with ``data/*.dac``, each a sequence of segments (see ``token_segments``), and ``manifest/``,
a Parquet table of those segments. Every task attempt writes to a unique file name, and Spark commits the manifest
rows of only one attempt, so orphan files from a lost executor are never read.
"""

import itertools
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    rebatch_by_bytes,
    map_batches,
)
from footfall.llm.documents import DOC_KEY_COLUMNS, doc_id, key_columns, text_bytes
from footfall.llm.token_segments import Segment
from footfall.llm.tokenizer import SharedTokenizer
from footfall.operators.joins import join_lookup, get_shuffle_partitions
from footfall.storage import files
from footfall.storage.scratch import scratch_tables

_MANIFEST_SCHEMA = "part int, file string, byte_offset bigint, n_bytes bigint, first_token bigint, n_tokens bigint"
# Bucket size in tokens, used to turn the range join of positions to segments into an equi-join.
_STRIDE = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    segment_bytes: int = BATCH_BYTES,
) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending order of ``doc_id``.

    ``path`` must be new or empty, on a file system that all executors share and that Arrow can open. Writes one
    file per shuffle partition and one segment per ``segment_bytes`` of text. A null or empty text is stored as
    just ``end_id``. Null document ids sort last, ties are broken by a hash of the text, and duplicate rows are kept.
    """
    spark = docs.sparkSession
    if files.list_child_names(spark, path):
        raise FileExistsError(path)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    data_uri = _resolve_data_uri(spark, path)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        segments = (
            Segment.encode(
                batch["doc_id"],
                tokenizer.coder().encode(batch["text"]).ended_with(end_id),
            )
            for batch in rebatch_by_bytes(batches, "text", segment_bytes)
        )
        if first := next(segments, None):
            yield from _write_file(data_uri, itertools.chain([first], segments))

    # Duplicate rows can be in any order, so salt with the source partition id to let them span range partitions.
    rows = docs.select(
        *key_columns(),
        F.spark_partition_id().alias("origin"),
        doc_id(),
        text_bytes().alias("text"),
    )
    sorted_rows = rows.repartitionByRange(
        *DOC_KEY_COLUMNS, "origin"
    ).sortWithinPartitions(*DOC_KEY_COLUMNS)
    with scratch_tables(spark, "segments") as checkpoint:
        segments = checkpoint(
            map_batches(sorted_rows, write_partition, _MANIFEST_SCHEMA)
        )
        totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        offsets = totals.select(
            "part",
            (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias(
                "base"
            ),
        )
        manifest = join_lookup(segments, offsets, "part").withColumn(
            "first_token", F.col("first_token") + F.col("base")
        )
        manifest.drop("base").write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's manifest, which lists the file location and corpus token range of each segment."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32."""
    data_uri = _resolve_data_uri(spark, path)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            segment = _open_segment(data_uri, entry)
            ids = segment.ids()
            starts = entry["first_token"] + ids.offsets[:-1]
            yield {
                "doc_id": segment.doc_ids,
                "start": starts,
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }

    entries = read_manifest(spark, path).repartition(
        get_shuffle_partitions(spark), "first_token"
    )
    return map_batches(
        entries,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each corpus ``position``. Null and out-of-range positions are dropped."""
    data_uri = _resolve_data_uri(positions.sparkSession, path)

    def lookup_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            boundaries = np.flatnonzero(
                np.diff(batch["first_token"].to_numpy(), prepend=-1, append=-1)
            )
            for start, end in itertools.pairwise(boundaries):
                (entry,), requested = (
                    batch[start : start + 1].to_pylist(),
                    batch["position"][start:end].to_numpy(),
                )
                ids = _open_segment(data_uri, entry).ids_at(
                    requested - entry["first_token"]
                )
                yield {"position": requested, "token_id": ids}

    buckets = F.expr(
        f"sequence(first_token div {_STRIDE}, (first_token + n_tokens) div {_STRIDE})"
    )
    entries = read_manifest(positions.sparkSession, path).withColumn(
        "stride", F.explode(buckets)
    )
    queries = positions.selectExpr(
        "bigint(position) AS position", f"position div {_STRIDE} AS stride"
    )
    matched = join_lookup(queries, entries, "stride").filter(
        "position - first_token BETWEEN 0 AND n_tokens - 1"
    )
    return map_batches(
        matched.sortWithinPartitions("position"),
        lookup_partition,
        "position bigint, token_id bigint",
    )


def _resolve_data_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a store's data directory, with an Arrow-compatible scheme."""
    file_system, location = files.resolve_path(spark, f"{path}/data")
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(location).toUri().toASCIIString()
    )


def _write_file(data_uri: str, segments: Iterator[Segment]) -> Iterator[Columns]:
    """Write a task's segments and yield their manifest rows, with token offsets relative to the start of the file."""
    file_system, location = fs.FileSystem.from_uri(data_uri)
    file_system.create_dir(location)
    part_id = TaskContext.get().partitionId()
    entry = {
        "part": part_id,
        "file": f"tokens-{part_id:06d}-{uuid.uuid4().hex}.dac",
        "byte_offset": 0,
        "first_token": 0,
    }
    with file_system.open_output_stream(f"{location}/{entry['file']}") as stream:
        for segment in segments:
            entry |= {
                "n_bytes": stream.write(segment.to_bytes()),
                "n_tokens": int(segment.offsets[-1]),
            }
            yield {name: [value] for name, value in entry.items()}
            entry["byte_offset"] += entry["n_bytes"]
            entry["first_token"] += entry["n_tokens"]


def _open_segment(data_uri: str, entry: dict) -> Segment:
    """Open the segment for a manifest entry. Local files are memory-mapped, so only accessed pages are read."""
    file_system, location = fs.FileSystem.from_uri(f"{data_uri}/{entry['file']}")
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(location) if is_local else file_system.open_input_file(location)
    ) as file:
        file.seek(entry["byte_offset"])
        return Segment.parse(file.read_buffer(entry["n_bytes"]))
