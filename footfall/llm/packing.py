"""Pack documents into training sequences that each mix the sources in target proportions."""

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Batches,
    Columns,
    Ragged,
    rebatch_by_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from footfall.llm.documents import doc_id, text_bytes
from footfall.llm.expressions import concat_bytes
from footfall.llm.round_robin import Schedule
from footfall.llm.tokenizer import SharedTokenizer
from footfall.operators.joins import join_lookup, get_shuffle_partitions
from footfall.storage.scratch import materialize

_TOKENIZED_SCHEMA = (
    "doc_id bigint, source string, lot bigint, doc_tokens bigint, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

# Columns that identify a block and define the sort order of blocks within a queue.
_BLOCK_KEY = ["lot_range", "crowd", "origin"]
# A row whose duplicates add more tokens than this is a hot key (``crowd``) and gets dedicated blocks.
_HOT_KEY_TOKENS = 1 << 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 4096,
    weights: Mapping[str, float] | None = None,
    most_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and split them into pieces of ``window``-token sequences.

    Each ``source`` is a queue of documents, shuffled by ``seed``. Deficit round-robin gives every queue its
    share of each sequence and carries any deficit over to the next one, even across tasks. When a queue is
    exhausted its share is redistributed, so every token is packed exactly once and only the last sequence can
    be short. The result is independent of input partitioning.

    ``weights`` sets the target proportions; unlisted and null sources are packed last. By default each source
    is weighted by its share of the corpus, and sources outside the largest ``most_queues`` share a queue with nulls.

    Each piece has ``doc_id``, ``source``, ``start`` and ``length`` within its document of ``doc_tokens`` tokens,
    ``sequence_id``, ``offset`` within that sequence, and ``ids`` as little-endian unsigned 32-bit integers.
    Null or empty text yields only ``eos_id``. Duplicate rows are each packed.
    """
    if window < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("the window must be positive, and no weight negative")
    tokenized_df = materialize(
        _tokenize_documents(docs, tokenizer_path, eos_id, seed), "tokens"
    )
    sources = (
        sorted(weights) if weights else _get_largest_sources(tokenized_df, most_queues)
    )
    queue = F.coalesce(
        F.array_position(F.lit(sources).cast("array<string>"), F.col("source")),
        F.lit(0),
    )
    queued_df = tokenized_df.withColumn("queue", queue)
    tokens_by_queue = dict(queued_df.groupBy("queue").sum("doc_tokens").collect())
    queue_totals = [
        tokens_by_queue.get(queue_id, 0) for queue_id in range(len(sources) + 1)
    ]
    schedule = Schedule(
        queue_totals,
        [0, *map(weights.get, sources)] if weights else queue_totals,
        window,
    )
    return map_batches(
        _with_queue_offsets(queued_df),
        lambda batches: _split_into_pieces(batches, schedule, window),
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``window``, ``n_tokens`` and ``piece_offsets``."""
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padded_ids = F.call_function(
        "rpad",
        concat_bytes(F.col("pieces.ids")),
        F.lit(4 * window),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", offsets
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, seed: int
) -> DataFrame:
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text"):
            ids = tokenizer.coder().encode(batch["text"]).ended_with(eos_id)
            downcast_ids = ids._replace(
                values=ids.values.astype(np.min_scalar_type(ids.values.max()))
            )
            passthrough_columns = {
                name: batch[name] for name in ("doc_id", "source", "lot")
            }
            yield {
                **passthrough_columns,
                "doc_tokens": ids.lengths,
                "ids": downcast_ids.to_binary(),
            }

    source = F.col("source").cast("string").alias("source")
    shuffle_key = F.xxhash64(F.lit(seed), doc_id(), source, text_bytes()).alias("lot")
    tokenized_df = map_batches(
        docs.select(doc_id(), source, shuffle_key, text_bytes().alias("text")),
        encode,
        _TOKENIZED_SCHEMA,
    )
    return tokenized_df.withColumn("origin", F.spark_partition_id())


def _get_largest_sources(tokenized_df: DataFrame, limit: int) -> list[str]:
    totals_df = (
        tokenized_df.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return sorted(
        row.source for row in totals_df.orderBy(F.desc("tokens"), "source").take(limit)
    )


def _assign_blocks(queued_df: DataFrame) -> DataFrame:
    """Add the ``_BLOCK_KEY`` columns. A block is usually just a range of the shuffle key (``lot``).

    Duplicate rows share a shuffle key, so hot keys are salted with the source partition id. The duplicates are
    identical and stay adjacent, so salting does not affect the result.
    """
    duplicate_tokens_df = queued_df.groupBy("lot").agg(
        (F.sum("doc_tokens") - F.max("doc_tokens")).alias("added")
    )
    hot_keys_df = materialize(
        duplicate_tokens_df.filter(F.col("added") > _HOT_KEY_TOKENS).selectExpr(
            "lot", "lot AS crowd"
        ),
        "crowds",
    )
    range_bits = (4 * get_shuffle_partitions(queued_df.sparkSession)).bit_length()
    return join_lookup(queued_df, hot_keys_df, "lot", "left").withColumns(
        {
            "lot_range": F.shiftright("lot", 64 - range_bits),
            "crowd": F.zeroifnull("crowd"),
            "origin": F.when(F.col("crowd").isNotNull(), F.col("origin")).otherwise(-1),
        }
    )


def _with_queue_offsets(queued_df: DataFrame) -> DataFrame:
    """Add each document's token offset within its queue. Documents are windowed by block, not by whole queue."""
    blocked_df = _assign_blocks(queued_df)
    block_totals_df = blocked_df.groupBy("queue", *_BLOCK_KEY).agg(
        F.sum("doc_tokens").alias("tokens")
    )
    queue_window = Window.partitionBy("queue").orderBy(*_BLOCK_KEY)
    block_offsets_df = block_totals_df.select(
        "queue",
        *_BLOCK_KEY,
        (F.sum("tokens").over(queue_window) - F.col("tokens")).alias("base"),
    )
    block_window = Window.partitionBy("queue", *_BLOCK_KEY).orderBy("lot", "doc_id")
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_offsets_df = blocked_df.withColumn(
        "within", F.sum("doc_tokens").over(block_window) - F.col("doc_tokens")
    )
    return local_offsets_df.join(block_offsets_df, ["queue", *_BLOCK_KEY]).select(
        "doc_id",
        "source",
        "doc_tokens",
        "ids",
        "queue",
        (F.col("base") + F.col("within")).alias("queue_offset"),
    )


def _split_into_pieces(
    batches: Batches, schedule: Schedule, window: int
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, "ids"):
        doc_tokens = batch["doc_tokens"].to_numpy()
        row_indices, positions, lengths = schedule.turns(
            batch["queue"].to_numpy(), batch["queue_offset"].to_numpy(), doc_tokens
        )
        piece_counts = (positions + lengths - 1) // window - positions // window + 1
        sequence_ids = concat_ranges(positions // window, piece_counts)
        starts = np.maximum(np.repeat(positions, piece_counts), sequence_ids * window)
        ends = np.minimum(
            np.repeat(positions + lengths, piece_counts), (sequence_ids + 1) * window
        )
        row_indices, piece_offsets = np.repeat(
            row_indices, piece_counts
        ), lengths_to_offsets(ends - starts)
        yield {
            **{
                name: batch[name].take(row_indices)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": piece_offsets[:-1] - lengths_to_offsets(doc_tokens)[row_indices],
            "length": ends - starts,
            "sequence_id": sequence_ids,
            "offset": starts % window,
            "ids": Ragged(
                _unpack_token_ids(Ragged.from_binary(batch["ids"]), doc_tokens),
                piece_offsets,
            ).to_binary(),
        }


def _unpack_token_ids(packed_ids: Ragged, token_counts: np.ndarray) -> np.ndarray:
    """Return token ids as uint32. They were stored and shuffled in the smallest dtype that fit their batch."""
    rows = [
        row.view(f"<u{len(row) // count}")
        for row, count in zip(packed_ids.rows(), token_counts)
    ]
    return np.concatenate(rows, dtype="<u4")
