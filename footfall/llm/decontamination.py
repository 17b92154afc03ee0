"""Benchmark contamination detection, including copies with substituted numbers, names and units."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Batches,
    Columns,
    Ragged,
    rebatch_by_bytes,
    map_batches,
    concat_ranges,
)
from footfall.llm.bloom import build_filter, probe_filter
from footfall.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id,
    join_by_key,
    key_columns,
    wrap_with_key,
    text_bytes,
)
from footfall.llm.expressions import sorted_distinct
from footfall.llm.templates import (
    KIND_BITS,
    NAME,
    WORD,
    tokenize_literal_and_template,
    window_hashes,
)
from footfall.operators.joins import join_lookup
from footfall.storage.scratch import materialize

_DOC_KEY = ["doc_id", *DOC_KEY_COLUMNS]
_ITEM_KEY = ["item_id", "item_hash"]
_WINDOW_SCHEMA = (
    "reading int, window bigint, position int, tokens array<bigint>, n_tokens int"
)


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.75,
    shortest_item: int = 5,
) -> DataFrame:
    """Return one row per document and item of ``benchmark_df (item_id, text)`` that has leaked into it.

    Both sides are tokenized literally and as templates, then joined on the hashes of their ``window``-token n-grams.
    At least half of a window's tokens must be plain words. A shorter item forms a single window, and items under
    ``shortest_item`` tokens are skipped as too generic. A Bloom filter only prunes windows that cannot match.

    Matching windows with the same offset form an alignment of the item and the document. An alignment is valid if
    its slots are filled consistently: a value repeated in the item is repeated in the document, and distinct names
    stay distinct, each in at least ``min_consistency`` of cases. An item has leaked if its valid alignments cover at
    least ``min_tokens`` of its tokens, or a ``min_coverage`` fraction of them.

    Returns ``doc_id``, ``item_id``, ``coverage``, ``matched_tokens``, ``changed_slots`` (0 for a verbatim copy) and
    ``DOC_KEY_COLUMNS``. Null and empty texts never match, null ids are preserved, and duplicate rows count once.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"),
        F.xxhash64(text_bytes()).alias("item_hash"),
        text_bytes().alias("text"),
    )
    index_items = partial(
        _iter_item_windows, widest=window, narrowest=min(window, shortest_item)
    )
    item_windows_df = materialize(
        map_batches(
            items_df.distinct(),
            index_items,
            f"item_id bigint, item_hash bigint, {_WINDOW_SCHEMA}",
        )
    )
    widths = [
        width
        for (width,) in item_windows_df.select(F.size("tokens")).distinct().collect()
    ]
    bloom = docs_df.sparkSession.sparkContext.broadcast(
        build_filter(item_windows_df, "window")
    )

    doc_windows_df = map_batches(
        docs_df.select(doc_id(), *key_columns(), text_bytes().alias("text")),
        partial(_iter_doc_windows, widths=widths, bloom=bloom),
        f"doc_id bigint, doc_order bigint, doc_hash bigint, {_WINDOW_SCHEMA}",
    ).selectExpr(
        *_DOC_KEY, "reading", "window", "position AS doc_position", "tokens AS found"
    )
    alignments_df = _build_alignments(
        join_lookup(doc_windows_df, item_windows_df, ["window", "reading"])
    )
    coverage_df = _compute_coverage(
        alignments_df.filter(_slot_consistency(F.col("pairs")) >= min_consistency)
    )
    leaks_df = coverage_df.filter(
        (F.col("matched_tokens") >= min_tokens) | (F.col("coverage") >= min_coverage)
    )
    best_match = F.max(F.struct("coverage", "matched_tokens", "changed_slots")).alias(
        "best"
    )
    return (
        leaks_df.groupBy(*_DOC_KEY, "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*", *DOC_KEY_COLUMNS)
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by ``find_benchmark_matches`` and return the other rows unchanged."""
    contaminated_df = materialize(
        find_benchmark_matches(docs_df, benchmark_df, **options).select(
            *DOC_KEY_COLUMNS
        ),
        "leaks",
    )
    return join_by_key(wrap_with_key(docs_df), contaminated_df, "left_anti").select(
        "row.*"
    )


def _iter_item_windows(
    batches: Batches, widest: int, narrowest: int
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, "text"):
        for token_mode, tokens in enumerate(
            tokenize_literal_and_template(batch["text"])
        ):
            for width in range(narrowest, widest + 1):
                uses_width = np.minimum(tokens.lengths, widest) == width
                starts = concat_ranges(
                    tokens.offsets[:-1][uses_width], tokens.lengths[uses_width]
                )
                yield _select_valid_windows(
                    batch,
                    token_mode,
                    tokens,
                    window_hashes(tokens.values, width),
                    starts,
                    width,
                )


def _iter_doc_windows(
    batches: Batches, widths: list[int], bloom: Broadcast
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, "text"):
        for token_mode, tokens in enumerate(
            tokenize_literal_and_template(batch["text"])
        ):
            for width in widths:
                hashes = window_hashes(tokens.values, width)
                yield _select_valid_windows(
                    batch,
                    token_mode,
                    tokens,
                    hashes,
                    probe_filter(bloom.value, hashes),
                    width,
                )


def _select_valid_windows(
    batch: pa.RecordBatch,
    token_mode: int,
    tokens: Ragged,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> Columns:
    """Select the windows at ``starts`` that lie within a single text and are at least half plain words."""
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    windows = tokens.values.take(starts[:, None] + np.arange(width), mode="clip")
    is_valid = (starts + width <= tokens.offsets[rows + 1]) & (
        2 * (windows & KIND_BITS == WORD).sum(axis=1) >= width
    )
    rows, starts = rows[is_valid], starts[is_valid]
    return {
        **{
            name: batch[name].take(rows)
            for name in batch.column_names
            if name != "text"
        },
        "reading": np.full(len(rows), token_mode),
        "window": hashes[starts].view(np.int64),
        "position": starts - tokens.offsets[rows],
        "tokens": pa.FixedSizeListArray.from_arrays(
            windows[is_valid].ravel().view(np.int64), width
        ),
        "n_tokens": tokens.lengths[rows],
    }


def _build_alignments(matches_df: DataFrame) -> DataFrame:
    """Group matching windows by the item's offset in the document and collect the aligned token ``pairs``."""
    pairs = F.transform(
        "tokens",
        lambda token, i: F.struct(
            (F.col("position") + i).alias("place"),
            token.alias("item"),
            F.col("found")[i].alias("doc"),
        ),
    )
    shift = (F.col("doc_position") - F.col("position")).alias("shift")
    grouped = matches_df.groupBy(*_DOC_KEY, *_ITEM_KEY, "reading", "n_tokens", shift)
    return grouped.agg(sorted_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))


def _slot_consistency(pairs: Column) -> Column:
    """Return the fraction of repeated slot values that map to the same value each time, or 1 if none repeat."""
    slots = F.filter(pairs, lambda pair: pair["item"].bitwiseAND(KIND_BITS) != WORD)
    names = F.filter(pairs, lambda pair: pair["item"].bitwiseAND(KIND_BITS) == NAME)

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    def consistency_ratio(slot_pairs: Column, side: str) -> Column:
        n_consistent = count_duplicates(
            F.transform(slot_pairs, lambda pair: F.xxhash64(pair["item"], pair["doc"]))
        )
        return F.try_divide(n_consistent, count_duplicates(slot_pairs[side]))

    return F.least(
        consistency_ratio(slots, "item"), consistency_ratio(names, "doc"), F.lit(1.0)
    )


def _compute_coverage(alignments_df: DataFrame) -> DataFrame:
    """Compute matched tokens and coverage. A phrase counts twice only if it occurs twice in both item and document."""

    def count_distinct(positions: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(positions)))).cast(
            "bigint"
        )

    item_positions = F.col("pairs.place")
    doc_positions = F.transform("pairs", lambda pair: pair["place"] + F.col("shift"))
    changed_positions = F.filter("pairs", lambda pair: pair["item"] != pair["doc"])[
        "place"
    ]
    counts_df = alignments_df.groupBy(*_DOC_KEY, *_ITEM_KEY, "reading", "n_tokens").agg(
        F.least(count_distinct(item_positions), count_distinct(doc_positions)).alias(
            "matched_tokens"
        ),
        count_distinct(changed_positions).alias("changed_slots"),
    )
    return counts_df.withColumn("coverage", F.col("matched_tokens") / F.col("n_tokens"))
