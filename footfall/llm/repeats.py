"""Exact substring deduplication of long passages, using suffix arrays and longest previous factors (LPF).

A window is the ``min_length`` bytes starting at a given position. A single suffix array would be many times the
size of the corpus, so it is built in buckets: equal windows have the same anchor, so only windows that share an
anchor need to be sorted together. Consecutive windows with the same anchor form a segment, which is shuffled as a
pair of 64-bit hashes.

1. Identical segments are deduplicated to their first occurrence. Partial aggregation handles any number of copies.
2. A segment that is the only one in its anchor bucket cannot match any other segment.
3. Distinct segments in the same bucket are joined back to their bytes and suffix-sorted together. A window's LPF
   shows whether it has an earlier occurrence, and its neighbours in suffix order whether it has any duplicate.
4. Buckets too large for one task (skew from a very common passage, for example) are retried with longer anchors.
   The longest anchor is the window itself, at which point step 1 resolves all remaining duplicates.

Windows of ``min_words`` words follow the same steps, with words instead of bytes as the sorted symbols.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.anchors import iter_anchor_runs
from footfall.llm.batches import (
    Batches,
    Columns,
    make_arrow_udf,
    rebatch_by_bytes,
    slice_by_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from footfall.llm.documents import (
    DOC_KEY_COLUMNS,
    join_by_key,
    key_columns,
    wrap_with_key,
    text_bytes,
    text_or_empty,
)
from footfall.llm.expressions import bind, concat_bytes
from footfall.llm.suffix_array import (
    MAX_BYTES,
    longest_previous_factors,
    build_suffix_array,
)
from footfall.llm.symbols import ByteUnit, Unit, WordUnit
from footfall.operators.joins import join_lookup
from footfall.storage.scratch import Materializer, materialize, scratch_tables

_SEGMENTS_PER_BATCH = 1 << 16
# Small enough for a batch's per-word arrays to stay in the CPU cache.
_BYTES_PER_READ = 1 << 19
# Small enough to pack three ranks into a sort key, which reduces the number of passes.
_BYTES_PER_SORT = 1 << 15

# A region is a whole text or a slice starting at symbol ``origin``. ``single`` is false once a duplicate is found.
# A segment starts at symbol ``start`` of its text and spans ``size`` bytes from byte ``offset`` of its region.
_REGION_KEY = [*DOC_KEY_COLUMNS, "origin"]
_RUN_COLUMNS = [*DOC_KEY_COLUMNS, "start", "windows", "single"]
_RUN_SCHEMA = (
    "doc_order bigint, doc_hash bigint, start int, windows int, single boolean"
)
_SEGMENT_SCHEMA = (
    f"{_RUN_SCHEMA}, origin int, offset int, size int, anchor bigint, content bigint"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OPEN_END = 2**31 - 1


def repeated_spans(
    docs: DataFrame,
    min_length: int = 400,
    bucket_bytes: int = 1 << 20,
    min_words: int | None = None,
) -> DataFrame:
    """Add the byte ranges of each row's UTF-8 text that are covered by a repeated ``min_length``-byte substring.

    ``later_spans`` covers substrings that also occur earlier, in the same document or one with a smaller id.
    ``repeated_spans`` covers those that also occur anywhere else. Both are arrays of maximal ``(start, end)``
    ranges. Matches may overlap, but never cross document boundaries. ``bucket_bytes`` limits how much data is
    sorted at once and does not affect the result.

    If ``min_words`` is set, ``later_word_spans`` and ``repeated_word_spans`` are the equivalents for passages of
    that many words, regardless of their byte length or the ASCII whitespace between words. These are also byte
    ranges, aligned to word boundaries.

    Null, empty and short texts have no spans. Null ids sort last, and ties on id are broken by text hash. Rows
    with the same id and text count as repeats of each other, but none of them counts as a later occurrence.
    """
    if min_length < 1 or bucket_bytes + _BYTES_PER_SORT > MAX_BYTES:
        raise ValueError(
            f"min_length must be positive and bucket_bytes at most {MAX_BYTES - _BYTES_PER_SORT}"
        )
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    region_cols = (
        F.lit(0).alias("origin"),
        F.lit(True).alias("single"),
        text_bytes().alias("data"),
    )
    texts = docs.select(*key_columns(), *region_cols)
    first_run_dfs = [
        _materialize_first_runs(texts, ByteUnit, min_length, bucket_bytes, "runs")
    ]
    later, repeated = _later_and_repeated_spans(
        "runs", F.octet_length(text_or_empty("row.text")) - (min_length - 1)
    )
    span_cols = {
        "later_spans": _merge_spans(later, min_length - 1),
        "repeated_spans": _merge_spans(repeated, min_length - 1),
    }
    temp_cols = {}
    if min_words:
        first_run_dfs.append(
            _materialize_first_runs(
                texts, WordUnit, min_words, bucket_bytes, "word_runs"
            )
        )
        temp_cols["words"] = _word_spans(
            docs.sparkSession,
            text_or_empty("row.text").cast("binary"),
            "word_runs",
            min_words,
        )
        span_cols |= {
            "later_word_spans": F.col("words.later"),
            "repeated_word_spans": F.col("words.repeated"),
        }
    joined_df = reduce(
        partial(join_by_key, how="left"),
        first_run_dfs,
        wrap_with_key(docs.drop(*span_cols)),
    )
    return joined_df.withColumns(temp_cols).select(
        "row.*", *(column.alias(name) for name, column in span_cols.items())
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    keep_first: bool = True,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated passages from ``text``, keeping the first occurrence if ``keep_first`` is true.

    A passage qualifies if it has at least ``min_length`` bytes or, when set, ``min_words`` words.
    Characters only partly covered by a span are preserved, and null text stays null. See ``repeated_spans``.
    """
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    annotated_df = repeated_spans(wrapped_df, min_length, min_words=min_words)
    spans = F.col("later_spans" if keep_first else "repeated_spans")
    if min_words:
        spans = _union_spans(
            spans, F.col("later_word_spans" if keep_first else "repeated_word_spans")
        )

    def align_spans_to_utf8(data: Column) -> Column:
        def find_boundary(offset: Column, direction: int) -> Column:
            candidates = F.transform(
                F.lit([0, 1, 2, 3]), lambda step: offset + direction * step
            )
            return F.get(
                F.filter(
                    candidates,
                    lambda pos: ~F.substring(data, pos + 1, 1).between(
                        b"\x80", b"\xbf"
                    ),
                ),
                0,
            )

        return F.transform(
            spans,
            lambda span: _make_span(
                find_boundary(span["start"], 1),
                F.greatest(
                    find_boundary(span["start"], 1), find_boundary(span["end"], -1)
                ),
            ),
        )

    deduped_text = F.when(
        F.col("text").isNotNull(),
        bytes_outside_spans(bind(text_bytes(), align_spans_to_utf8)).cast("string"),
    )
    return annotated_df.select(
        F.col("original").withField("text", deduped_text).alias("row")
    ).select("row.*")


def bytes_outside_spans(spans: Column) -> Column:
    """Return the bytes of ``text`` not covered by the sorted ``spans``."""

    def concat_gaps(data: Column, excluded: Column) -> Column:
        gaps = _complement_spans(excluded, F.length(data))
        parts = F.transform(
            gaps,
            lambda gap: F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return concat_bytes(parts)

    return bind(
        text_bytes(),
        lambda data: bind(spans, lambda excluded: concat_gaps(data, excluded)),
    )


def _materialize_first_runs(
    texts: DataFrame, unit: Unit, length: int, bucket_bytes: int, output_col: str
) -> DataFrame:
    """Collect the runs from ``_find_first_windows`` into one sorted array per text and materialize the result."""
    with scratch_tables(texts.sparkSession, "suffixes") as materializer:
        runs = _find_first_windows(texts, unit, length, bucket_bytes, materializer)
        sorted_runs = F.sort_array(
            F.collect_list(
                F.struct("start", F.expr("start + windows AS end"), "single")
            )
        )
        return materialize(
            runs.groupBy(*DOC_KEY_COLUMNS).agg(sorted_runs.alias(output_col)),
            "first-windows",
        )


def _find_first_windows(
    regions: DataFrame,
    unit: Unit,
    length: int,
    bucket_bytes: int,
    materializer: Materializer,
) -> DataFrame:
    """Find runs of windows with no earlier occurrence. ``single`` marks those that are unique in the corpus."""
    resolved_dfs = []
    for anchor_length in sorted({max(1, length // 4), length - length // 8} - {length}):
        segments = materializer(
            _deduplicate_segments(regions, unit, length, anchor_length)
        )
        buckets = segments.groupBy("anchor").agg(
            F.count("*").alias("segments"),
            (F.sum("size") > bucket_bytes).alias("crowded"),
        )
        segments = materializer(
            join_lookup(
                segments,
                buckets.filter("segments > 1").drop("segments"),
                "anchor",
                "left",
            )
        )
        candidates = materializer(
            _attach_segment_bytes(segments.filter("crowded IS NOT NULL"), regions)
        )
        resolved_dfs.append(segments.filter("crowded IS NULL"))
        resolved_dfs.append(
            materializer(
                _suffix_sort_buckets(candidates.filter("NOT crowded"), unit, length)
            )
        )
        regions = candidates.filter("crowded").select(
            *DOC_KEY_COLUMNS, F.col("start").alias("origin"), "single", "data"
        )
        if regions.isEmpty():
            break
    else:
        resolved_dfs.append(_deduplicate_segments(regions, unit, length, length))
    return reduce(
        DataFrame.union, (runs.select(*_RUN_COLUMNS) for runs in resolved_dfs)
    )


def _deduplicate_segments(
    regions: DataFrame, unit: Unit, length: int, anchor_length: int
) -> DataFrame:
    hash_batches = partial(
        _hash_segments, unit=unit, length=length, anchor_length=anchor_length
    )
    segments = map_batches(regions, hash_batches, _SEGMENT_SCHEMA)
    first_occurrence = F.min(
        F.struct(*DOC_KEY_COLUMNS, "start", "windows", "origin", "offset", "size")
    ).alias("first")
    is_unique = ((F.count("*") == 1) & F.bool_and("single")).alias("single")
    return (
        segments.groupBy("content", "anchor")
        .agg(first_occurrence, is_unique)
        .select("first.*", "single", "anchor")
    )


def _hash_segments(
    batches: Batches, unit: Unit, length: int, anchor_length: int
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_READ):
        symbols = unit(batch["data"])
        segments = (
            (
                row,
                start,
                windows,
                xxh3_64_intdigest(data[anchor : anchor + anchor_length]),
                xxh3_64_intdigest(data[start : start + windows + length - 1], seed=1),
            )
            for row, data in enumerate(map(memoryview, symbols.hashes().rows()))
            for start, windows, anchor in iter_anchor_runs(data, length, anchor_length)
        )
        for chunk in itertools.batched(segments, _SEGMENTS_PER_BATCH):
            rows, starts, windows, *hashes = np.array(chunk, np.uint64).view(np.int64).T
            extents = symbols.extents(rows, starts, windows + (length - 1))
            yield {
                **{name: batch[name].take(rows) for name in (*_REGION_KEY, "single")},
                **dict(
                    zip(
                        ("windows", "offset", "size", "anchor", "content"),
                        (windows, *extents, *hashes),
                    )
                ),
                "start": batch["origin"].to_numpy()[rows] + starts,
            }


def _attach_segment_bytes(segments: DataFrame, regions: DataFrame) -> DataFrame:
    fields = F.struct(
        "anchor", "start", "windows", "single", "crowded", "offset", "size"
    )
    segments_by_region = segments.groupBy(*_REGION_KEY).agg(
        F.collect_list(fields).alias("segments")
    )

    def attach_bytes(data: Column, segment: Column) -> Column:
        segment_bytes = F.substring(data, segment["offset"] + 1, segment["size"])
        return segment.withField("data", segment_bytes).dropFields("offset", "size")

    with_bytes = bind(
        F.col("data"),
        lambda data: F.transform(
            "segments", lambda segment: attach_bytes(data, segment)
        ),
    )
    # Deduplicate after the join to reuse its shuffle and sort order, and to process only the matched texts.
    return (
        regions.drop("single")
        .join(segments_by_region, _REGION_KEY)
        .dropDuplicates(_REGION_KEY)
        .select(*DOC_KEY_COLUMNS, F.inline(with_bytes))
    )


def _suffix_sort_buckets(segments: DataFrame, unit: Unit, length: int) -> DataFrame:
    def sort_buckets(batches: Batches) -> Iterator[Columns]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        buffer, buffered_bytes = [], 0
        for _, bucket in itertools.groupby(rows, itemgetter("anchor")):
            if buffered_bytes >= _BYTES_PER_SORT:
                yield _find_runs_without_earlier_match(buffer, unit, length)
                buffer, buffered_bytes = [], 0
            for segment in bucket:
                buffer.append(segment)
                buffered_bytes += len(segment["data"])
        if buffer:
            yield _find_runs_without_earlier_match(buffer, unit, length)

    buckets = segments.repartition("anchor").sortWithinPartitions(
        "anchor", *DOC_KEY_COLUMNS, "start"
    )
    return map_batches(buckets, sort_buckets, _RUN_SCHEMA)


def _find_runs_without_earlier_match(
    segments: list[dict], unit: Unit, length: int
) -> Columns:
    """Suffix-sort complete buckets together. Each must be in corpus order, so that a smaller position is earlier."""
    columns = {
        name: np.array([segment[name] for segment in segments]) for name in _RUN_COLUMNS
    }
    data = unit(
        pa.array([segment["data"] for segment in segments], pa.large_binary())
    ).codes()
    offsets = lengths_to_offsets(columns["windows"] + (length - 1))
    suffix_array, lcp = build_suffix_array(
        data, concat_ranges(offsets[:-1], columns["windows"]), length
    )
    is_first = longest_previous_factors(suffix_array, lcp, length) < length
    is_unique = np.maximum(lcp, np.roll(lcp, -1)) < length
    # Status by position: 2 = unique window, 1 = first of several occurrences, 0 = anything else.
    status = np.zeros(len(data), np.int8)
    status[suffix_array] = is_first.astype(np.int8) + is_unique
    boundaries = np.union1d(np.flatnonzero(np.diff(status)) + 1, offsets)
    run_idx = np.flatnonzero(status[boundaries[:-1]])
    segment_idx = np.searchsorted(offsets, boundaries[run_idx], "right") - 1
    return {
        **{name: columns[name][segment_idx] for name in DOC_KEY_COLUMNS},
        "start": columns["start"][segment_idx]
        + boundaries[run_idx]
        - offsets[segment_idx],
        "windows": np.diff(boundaries)[run_idx],
        "single": columns["single"][segment_idx] & (status[boundaries[run_idx]] == 2),
    }


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _complement_spans(spans: Column, size: Column) -> Column:
    """Return the ranges in ``[0, size)`` not covered by the sorted, disjoint ``spans``."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], size),
        _make_span,
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _later_and_repeated_spans(
    first_runs_col: str, num_windows: Column
) -> tuple[Column, Column]:
    """Return the ranges of a text's windows that also occur earlier, and of those that also occur anywhere else."""
    runs = F.coalesce(first_runs_col, F.array())
    return _complement_spans(runs, num_windows), _complement_spans(
        F.filter(runs, lambda run: run["single"]), num_windows
    )


def _word_spans(
    spark: SparkSession, data: Column, first_runs_col: str, length: int
) -> Column:
    """Return a struct of the byte ranges covered by the ``later`` and ``repeated`` word windows."""

    def to_byte_spans(texts: pa.Array, later: pa.Array, repeated: pa.Array) -> pa.Array:
        results = []
        for row_slice in list(slice_by_bytes(texts, _BYTES_PER_READ)) or [slice(0)]:
            words = WordUnit(texts[row_slice])
            spans = [
                words.covered(windows[row_slice], length)
                for windows in (later, repeated)
            ]
            results.append(pa.StructArray.from_arrays(spans, ["later", "repeated"]))
        return pa.concat_arrays(results)

    spans_udf = make_arrow_udf(
        spark, to_byte_spans, f"struct<later: {_SPANS_TYPE}, repeated: {_SPANS_TYPE}>"
    )
    return spans_udf(data, *_later_and_repeated_spans(first_runs_col, F.lit(_OPEN_END)))


def _union_spans(left: Column, right: Column) -> Column:
    """Merge two span arrays. Sorting starts and ends separately removes nesting without changing the coverage."""
    combined = F.concat(left, right)
    return _merge_spans(
        F.zip_with(
            F.sort_array(combined["start"]), F.sort_array(combined["end"]), _make_span
        ),
        0,
    )


def _merge_spans(sorted_spans: Column, end_padding: int) -> Column:
    """Extend the end of each sorted span by ``end_padding``, then merge overlapping or adjacent spans."""

    def merge(spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(spans, index - 1)["end"] + end_padding
                < F.get(spans, index)["start"],
                F.lit(True),
            )

        first_spans = F.filter(spans, lambda _, i: has_gap_before(i))
        last_spans = F.filter(spans, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: _make_span(first["start"], last["end"] + end_padding),
        )

    return bind(sorted_spans, merge)
