import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import anchors, queries
from footfall.llm.repeats import remove_repeats, repeated_spans
from footfall.llm.suffix_array import longest_previous_factors, build_suffix_array
from footfall.session import session_settings
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.settings import NO_BROADCAST


def brute_force(rows, length) -> list[tuple]:
    """Return ``(doc_id, later_spans, repeated_spans)`` for each row by indexing every window of ``length`` bytes."""
    docs = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter()
    first_occurrences = {}
    results = []
    for doc_id, data in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        for start in range(len(data) - length + 1):
            counts[data[start : start + length]] += 1
            first_occurrences.setdefault(
                data[start : start + length], (doc_id, data, start)
            )
    for doc_id, data in docs:
        later_mask, repeated_mask = bytearray(len(data)), bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if counts[window] > 1:
                repeated_mask[start : start + length] = b"x" * length
            if first_occurrences[window] != (doc_id, data, start):
                later_mask[start : start + length] = b"x" * length
        results.append(
            (
                doc_id,
                *(
                    [run.span() for run in re.finditer(b"x+", mask)]
                    for mask in (later_mask, repeated_mask)
                ),
            )
        )
    return results


def brute_force_word_spans(rows, length) -> list[tuple]:
    """Like ``brute_force``, but for word windows. Spans run from the first word's start to the last word's end."""
    docs = []
    counts = Counter()
    first_occurrences = {}
    results = []
    for doc_id, text, *_ in rows:
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        windows = [
            b" ".join(word[0] for word in words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        docs.append((doc_id, text, words, windows))
    for doc_id, text, _, windows in sorted(
        docs, key=lambda doc: (doc[0] is None, doc[0])
    ):
        counts.update(windows)
        for start, window in enumerate(windows):
            first_occurrences.setdefault(window, (doc_id, text, start))
    for doc_id, text, words, windows in docs:
        later_mask, repeated_mask = bytearray(len(words)), bytearray(len(words))
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated_mask[start : start + length] = b"x" * length
            if first_occurrences[window] != (doc_id, text, start):
                later_mask[start : start + length] = b"x" * length
        runs = (
            [run.span() for run in re.finditer(b"x+", mask)]
            for mask in (later_mask, repeated_mask)
        )
        results.append(
            (
                doc_id,
                *(
                    [(words[i].start(), words[j - 1].end()) for i, j in spans]
                    for spans in runs
                ),
            )
        )
    return results


def collect_repeated_spans(docs_df, *options) -> list[tuple]:
    span_rows = (
        repeated_spans(docs_df, *options)
        .select("doc_id", "later_spans", "repeated_spans")
        .collect()
    )
    return sort_rows(
        (doc_id, list(map(tuple, later)), list(map(tuple, repeated)))
        for doc_id, later, repeated in span_rows
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0ab"), min_size=9, max_size=60).map(bytes),
    st.integers(1, 9),
)
def test_longest_previous_factors_match_brute_force(data, depth):
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(data) - depth + 1), depth
    )
    windows = [data[start : start + depth] for start in range(len(suffix_array))]
    assert [windows[start] for start in suffix_array] == sorted(windows)
    for start, factor in zip(suffix_array, longest_previous_factors(suffix_array, lcp)):
        assert factor == max(
            (
                len(os.path.commonprefix([windows[start], previous]))
                for previous in windows[:start]
            ),
            default=0,
        )


def test_anchor_runs_cover_each_window_once_and_equal_windows_share_anchors(
    monkeypatch,
):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 97)
    data = (generate_text(1, 40) * 3).encode()
    starts = []
    anchor_offsets = {}
    for run_start, num_windows, anchor in anchors.iter_anchor_runs(data, 30, 7):
        for start in range(run_start, run_start + num_windows):
            starts.append(start)
            assert (
                0
                <= anchor_offsets.setdefault(data[start : start + 30], anchor - start)
                == anchor - start
                <= 30 - 7
            )
    assert starts == list(range(len(data) - 29))


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 150])
def test_spans_match_brute_force_with_and_without_oversized_buckets(
    spark, bucket_bytes
):
    rng = random.Random(0)
    shared_text = generate_text(99, 9)
    rows = [
        (
            n,
            generate_text(n, rng.randrange(5))
            + shared_text
            + generate_text(n + 200, rng.randrange(5)),
        )
        for n in range(100, 180)
    ]
    rows += [(200 + n, "".join(rng.choices("ab", [12, 1], k=300))) for n in range(8)]
    rows += [
        (300, "z" * 5000),
        (301, "q" * 32),
        (302, "w" * 33),
        (303, shared_text[:20]),
        (304, shared_text[20:]),
        *make_edge_case_rows(),
    ]
    with session_settings(spark, NO_BROADCAST):
        assert collect_repeated_spans(
            make_documents_df(spark, rows), 32, bucket_bytes
        ) == sort_rows(brute_force(rows, 32))


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 150])
def test_word_spans_match_brute_force_with_and_without_oversized_buckets(
    spark, bucket_bytes
):
    rng = random.Random(0)
    shared_words = generate_text(99, 11).split()
    word_lists = [
        [
            generate_text(n, rng.randrange(5)),
            *shared_words,
            generate_text(n + 200, rng.randrange(5)),
        ]
        for n in range(80)
    ]
    word_lists += [rng.choices(["a", "ab"], [6, 1], k=200) for _ in range(8)]
    word_lists += [
        ["z"] * 2000,
        ["q"] * 8,
        ["w"] * 9,
        shared_words[:6],
        shared_words[6:],
    ]
    rows = [
        (100 + n, rng.choice([" ", "\n", " \t", "\r\n"]).join(words))
        for n, words in enumerate(word_lists)
    ]
    rows += make_edge_case_rows()
    with session_settings(spark, NO_BROADCAST):
        spans_df = repeated_spans(
            make_documents_df(spark, rows), bucket_bytes=bucket_bytes, min_words=8
        )
        actual = spans_df.select(
            "doc_id", "later_word_spans", "repeated_word_spans"
        ).collect()
    actual = [
        (doc_id, list(map(tuple, later)), list(map(tuple, repeated)))
        for doc_id, later, repeated in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_word_spans(rows, 8))


def test_remove_repeats_drops_passages_meeting_byte_or_word_threshold(spark):
    long_in_words = "a b c d e"
    long_in_bytes = generate_text(6, 10).replace(" ", "-")
    long_in_both = generate_text(7, 12)
    rows = [
        (n, f"{n} {long_in_words} {n}{long_in_bytes}{n} {long_in_both} {n}")
        for n in (1, 2)
    ]
    docs_df = make_documents_df(spark, [*rows, (3, None)])
    deduplicated_df = remove_repeats(docs_df, 50, min_words=5)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == [
        rows[0],
        (2, "2  222"),
        (3, None),
    ]


def test_remove_repeats_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    passage = generate_text(5, 20)
    docs_df = make_documents_df(
        spark, [(2, f"two ĩ{passage}è end"), (1, f"one é{passage}é end"), (3, None)]
    )
    deduplicated_df = remove_repeats(docs_df, 50)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, f"one é{passage}é end"), (2, "two ĩè end"), (3, None)]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == expected


def test_empty_input_returns_no_spans(spark):
    assert collect_repeated_spans(make_documents_df(spark, [])) == []


def test_query_reports_passage_meeting_only_word_threshold(spark, tmp_path):
    passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in [("p", 51), ("s", 49)]
    )
    inserted_passages = [passage, passage, short_passage, short_passage, ""]
    rows = [
        (n, f"{generate_text(n, 30)} {n} {text} {n} {generate_text(n + 10, 30)}")
        for n, text in enumerate(inserted_passages)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.suffix_dedup(spark, str(tmp_path))
    counts = result_df.select(
        "doc_id", "n_removed", "n_removed_by_words", "n_removed_by_words_keeping_first"
    ).collect()
    passage_bytes = len(passage)
    assert sort_rows(counts) == [
        (0, 0, passage_bytes, 0),
        (1, 0, passage_bytes, passage_bytes),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    rows = (
        queries.read_corpus_table(spark, small_data).select("doc_id", "text").collect()
    )
    expected = []
    word_span_bytes = [
        [sum(end - start for start, end in spans) for spans in (repeated, later)]
        for _, later, repeated in brute_force_word_spans(rows, 50)
    ]
    for (_, text), (doc_id, later, repeated), word_bytes in zip(
        rows, brute_force(rows, 400), word_span_bytes
    ):
        remaining = bytearray(data := text.encode())
        for start, end in reversed(repeated):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        later_bytes = sum(end - start for start, end in later)
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(repeated),
                digest,
                later_bytes,
                *word_bytes,
            )
        )
    assert any(row[2] > row[5] for row in expected)
    assert sort_rows(queries.suffix_dedup(spark, small_data).collect()) == sort_rows(
        expected
    )
