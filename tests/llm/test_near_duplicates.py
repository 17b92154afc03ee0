import itertools
import random
from collections import Counter

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.dart_minhash import compute_signature
from footfall.llm.hashing import mix64
from footfall.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from footfall.llm.similarity_classes import SimilarityClusters
from footfall.session import session_settings
from footfall.storage.scratch import scratch_tables
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.settings import NO_BROADCAST


def brute_force(rows) -> list[tuple]:
    """Return ``(doc_id, class_id, class_size)`` for each row by comparing all pairs."""
    tokenized_docs = [(row[1] or "").lower().split() for row in rows]
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        for words in tokenized_docs
    ]
    clusters = [{index} for index in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        if 9 * (shingle_counts[left] & shingle_counts[right]).total() >= 4 * (
            shingle_counts[left].total() + shingle_counts[right].total()
        ):
            for index in (merged := clusters[left] | clusters[right]):
                clusters[index] = merged
    member_ids = [
        [rows[index][0] for index in members if rows[index][0] is not None]
        for members in clusters
    ]
    return sort_rows(
        (row[0], min(doc_ids, default=None), len(members))
        for row, doc_ids, members in zip(rows, member_ids, clusters)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Return variants near the similarity threshold, a chain of edits, texts sharing only a passage, and repetitive texts."""
    texts = [
        apply_random_edits(generate_text(7, 200), seed % 8, seed) for seed in range(70)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda text, seed: apply_random_edits(text, 3, seed),
        initial=generate_text(8, 200),
    )
    texts += [
        f"{generate_text(9, 120)} {generate_text(seed, 10 + seed % 25)}"
        for seed in range(500, 560)
    ]
    texts += ["a b c d e " * num_repeats for num_repeats in (10, 11, 30)]
    texts += [
        " ".join(generate_text(10, 60).split()[:num_words]) for num_words in (44, 54)
    ]
    return list(enumerate(random.Random(0).sample(texts, len(texts)), 100))


@pytest.mark.parametrize("elements", [1, 30, 20_000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    rng = np.random.default_rng(elements)
    ids = mix64(np.arange(elements, dtype=np.uint64))
    left_weights, right_weights = rng.uniform(0.1, 5, (2, elements))
    match_rate = np.mean(
        compute_signature(ids, left_weights, 4000)
        == compute_signature(ids[::-1], right_weights[::-1], 4000)
    )
    assert match_rate == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum(),
        abs=0.03,
    )


def test_clusters_match_brute_force(spark):
    rows = [*make_near_duplicate_rows(), *make_edge_case_rows()]
    with session_settings(spark, NO_BROADCAST):
        clusters_df = cluster_near_duplicates(make_documents_df(spark, rows))
    assert sort_rows(
        clusters_df.select("doc_id", "class_id", "class_size").collect()
    ) == brute_force(rows)


def test_complete_step_alone_matches_brute_force(spark):
    rows = make_near_duplicate_rows()
    with scratch_tables(spark, "test") as materialize:
        texts_df = materialize(
            make_documents_df(spark, rows).selectExpr("doc_id AS node", "text")
        )
        clusters = SimilarityClusters(texts_df, 0.8, 5, materialize)
        clusters.complete(texts_df.select("node"))
        assert sort_rows(
            clusters.label(texts_df.select("node")).collect()
        ) == sort_rows(row[:2] for row in brute_force(rows))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 300)
    rows = [
        (5, apply_random_edits(text, 2, 0)),
        (3, text, "b"),
        (3, text, "a"),
        (None, text.upper()),
        (3, generate_text(2, 50)),
        (9, None),
    ]
    docs_df = make_documents_df(spark, [*rows, (10, ""), (None, generate_text(3, 50))])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, text, "a"),
        (3, generate_text(2, 50), None),
        (9, None, None),
        (None, generate_text(3, 50), None),
    ]
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(expected)


def test_dropping_few_duplicates_does_not_shuffle_text(spark, capsys):
    docs_df = spark.createDataFrame(
        [
            (1, generate_text(1, 60)),
            (2, generate_text(1, 60)),
            (3, generate_text(3, 60)),
        ],
        "doc_id long, text string",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    expected = brute_force(
        queries.read_corpus_table(spark, small_data).select("doc_id", "text").collect()
    )
    actual = queries.near_duplicates(spark, small_data).collect()
    assert sort_rows(actual) == sort_rows((*row, row[0] == row[1]) for row in expected)
