"""Tests on very long texts with patterns that could trigger quadratic runtime in an operator."""

import pytest

from footfall.llm import queries
from tests.llm.corpus import make_documents_df, generate_text

LONG_TEXTS = [
    "a" * 300_000,
    "all cc by " * 100_000,
    "x\n" * 200_000,
    f"{generate_text(1, 60_000)} {generate_text(1, 60_000)}",
]


@pytest.fixture(scope="module")
def long_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("long")
    make_documents_df(spark, enumerate(LONG_TEXTS), partitions=4).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (
            queries.suffix_dedup,
            "n_removed",
            [300_000, 1_000_000, 400_000, len(LONG_TEXTS[3].encode()) - 1],
        ),
        (queries.quality_cascade, "n_repeat_words", [0, 300_000, 200_000, 120_000]),
        (queries.near_duplicates, "class_id", [0, 1, 2, 3]),
        (queries.license_scan, "n_base", [0, 100_000, 0, 0]),
        (queries.secret_scan, "spans", ["hex:0:300000", "", "", ""]),
    ],
)
def test_long_texts_are_processed_without_truncation(
    spark, long_corpus, query, column, expected
):
    assert [
        row[column] for row in sorted(query(spark, long_corpus).collect())
    ] == expected
