import re

import pytest

from footfall.llm import queries
from footfall.llm.decontamination import find_benchmark_matches, drop_contaminated
from footfall.session import session_settings
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.settings import NO_BROADCAST

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} before lunch and {1} walks {3} {4} after it. If {5} then rests while {6} goes on walking, "
    "how many {4} has {7} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Mary", 12, 7, "miles", "Tom", "Mary", "she"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "What is the square of 12?"),
    (3, "Why?"),
    (4, None),
    (None, generate_text(77, 40)),
]
BENCHMARK_ITEMS.append(
    (5, f"{generate_text(78, 9)} {generate_text(79, 20)} {generate_text(78, 9)}")
)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def matches(spark) -> dict:
    texts = {
        "verbatim": f"{generate_text(1, 5000)} {ORIGINAL_QUESTION} {generate_text(2, 30)}",
        "reformatted": ORIGINAL_QUESTION.upper().replace(" ", " \n ").replace(",", ""),
        "new values": QUESTION_TEMPLATE.format(
            "Ann Lee", "Omar", "twenty five", "1,250.5", "km", "Ann Lee", "Omar", "he"
        ),
        "inconsistent": QUESTION_TEMPLATE.format(
            "Ann", "Omar", 3, 4, "km", "Lena", "Ravi", "he"
        ),
        "merged names": QUESTION_TEMPLATE.format(
            "Ann", "Ann", 3, 4, "km", "Ann", "Ann", "she"
        ),
        "short item": "so what is the square of 99 then",
        "wrong type": "so what is the square of Paris then",
        "fragment": " ".join(generate_text(77, 40).split()[5:14]),
        "long fragment": " ".join(generate_text(77, 40).split()[5:20]),
        "clean": f"Why? {generate_text(3, 200)} {generate_text(78, 9)}",
    }
    with session_settings(spark, NO_BROADCAST):
        match_rows = find_benchmark_matches(
            make_documents_df(spark, enumerate(texts.values())),
            make_benchmark_df(spark),
        ).collect()
    assert len({row.doc_id for row in match_rows}) == len(match_rows)
    return {
        list(texts)[row.doc_id]: (row.item_id, row.coverage, row.changed_slots)
        for row in match_rows
    }


def test_matching_ignores_case_and_whitespace(matches):
    assert matches["verbatim"] == matches["reformatted"] == (1, 1.0, 0)
    assert matches["long fragment"] == (None, 15 / 40, 0)


def test_matches_questions_with_substituted_numbers_names_and_units(matches):
    assert matches["new values"] == (1, 1.0, 9)
    assert matches["short item"] == (2, 1.0, 1)


def test_ignores_inconsistent_slots_and_small_overlaps(matches):
    assert not matches.keys() & {
        "inconsistent",
        "merged names",
        "wrong type",
        "fragment",
        "clean",
    }


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (50, ORIGINAL_QUESTION),
            (50, ORIGINAL_QUESTION),
            (None, ORIGINAL_QUESTION),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(
        clean_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(make_edge_case_rows())


def test_empty_input_returns_no_matches(spark):
    assert (
        find_benchmark_matches(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            make_documents_df(spark, make_edge_case_rows()),
            make_benchmark_df(spark, []),
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, [(1, "")])
        ).collect()
        == []
    )


def test_query_matches_substring_search_on_sample_documents(spark, medium_data):
    def read_normalized_texts(table_name):
        rows = queries.read_corpus_table(spark, medium_data, table_name).collect()
        return [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower()))) for row in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents")
        for item_id, item in items
        if item in text
    ]
    assert len(expected) > 5
    assert sort_rows(
        queries.benchmark_leaks(spark, medium_data)
        .select("doc_id", "item_id")
        .collect()
    ) == sort_rows(expected)
