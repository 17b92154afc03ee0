import random
import re

import pytest

from footfall.llm import queries
from footfall.llm.containment import containment_join
from footfall.llm.license_notices import PHRASES
from footfall.llm.licenses import scan_licenses
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

LICENSE_NOTICE_CASES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl",
        "gpl-3.0",
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    "# Permission is hereby granted, free of charge, to anyone\n# obtaining a copy of this software and\n"
    "# associated documentation files.": ["mit"],
    "Available under the MIT license or the Apache License, Version 2.0.": [
        "apache-2.0",
        "mit",
    ],
    "Released under the Quux License.": [],
    "Released under.\nthe MIT.\nLicense.": [],
    "ALL\nrights.\nReserved: cc_by CC-BY cc cc by": ["cc-by", "reserved"],
    "all rİghts reserved, écc by, general public licenses": [],
}


def summarize_phrase_matches(doc_id, text) -> tuple:
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{index}" for index in range(30)]

    def sample_tokens(size_limit):
        return frozenset(
            rng.choices(vocabulary, range(30, 0, -1), k=rng.randrange(size_limit))
        )

    token_sets = [sample_tokens(40) for _ in range(300)]
    templates = [sample_tokens(12) for _ in range(20)]
    tokens_df = spark.createDataFrame(
        list(enumerate(map(list, token_sets))), "id int, tokens array<string>"
    )
    expected = [
        (row_id, template_id, len(tokens & template) / len(template))
        for row_id, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if template and 100 * len(tokens & template) >= percent * len(template)
    ]
    assert sort_rows(
        containment_join(tokens_df, templates, percent / 100).drop("shared").collect()
    ) == sort_rows(expected)


def test_labels_line_wrapped_and_reworded_notices(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 24)}\n{notice}\n{generate_text(9, 30)}")
        for doc_id, notice in enumerate(LICENSE_NOTICE_CASES)
    ]
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    actual = sorted(scanned_df.collect())
    assert [row.labels for row in actual] == list(LICENSE_NOTICE_CASES.values())
    assert (actual[0].score, actual[5].score) == (1, 0) and (
        1,
        "gpl-3.0",
        1.0,
    ) in actual[0].matches
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_query_finds_all_phrases_in_edge_case_rows_and_sample_documents(
    spark, small_data, tmp_path
):
    sample_rows = (
        queries.read_corpus_table(spark, small_data).select("doc_id", "text").collect()
    )
    rows = [*make_edge_case_rows(), *enumerate(LICENSE_NOTICE_CASES), *sample_rows]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.license_scan(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        summarize_phrase_matches(*row[:2]) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in actual
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
