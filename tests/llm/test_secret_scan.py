"""All credentials in this file are fake test data."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.guess_cost import (
    RankedDictionary,
    brute_force_bits,
    find_min_cost_segmentation,
    find_pattern_matches,
)
from footfall.llm.secret_scan import find_secrets, get_frequent_words, redact_secrets
from tests.llm.corpus import sort_rows, make_documents_df, make_edge_case_rows

WORD_DICTIONARY = RankedDictionary(["summer", "horse"])
HEX = "0123456789abcdef" * 2

CONTEXTUAL_SECRET_CASES = {
    "db_pwd = 'x7#Kq!v92$Lm'": [("password", "x7#Kq!v92$Lm")],
    "🙂 postgres://me:Summer2019!@host/db": [("weak_password", "Summer2019!")],
    "run --password qwerty now": [("weak_password", "qwerty")],
    "My password is hunter2.": [("weak_password", "hunter2")],
    "PIN: 4821": [("weak_password", "4821")],
    "Authorization: Bearer q8Zr0vN3kTw5Yb7Lx2": [("password", "q8Zr0vN3kTw5Yb7Lx2")],
    "password=changeme": [("assign", "changeme")],
    "pwd: your_password_here, pass=********, pwd=${DB_PWD}, pwd = getpass()": [],
    "The password is required. A compass: 12345": [],
    "passphrase: forgotten, as all that is forgotten in summer": [],
}
SECRET_PATTERN_TEXTS = [
    f'🙂é TOKEN" = "{HEX}" and AKIA{"A1" * 6}, AKIA{"B" * 11}, {HEX[1:]}, x{HEX}0G',
    "secret=token=abc password:short apikey  :  'a.b-c_d/e+f=' token=secret: 12345678 toKen=abcdefgh",
    f"Api_Key=AKIA{'0' * 40} \u017fecret=abcdefghij to\u212aen=abcdefghij",
    "password=" + "ab1" * 20_000,
]


def summarize_secret_matches(doc_id, text) -> tuple:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Summer1987-05-23", ["word", "date"]),
        ("h0r$e_zxcvfr", ["disguised", "separator", "keyboard"]),
        ("k9Qk9Qk9Qlmnopq", ["repeat", "sequence"]),
        ("dragonJ7x", ["common", "brute_force"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    assert [
        segment.pattern
        for segment in find_min_cost_segmentation(value, WORD_DICTIONARY)[1]
    ] == patterns


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["summer", "Horse", "1999", "12", "asd", "aa", "_", "Z", "é", "İ", "me"]
        ),
        max_size=6,
    )
)
def test_segmentation_has_minimum_cost(fragments):
    value = "".join(fragments)
    matches = list(find_pattern_matches(value, WORD_DICTIONARY))

    @cache
    def min_cost_from(start: int) -> float:
        spans = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates = spans + [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        return min(
            (2 + bits + min_cost_from(end) for end, bits in candidates), default=0
        )

    bits, segments = find_min_cost_segmentation(value, WORD_DICTIONARY)
    assert bits == pytest.approx(min_cost_from(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_frequent_words_are_ranked_by_count_and_respect_limit(spark):
    docs = make_documents_df(
        spark,
        [(1, "Tide tide TIDE sand sand"), (2, "rock rock once, of of of"), (3, None)],
    )
    assert [get_frequent_words(docs, limit) for limit in (0, 2, 9)] == [
        [],
        ["tide"],
        ["tide", "rock", "sand"],
    ]


def test_detects_contextual_passwords_and_ignores_placeholders_and_prose(spark):
    results = find_secrets(
        make_documents_df(spark, enumerate(CONTEXTUAL_SECRET_CASES))
    ).collect()
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in results
    } == CONTEXTUAL_SECRET_CASES


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    redacted_df = redact_secrets(
        make_documents_df(
            spark,
            [*make_edge_case_rows(), (1, f"{HEX} 🙂 token={HEX}X and pwd=qwerty.")],
        )
    )
    expected_df = make_documents_df(
        spark,
        [*make_edge_case_rows(), (1, "[SECRET] 🙂 token=[SECRET] and pwd=[SECRET].")],
    )
    assert sort_rows(redacted_df.collect()) == sort_rows(expected_df.collect())
    assert find_secrets(expected_df).filter("size(secrets) > 0").isEmpty()
    assert redact_secrets(make_documents_df(spark, [])).collect() == []


def test_secret_scan_query_matches_reference_on_edge_cases_and_sample_documents(
    spark, small_data, tmp_path
):
    sample = (
        queries.read_corpus_table(spark, small_data).select("doc_id", "text").collect()
    )
    rows = [
        *make_edge_case_rows(),
        *enumerate([*SECRET_PATTERN_TEXTS, *CONTEXTUAL_SECRET_CASES]),
        *sample,
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.secret_scan(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in results) == sort_rows(
        summarize_secret_matches(*row[:2]) for row in rows
    )
    assert "password:10:22" in {row.spans for row in results}


def test_assignment_spans_start_at_key_name_and_are_sorted_by_offset(spark, tmp_path):
    rows = [(1, "🙂 token = 'abcdefgh'"), (2, f"{HEX}api_key={HEX}")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:19", "hex:0:33,assign:32:72,hex:40:72"]
    assert [row.spans for row in results] == expected
    assert [row.base_sha256 for row in results] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
