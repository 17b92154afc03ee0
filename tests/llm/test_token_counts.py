import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries, tokenizer, words
from footfall.llm.token_counts import count_tokens
from footfall.llm.tokenizer import (
    SharedTokenizer,
    can_split_on_whitespace,
    get_punctuation_boundary,
    split_long_word,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    get_reference_encoder,
    make_edge_case_rows,
    generate_text,
)

JSON_TOKENIZERS = [queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "\u2009",
    "\u3000",
    "\u0085",
    "\u180e",
    "\x1f",
    "\u0301",
    "'",
    "s",
]
FRAGMENTS += ["ll", "A", "é", "à", "Σ", "7", ".", "한", "<|endoftext|>", "<|", "\x7f"]


@pytest.mark.parametrize("name", [*JSON_TOKENIZERS, "piece_bpe_32k.model"])
def test_token_counts_match_full_text_encoding(spark, name):
    reference_encode = get_reference_encoder(name)
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()),
        get_tokenizer_path(name),
        batch_bytes=500,
    )
    expected = [
        (doc_id, len(reference_encode(text or "")))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert sort_rows(counts_df.select("doc_id", "n_tokens").collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("name", JSON_TOKENIZERS)
def test_splitting_into_words_preserves_token_ids(spark, name):
    encoder = SharedTokenizer(spark, get_tokenizer_path(name)).coder()
    reference_encode = get_reference_encoder(name)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize("name", JSON_TOKENIZERS)
def test_splitting_long_words_at_punctuation_preserves_token_ids(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizer, "_STRETCH", 1)
    encoder = SharedTokenizer(spark, get_tokenizer_path(name)).coder()
    reference_encode = get_reference_encoder(name)
    fragments = st.sampled_from(
        [*FRAGMENTS, *"文かカ_\u0338\u3099\u11ab"]
    ) | st.sampled_from('a1文한!"(-=[{。，')

    @settings(max_examples=600, deadline=None, database=None)
    @given(st.lists(fragments, min_size=10, max_size=40).map("".join))
    def assert_matches_reference(text):
        assert encoder.encode(pa.array([text])).values.tolist() == reference_encode(
            text
        )

    assert_matches_reference()


@pytest.mark.parametrize(
    "text",
    ['{"id":12,"tags":["a","b"]},' * 5000, "今天下雨，明天晴。" * 20_000],
    ids=["json", "han"],
)
def test_text_without_whitespace_is_split_into_short_chunks(text):
    byte_level_config = json.loads(
        Path(get_tokenizer_path(JSON_TOKENIZERS[0])).read_bytes()
    )
    chunks = list(split_long_word(text, get_punctuation_boundary(byte_level_config)))
    assert "".join(chunks) == text and max(map(len, chunks)) < 5000
    assert (
        get_punctuation_boundary(
            {**byte_level_config, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        )
        is None
    )
    assert not get_punctuation_boundary(
        {**byte_level_config, "added_tokens": [{"content": "[SEP]", "rstrip": False}]}
    ).search("a[SEP]")


def test_whitespace_splitting_requires_compatible_tokenizer():
    byte_level_config, word_level_config = (
        json.loads(Path(get_tokenizer_path(name)).read_bytes())
        for name in JSON_TOKENIZERS
    )
    assert can_split_on_whitespace(byte_level_config) and can_split_on_whitespace(
        word_level_config
    )
    assert not can_split_on_whitespace({**byte_level_config, "pre_tokenizer": None})
    assert not can_split_on_whitespace(
        {**byte_level_config, "normalizer": {"type": "Strip"}}
    )
    assert not can_split_on_whitespace(
        {
            **byte_level_config,
            "added_tokens": [{"content": "two words", "rstrip": False}],
        }
    )


def test_long_text_is_batched_and_cache_eviction_preserves_output(monkeypatch):
    monkeypatch.setattr(words, "BATCH_BYTES", 300)
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", 500)
    batch_sizes = []

    def encode_words(batch):
        batch_sizes.append(sum(len(word.encode()) for word in batch))
        return [word.encode() for word in batch]

    texts = [generate_text(1, 2000), "", "x"]
    encoded = words.WordEncoder(encode_words, np.uint8).encode(pa.array(texts))
    assert [row.tobytes().decode() for row in encoded.rows()] == texts
    assert len(batch_sizes) > 20 and max(batch_sizes) <= 300


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path(JSON_TOKENIZERS[0])
        ).collect()
        == []
    )


def test_token_counts_query_matches_reference_on_sample_documents(spark, small_data):
    reference_encode = get_reference_encoder(queries.COUNTING_TOKENIZER)
    docs = queries.read_corpus_table(spark, small_data).collect()
    counts = [(doc, len(reference_encode(doc.text))) for doc in docs]
    expected = [
        (doc.doc_id, len(doc.text.encode()), count, count > 1024)
        for doc, count in counts
    ]
    assert sort_rows(queries.token_counts(spark, small_data).collect()) == sort_rows(
        expected
    )
