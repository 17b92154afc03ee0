"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm.tokenizer import get_tokenizer_path

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc_hash",
    "DOC_ORDER",
    "start",
    "node",
    "class_id",
    "ids",
    "kept",
    "n_tokens",
    "spans",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  spaces\t\ttabs \n and\r\nline ends  ",
    "it's we'll 'quoted' 12345 3.14 !!! ?",
    "no\u00a0break \u2003 em\u3000 wide\u0085 next \x1c sep\x00 nul",
    "e\u0301 \u0301mark ΟΔΟΣ Σ İstanbul ß ﬁ",
    "한국어 문장 日本語の文 🙂🙂 👩\u200d👩\u200d👧",
    "before <|endoftext|> after<|endoftext|><|startoftext|>  <|ENDOFTEXT|>",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ra", "ti", "vo", "be", "du", "xé", "ño"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." if index % 12 == 11 else word for index, word in enumerate(words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding columns with conflicting names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table).repartition(partitions)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a long text, null and negative IDs, and duplicate IDs with the same or different text."""
    rows = [
        (doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (50, generate_text(50, 120), "s0")
    edge_id_rows = [
        (None, generate_text(1, 90), "s1"),
        (None, None, None),
        (-5, generate_text(2, 80), None),
        (4, generate_text(3, 70), "s1"),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *edge_id_rows,
        (60, generate_text(60, 30_000), "s2"),
    ]


def get_reference_encoder(name: str) -> Callable[[str], list[int]]:
    """Return a function that encodes a whole text by calling the tokenizer's library directly."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
