"""Credential detection and redaction, using the corpus vocabulary as the dictionary for estimating password strength."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.llm.batches import make_arrow_udf
from footfall.llm.credentials import PREFILTER_PATTERN, Secret, secrets_in
from footfall.llm.documents import text_or_empty
from footfall.llm.guess_cost import RankedDictionary
from footfall.storage.scratch import scratch_tables

DICTIONARY_WORDS = 30_000

_SECRETS_TYPE = "array<struct<kind string, start bigint, end bigint, guess_bits double, match_start bigint>>"


def get_frequent_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """Return up to ``count`` of the most frequent words of 3 to 20 letters, lowercased, by descending frequency.

    Words tied on frequency are included or excluded together. Words that occur only once are excluded; otherwise
    every password in a small corpus would count as a dictionary word.
    """
    words = F.explode(
        F.regexp_extract_all(text_or_empty(), F.lit(r"\p{L}{3,}+"), 0)
    ).alias("word")
    word_counts = (
        docs.select(words)
        .where(F.length("word") <= 20)
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    with scratch_tables(docs.sparkSession, "words") as materializer:
        word_counts = materializer(word_counts.where("count > 1"))
        # Get the frequency cutoff from a histogram, since a top-k sort would fetch k words from every partition.
        histogram = word_counts.groupBy("count").agg(F.count("*").alias("words"))
        cumulative = histogram.withColumn(
            "words", F.sum("words").over(Window.orderBy(F.desc("count")))
        )
        (min_frequency,) = (
            cumulative.where(F.col("words") <= count).agg(F.min("count")).first()
        )
        top_words = word_counts.where(F.col("count") >= F.lit(min_frequency)).collect()
    return [
        word for word, _ in sorted(top_words, key=lambda row: (-row["count"], row.word))
    ]


def find_secrets(
    docs: DataFrame, dictionary_words: int = DICTIONARY_WORDS
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start`` and ``end`` in code points, and ``guess_bits``.

    Assignments to a password, token or key (``assign``), access key ids (``access``) and long hex strings (``hex``)
    are always reported. Any other value in a credential context, such as a setting, a command line or a URL, is
    segmented into the patterns with the lowest guess cost. It is a ``password`` if it is hard to guess, ignored if
    it is only words or a mask, and otherwise a ``weak_password``. Null or empty text has no secrets.

    ``start`` is the offset of the value itself. For an ``assign``, ``match_start`` also includes the variable name.
    """
    return docs.withColumn(
        "secrets",
        _build_scan_column(
            docs, dictionary_words, lambda _, secrets: secrets, [], _SECRETS_TYPE
        ),
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", dictionary_words: int = DICTIONARY_WORDS
) -> DataFrame:
    """Replace the secrets detected by ``find_secrets`` with ``marker``. Other texts and nulls are unchanged."""

    def redact(text: str, secrets: list[Secret]) -> str:
        parts, cursor = [], 0
        for secret in secrets:
            if secret.start >= cursor:
                parts += [text[cursor : secret.start], marker]
            cursor = max(cursor, secret.end)
        return "".join(parts) + text[cursor:]

    return docs.withColumn(
        "text",
        F.coalesce(
            _build_scan_column(docs, dictionary_words, redact, None, "string"), "text"
        ),
    )


def _build_scan_column(
    docs: DataFrame,
    dictionary_words: int,
    on_match: Callable[[str, list[Secret]], object],
    default: object,
    return_type: str,
) -> Column:
    """Build a column that is ``on_match(text, secrets)`` for texts with secrets and ``default`` otherwise."""
    broadcast_words = docs.sparkSession.sparkContext.broadcast(
        tuple(get_frequent_words(docs, dictionary_words))
    )
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def scan(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
            text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
            if secrets := secrets_in(text, _build_dictionary(broadcast_words.value)):
                results[row] = on_match(text, secrets)
        return pa.array(results, arrow_type)

    return make_arrow_udf(docs.sparkSession, scan, return_type)(text_or_empty())


@lru_cache(maxsize=1)
def _build_dictionary(words: tuple[str, ...]) -> RankedDictionary:
    return RankedDictionary(words)
