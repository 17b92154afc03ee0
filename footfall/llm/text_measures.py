"""Text metrics used by the quality rules, defined as Spark SQL expressions over a text and its words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.expressions import bind

_WORD = r"[^\x20\x09-\x0D]+"
_REPEAT_WIDTH = 3


def split_words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return bind(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Trigram hashes are packed with their positions and sorted, so only a few candidates need a string comparison.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_REPEAT_WIDTH)]

    def pack_key(_: Column, position: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(position)).cast("bigint"), 32) + position

    def key_to_ngram(key: Column) -> Column:
        position = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("text"),
            position.alias("place"),
        )

    keys = F.transform(
        F.array_repeat(F.lit(0), F.size(words) - (_REPEAT_WIDTH - 1)), pack_key
    )
    candidates = _filter_duplicates(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_duplicates(
        F.transform(candidates, key_to_ngram), lambda ngram: ngram["text"]
    )
    covered = F.transform(
        duplicates["place"],
        lambda start: F.sequence(start, start + (_REPEAT_WIDTH - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. The key must be a prefix of their sort order."""

    def keep_adjacent_duplicates(arr: Column) -> Column:
        return F.filter(
            arr,
            lambda value, i: key(value).isin(
                *(key(F.get(arr, i + offset)) for offset in (-1, 1))
            ),
        )

    return bind(F.sort_array(values), keep_adjacent_duplicates)


def _regex_count_measure(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: F.regexp_count(text, F.lit(pattern))


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": _regex_count_measure("[#*$%&|<>]"),
    "n_lines": _regex_count_measure(_WORD + r"[^\n]*"),
    "n_dup_lines": lambda text, words: duplicate_lines(text),
    "n_repeat_words": lambda text, words: count_repeated_words(words),
    "n_lettered_words": _regex_count_measure(r"\p{L}[^\x20\x09-\x0D]*"),
    "n_capitals": _regex_count_measure(r"\p{Lu}"),
    "n_digits": _regex_count_measure(r"\d"),
    "n_sentence_marks": _regex_count_measure("[.!?]"),
}
