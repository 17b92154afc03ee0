"""Detect license notices by set containment, tolerating line wrapping and rewording. Runs entirely in the JVM."""

import re
import string
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.containment import containment_join, required_overlap
from footfall.llm.documents import doc_id, text_or_empty
from footfall.llm.expressions import bind
from footfall.llm.license_notices import PHRASES, DISTINGUISHING_WORDS, TEMPLATES
from footfall.storage.scratch import materialize

# A run of digits, lowercase ASCII letters and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A line break after the end of a sentence, or before a line containing only whitespace and comment markers.
_BLOCK_END = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r#*/]*+\n))"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Detect the licenses in each row's text by matching ``phrases`` and ``(label, text)`` templates.

    A block is a line plus any following lines that continue its last sentence. It matches a template if it
    contains at least a ``threshold`` fraction of the template's distinct words. ``matches`` lists every match with
    its zero-based ``block`` index, ``label`` and ``containment``; ``score`` is the highest containment, or 0. A
    match is added to ``labels`` only if the block contains all of the template's distinguishing words.

    ``n_base`` counts exact phrase matches. ``first_word`` and ``last_word`` are the word offsets of the first and
    last one among the text's ``n_words``, and ``base_labels`` holds their labels, which are also included in
    ``labels``. Null or empty text has no words, matches or labels. ``doc_id`` is the only input column retained.
    """
    template_sets = [frozenset(_words(text)) for _, text in templates]
    # Scan the texts once. The result is small because words outside the templates cannot add to any overlap.
    scan_result = bind(
        _tokenize_blocks(),
        lambda blocks: _match_licenses(blocks, template_sets, threshold, phrases),
    )
    scanned_df = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            doc_id(),
            F.inline(F.array(scan_result)),
        )
    )
    matches_df = containment_join(
        scanned_df.select("row", F.inline("blocks")), template_sets, threshold
    )

    label = F.lit([label for label, _ in templates])[F.col("template")].alias("label")
    required_count = F.lit(
        [len(tokens.intersection(DISTINGUISHING_WORDS)) for tokens in template_sets]
    )[F.col("template")]
    has_distinguishing_words = (
        F.size(F.array_intersect("shared", F.lit(DISTINGUISHING_WORDS)))
        == required_count
    )
    match_summary_df = matches_df.groupBy("row").agg(
        F.collect_set(F.when(has_distinguishing_words, label)).alias("labels"),
        F.max("containment").alias("score"),
        F.sort_array(F.collect_list(F.struct("block", label, "containment"))).alias(
            "matches"
        ),
    )
    base_labels = F.array_sort(F.array_distinct("places.label"))
    return scanned_df.join(match_summary_df, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        base_labels.alias("base_labels"),
        F.array_sort(F.array_union(base_labels, F.coalesce("labels", F.array()))).alias(
            "labels"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _words(text: str) -> list[str]:
    return re.findall(
        _WORD,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _tokenize_blocks() -> Column:
    blocks = F.split(
        F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
        _BLOCK_END,
    )
    return F.transform(
        blocks, lambda block: F.regexp_extract_all(block, F.lit(_WORD), 0)
    )


def _match_licenses(
    blocks: Column,
    template_sets: list[frozenset[str]],
    threshold: float,
    phrases: Mapping[str, str],
) -> Column:
    vocabulary = sorted(frozenset().union(*template_sets))
    min_overlap = min(required_overlap(tokens, threshold) for tokens in template_sets)

    def to_token_set(words: Column, block_index: Column) -> Column:
        tokens = F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))
        return F.struct(block_index.alias("block"), tokens.alias("tokens"))

    def build_scan_result(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.concat(
                *(
                    _find_phrase_matches(words, _words(phrase), label)
                    for phrase, label in phrases.items()
                )
            ).alias("places"),
            F.filter(
                F.transform(blocks, to_token_set),
                lambda block: F.size(block["tokens"]) >= min_overlap,
            ).alias("blocks"),
        )

    return bind(F.flatten(blocks), build_scan_result)


def _find_phrase_matches(words: Column, phrase: list[str], label: str) -> Column:
    def match_at(word: Column, index: Column) -> Column:
        next_word_matches = (
            F.get(words, index + offset) == phrase[offset]
            for offset in range(1, len(phrase))
        )
        is_match = reduce(and_, next_word_matches, word == phrase[0])
        return F.when(
            is_match,
            F.struct(index.cast("bigint").alias("word"), F.lit(label).alias("label")),
        )

    return F.when(
        F.array_contains(words, phrase[0]),
        F.array_compact(F.transform(words, match_at)),
    ).otherwise(F.array())
