"""Quality filtering with a cascade of rules, ordered by rejection rate per unit cost. Runs entirely in the JVM."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.cascade import (
    CascadeStep,
    order_by_rejection_per_cost,
    first_failure,
    collect_outcomes,
    with_timing,
)
from footfall.llm.documents import text_or_empty
from footfall.llm.expressions import bind
from footfall.llm.text_measures import MEASURES, split_words

Measure = Callable[[str], Column]
# A rule looks up ``MEASURES`` by name and returns a boolean column that is true for rows to reject.
Rule = Callable[[Measure], Column]

# Baseline length and repetition checks, recommended for every corpus.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda measure: measure("n_words") < 50,
    "repetitive": lambda measure: 100 * measure("n_repeat_words")
    > 50 * measure("n_words"),
}

# Heuristics in the style of Rae et al. (2021) that apply to any language with space-delimited words.
RULES: dict[str, Rule] = {
    **BASE_RULES,
    "short_words": lambda measure: measure("word_chars") < 3 * measure("n_words"),
    "long_words": lambda measure: measure("word_chars") > 10 * measure("n_words"),
    "symbols": lambda measure: 100 * measure("n_symbols") > 10 * measure("n_words"),
    "duplicate_lines": lambda measure: 100 * measure("n_dup_lines")
    > 35 * measure("n_lines"),
    "few_letters": lambda measure: 100 * measure("n_lettered_words")
    < 80 * measure("n_words"),
    "capitals": lambda measure: 100 * measure("n_capitals")
    > 40 * measure("word_chars"),
    "digits": lambda measure: 100 * measure("n_digits") > 30 * measure("word_chars"),
    "punctuation": lambda measure: measure("n_sentence_marks") > measure("n_words"),
}


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Choose the rule evaluation order by profiling each rule on a random sample of about ``sample_rows`` texts."""
    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    timed_rules = _bind_measures(
        report, lambda measure: with_timing([rule(measure) for rule in rules.values()])
    )
    return order_by_rejection_per_cost(
        list(rules), collect_outcomes(sample_df, timed_rules, len(rules))
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept`` (true if the row passes every rule) and ``rejected_by`` (the first failed rule, or null).

    Evaluation short-circuits at the first failed rule. The sample determines the rule order, so it can affect
    ``rejected_by`` but never ``kept``. Measures in ``report`` are computed for all rows, added as columns and
    reused by the rules. For null or empty text every measure is 0, so the row is rejected as too short.
    """
    rule_order = [step.name for step in plan_cascade(docs, rules, report, sample_rows)]

    def evaluate_rules(measure: Measure) -> Column:
        rejected_by = first_failure({name: rules[name](measure) for name in rule_order})
        return F.struct(
            *(measure(name).alias(name) for name in report),
            rejected_by.alias("rejected_by")
        )

    # Use a generator so Spark does not duplicate the cascade expression in every downstream filter and field access.
    evaluated_df = docs.drop(*report, "rejected_by").select(
        "*", F.inline(F.array(_bind_measures(report, evaluate_rules)))
    )
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns."""
    return (
        apply_quality_rules(docs.select("text", F.struct("*").alias("row")), **options)
        .filter("kept")
        .select("row.*")
    )


def _bind_measures(
    precomputed: Sequence[str], body: Callable[[Measure], Column]
) -> Column:
    """Evaluate ``body``, splitting the text once, computing ``precomputed`` measures once and the rest lazily."""

    def with_words(words: Column) -> Column:
        def compute_measure(name: str) -> Column:
            return MEASURES[name](text_or_empty(), words).cast("bigint")

        cached = F.struct(*(compute_measure(name).alias(name) for name in precomputed))
        return bind(
            cached,
            lambda values: body(
                lambda name: (
                    values[name] if name in precomputed else compute_measure(name)
                )
            ),
        )

    return bind(split_words(text_or_empty()), with_words)
