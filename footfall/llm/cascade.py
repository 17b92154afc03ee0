"""Cost-based ordering of predicates for short-circuit evaluation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SampleOutcome(NamedTuple):
    """A group of sampled rows that failed the same checks, with the total time each check took on them."""

    failed: Sequence[bool]
    rows: int
    nanoseconds: Sequence[float]


class CascadeStep(NamedTuple):
    """One check in a cascade, with its rejection rate and per-row cost over the rows that reach it."""

    name: str
    rejection: float
    nanoseconds: float


def first_failure(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null. Spark skips the later checks."""
    return F.coalesce(
        *(F.when(check, name) for name, check in checks.items()),
        F.lit(None).cast("string"),
    )


def with_timing(checks: Sequence[Column]) -> Column:
    """Return an array of each check's result, with JVM clock readings from before and after its evaluation."""

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "bigint"
        )

    return F.array(
        *(
            F.struct(
                nano_time().alias("began"),
                check.alias("failed"),
                nano_time().alias("ended"),
            )
            for check in checks
        )
    )


def collect_outcomes(
    sample_df: DataFrame, timed_checks: Column, n_checks: int
) -> list[SampleOutcome]:
    """Aggregate the output of ``with_timing`` over a sample. Collects at most one outcome per sampled row."""
    durations = (
        F.sum(F.expr(f"trials[{i}].ended - trials[{i}].began")) for i in range(n_checks)
    )
    totals_df = (
        sample_df.select(timed_checks.alias("trials"))
        .groupBy("trials.failed")
        .agg(F.count("*"), F.array(*durations))
    )
    return [SampleOutcome(*row) for row in totals_df.collect()]


def order_by_rejection_per_cost(
    names: Sequence[str], outcomes: Sequence[SampleOutcome]
) -> list[CascadeStep]:
    """Greedily order checks by rejection rate per unit cost, measured on the rows that pass all earlier checks.

    Redundant checks therefore move to the end. Checks that reject nothing are ordered by cost.
    """
    remaining, order = list(range(len(names))), []
    while remaining:
        n_rows = max(1, sum(outcome.rows for outcome in outcomes))
        steps = {
            i: CascadeStep(
                names[i],
                sum(outcome.rows for outcome in outcomes if outcome.failed[i]) / n_rows,
                max(1, sum(outcome.nanoseconds[i] for outcome in outcomes) / n_rows),
            )
            for i in remaining
        }
        scores = {
            i: (step.rejection / step.nanoseconds, -step.nanoseconds)
            for i, step in steps.items()
        }
        best = max(remaining, key=scores.get)
        order.append(steps[best])
        remaining.remove(best)
        outcomes = [outcome for outcome in outcomes if not outcome.failed[best]]
    return order
