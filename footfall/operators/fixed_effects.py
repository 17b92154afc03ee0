"""Two-way (unit and day) fixed effects regression, solved exactly in one pass.

There are many units but a bounded number of days. Demeaning each unit's series removes the unit effects
(Frisch-Waugh-Lovell) and leaves normal equations with one unknown per day plus the slope. Each task computes
partial sums of these equations for its units, and Spark aggregates them into a small linear system.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.statistics import VARIANCE_TOLERANCE

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def two_way_slope(
    df: DataFrame, group: str, unit: str, day: str, x: str, y: str
) -> DataFrame:
    """Estimate the ``slope`` of ``y`` on ``x`` per ``group`` (a string column), with unit and day fixed effects.

    Also returns ``row_count``, ``unit_count`` and ``day_count``. The slope is null if the fixed effects fully explain
    ``x``. The panel may be unbalanced, but must have at most one row per unit and day, and no nulls.
    """
    observation = F.struct(
        F.unix_date(day).alias("day"), F.col(x).alias("x"), F.col(y).alias("y")
    )
    series = df.groupBy(F.col(group).alias("label"), unit).agg(
        F.collect_list(observation).alias("points")
    )
    partial_sums = series.select(
        "label", "points.day", "points.x", "points.y"
    ).mapInPandas(
        _partial_normal_equations,
        "label string, term string, day int, other_day int, amount double",
    )
    equations = partial_sums.groupBy("label", "term", "day", "other_day").agg(
        F.sum("amount").alias("amount")
    )
    fits = equations.groupBy("label").applyInPandas(
        _solve_normal_equations,
        "label string, row_count long, unit_count long, day_count long, slope double",
    )
    return fits.withColumnRenamed("label", group)


def _partial_normal_equations(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, units in batch.groupby("label", dropna=False):
            yield pd.concat(_equation_terms(units)).assign(label=label)


def _equation_terms(units: pd.DataFrame) -> Iterator[pd.DataFrame]:
    def make_term(name: str, amount, day=0, other_day=0) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "term": name,
                "day": day,
                "other_day": other_day,
                "amount": np.atleast_1d(amount),
            }
        )

    lengths = units["day"].map(len).to_numpy()
    unit_idx = np.repeat(np.arange(len(units)), lengths)
    days, day_idx = np.unique(
        np.concatenate(units["day"].tolist()), return_inverse=True
    )
    raw_x, raw_y = (np.concatenate(units[name].tolist()) for name in ("x", "y"))
    x, y = (
        values - (np.bincount(unit_idx, values) / lengths)[unit_idx]
        for values in (raw_x, raw_y)
    )

    incidence = np.zeros((len(units), len(days)))
    incidence[unit_idx, day_idx] = 1
    day_gram = np.diag(incidence.sum(axis=0)) - incidence.T @ (
        incidence / lengths[:, None]
    )
    row_idx, col_idx = np.nonzero(np.triu(day_gram))

    yield make_term("day_day", day_gram[row_idx, col_idx], days[row_idx], days[col_idx])
    yield make_term("day_x", np.bincount(day_idx, x), days)
    yield make_term("day_y", np.bincount(day_idx, y), days)
    totals = {
        "x_x": x @ x,
        "x_y": x @ y,
        "scale": raw_x @ raw_x,
        "rows": len(x),
        "units": len(units),
    }
    for name, amount in totals.items():
        yield make_term(name, float(amount))


def _solve_normal_equations(equations: pd.DataFrame) -> pd.DataFrame:
    terms = {
        name: term_df.sort_values("day") for name, term_df in equations.groupby("term")
    }
    totals = {name: term_df["amount"].sum() for name, term_df in terms.items()}
    days = terms["day_x"]["day"].to_numpy()
    day_x = terms["day_x"]["amount"].to_numpy()
    day_y = terms["day_y"]["amount"].to_numpy()

    day_gram = np.zeros((len(days), len(days)))
    if "day_day" in terms:
        row_idx, col_idx = (
            np.searchsorted(days, terms["day_day"][column])
            for column in ("day", "other_day")
        )
        day_gram[row_idx, col_idx] = day_gram[col_idx, row_idx] = terms["day_day"][
            "amount"
        ]
    # Day effects are identified only up to a constant per connected set of days, so use the pseudo-inverse.
    day_effects_on_x = (
        np.linalg.pinv(day_gram, rcond=VARIANCE_TOLERANCE, hermitian=True) @ day_x
    )

    x_residual_ss = totals["x_x"] - day_effects_on_x @ day_x
    slope = (
        (totals["x_y"] - day_effects_on_x @ day_y) / x_residual_ss
        if x_residual_ss > VARIANCE_TOLERANCE * totals["scale"]
        else None
    )
    counts = {
        "row_count": int(totals["rows"]),
        "unit_count": int(totals["units"]),
        "day_count": len(days),
    }
    return pd.DataFrame(
        [{"label": equations["label"].iloc[0], **counts, "slope": slope}]
    )
