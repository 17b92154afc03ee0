"""Rounding, binning and conditional aggregation expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, column


def round_half_up(col_name: str) -> Column:
    """Round a double column to the nearest whole number, with ties rounded away from zero.

    Equivalent to ``round(value, 0)``, but avoids converting each value to a decimal via a string. Adding zero
    normalizes -0.0 to 0.0.
    """
    return F.expr(
        f"IF(abs({col_name} - rint({col_name})) = 0.5D, {col_name} + sign({col_name}) * 0.5D, rint({col_name}) + 0D)"
    )


def floor_to_multiple(value: ColumnOrName, width: int) -> Column:
    """Round the value down to a multiple of ``width``."""
    return F.floor(column(value) / width) * width


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, column(value))), F.lit(0))
