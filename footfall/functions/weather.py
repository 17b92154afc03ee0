"""Expressions for classifying and validating weather measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, column
from footfall.functions.numbers import round_half_up

# Minimum precipitation probability, in percent, for a forecast to count as wet.
WET_PRECIP_THRESHOLD = 60

# Values outside these ranges are the feed's sentinel values for "not measured", such as -99 or 255.
PLAUSIBLE_RANGES = {
    "temperature": (-50, 50),
    "wind_speed": (0, float("inf")),
    "sky_code": (1, 4),
    "humidity": (0, 100),
    "precip_prob": (0, 100),
}


def is_wet(precip_prob: ColumnOrName = "precip_prob") -> Column:
    """Check whether the precipitation probability is at least ``WET_PRECIP_THRESHOLD``."""
    return column(precip_prob) >= WET_PRECIP_THRESHOLD


def is_plausible(measure: str) -> Column:
    """Check whether the measure is a valid reading rather than a sentinel value. Returns null for null input."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Replace sentinel values in the measure with null."""
    return F.when(is_plausible(measure), F.col(measure))


def sky_class() -> Column:
    """Round a mean sky code to the nearest class, from 1 (clear) to 4 (overcast)."""
    return round_half_up("sky_code").cast("bigint")
