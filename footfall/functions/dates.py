"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, column

# Months in each season. All other months and null dates default to winter.
SEASON_MONTHS = {"SPRING": (3, 4, 5), "SUMMER": (6, 7, 8), "FALL": (9, 10, 11)}
WINTER = "WINTER"

# Weekday names as they appear in the visitor feed, starting with Monday.
WEEKDAY_NAMES = ("월요일", "화요일", "수요일", "목요일", "금요일", "토요일", "일요일")


def season(day: ColumnOrName) -> Column:
    """Return the season of the date: SPRING, SUMMER, FALL or WINTER."""
    month = F.month(day)
    season_cases = [
        F.when(month.isin(*months), name) for name, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*season_cases, F.lit(WINTER))


def weekday_name(day: ColumnOrName) -> Column:
    """Return the weekday name expected in the visitor feed for the date."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def month_start(day: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Truncate the date to the Monday on or before it."""
    return F.trunc(day, "week")


def day_key(day: ColumnOrName) -> Column:
    """Format the date as yyyyMMdd, the format used by the feeds and history files."""
    return F.replace(column(day).cast("date").cast("string"), F.lit("-"))


def forecast_base(run_date: ColumnOrName) -> Column:
    """Return the forecast issue time that a run requests: noon on the previous day, as yyyyMMddHH."""
    return F.concat(day_key(F.date_sub(run_date, 1)), F.lit("12"))


def to_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a TIMESTAMP_NTZ value as UTC, since watermarks require a TIMESTAMP column."""
    since_epoch = column(timestamp_ntz) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def day_array(days: Iterable[date]) -> Column:
    """Build a sorted array literal of dates."""
    return F.expr(f"CAST(array({_date_literals(days)}) AS array<date>)")


def on_days(day: str, days: Iterable[date | None]) -> Column:
    """Check whether the SQL expression ``day`` is in ``days``, where ``None`` matches a null date.

    The result is never null, so it is safe to negate. The predicate includes min and max date bounds, which
    are pushed down to the file scan even when ``day`` is a timestamp column cast to a date.
    """
    days = set(days)
    non_null_days, predicate = days - {None}, "false"
    if non_null_days:
        min_day = min(non_null_days)
        max_day = max(non_null_days)
        predicate = f"{day} >= DATE '{min_day}' AND {day} <= DATE '{max_day}'"
        if len(non_null_days) <= (max_day - min_day).days:
            predicate += f" AND {day} IN ({_date_literals(non_null_days)})"
    return F.expr(
        f"{day} IS NULL OR {predicate}"
        if None in days
        else f"{day} IS NOT NULL AND {predicate}"
    )


def in_period(day: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Check whether the date is between ``start`` and ``end``, inclusive. ``None`` leaves that side unbounded."""
    start_condition = column(day) >= start if start else F.lit(True)
    return start_condition & (column(day) <= end) if end else start_condition


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the period ends on {end}, before it starts on {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
