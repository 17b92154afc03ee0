"""Strict parsers for string values in the feeds and history files. Malformed input returns null.

Spark's casts are too permissive on their own: they trim whitespace and accept 'NaN', '1d' or a bare year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, column

_COUNT_PATTERN = r"\A-?\d{1,15}(?:\.\d+)?\z"
_INTEGER_PATTERN = r"\A[-+]?\d+\z"
_DECIMAL_PATTERN = r"\A[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}\z"
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(column(text), F.lit(""))


def is_count(text: ColumnOrName) -> Column:
    """Check whether the string is a plain decimal with at most 15 integer digits. Never returns null."""
    return F.coalesce(column(text).rlike(_COUNT_PATTERN), F.lit(False))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string accepted by ``is_count`` as a bigint, truncating toward zero: '99.9' becomes 99."""
    return F.when(is_count(text), F.substring_index(text, ".", 1).try_cast("bigint"))


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, rejecting strings with a fractional part."""
    text = column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double."""
    text = column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_day(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyyMMdd format."""
    text = column(text)
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def parse_minute(text: ColumnOrName) -> Column:
    """Parse a valid local timestamp in yyyy-MM-dd HH:mm format."""
    text = column(text)
    return F.when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
