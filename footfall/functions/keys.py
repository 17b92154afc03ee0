"""Join key and merge key expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, column

# The raw visitor table stores the five-character district code right-padded with five zeros.
CODE_LENGTH = 5
CODE_SUFFIX = "00000"


def pad_district_code(code: ColumnOrName) -> Column:
    """Convert a feed district code to the raw table format by appending five zeros, regardless of its length."""
    return F.concat(column(code), F.lit(CODE_SUFFIX))


def extract_district_code(wide_code: ColumnOrName) -> Column:
    """Extract the five-character district code from a padded code."""
    return F.substring(wide_code, 1, CODE_LENGTH)


def is_padded_code(wide_code: ColumnOrName) -> Column:
    """Check whether a raw table code consists of five characters followed by five zeros."""
    return F.substr(wide_code, F.lit(CODE_LENGTH + 1)) == CODE_SUFFIX


def place_key() -> Column:
    """Build a join key by concatenating the province and district names.

    Forecasts and visitor counts are joined on this key instead of the district code, so that a district
    still matches its spots after its code changes.
    """
    return F.concat("province_name", "district_name")


def row_key() -> Column:
    """Build the merge key that a batch uses to replace fact rows by concatenating date, hour and spot name.

    The key is not unique: it is shared across visitor types, and hour 1 at '2X' collides with hour 12 at 'X'.
    """
    return F.concat(
        F.col("visit_date").cast("string"),
        F.col("forecast_hour").cast("string"),
        "spot_name",
    )
