"""Column expressions. Each takes columns or column names, as the built-in functions do."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return F.col(value) if isinstance(value, str) else value
