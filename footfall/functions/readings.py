"""Bit-packing of the forecast hour and readings into a single bigint to reduce shuffle size.

Each column takes eight bytes in a shuffled row, however small its value. Packing is lossless: if a value
can't be encoded exactly, such as a sentinel value, the row keeps its original columns in a fallback struct.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

PACKED = "packed_readings"
UNUSUAL = "unusual_readings"


class _BitField(NamedTuple):
    """A column encoded as ``value * steps - origin`` in ``bits`` bits at offset ``start``. Zero encodes null."""

    name: str
    steps: int
    origin: int
    start: int
    bits: int

    def packed(self, dtype: str) -> str:
        """Return SQL that encodes the value at its bit offset, or null if it doesn't fit. ``pow`` detects -0.0."""
        name, steps, origin, start, bits = self
        scaled = f"{name} * {steps}"
        is_encodable = (
            f"{name} > {origin / steps}D AND {name} < {(origin + 2**bits) / steps}D"
        )
        if dtype != "int":
            scaled = f"rint({scaled})"
            is_encodable += (
                f" AND IF({name} = 0, pow({name}, -1) > 0, {scaled} / {steps} = {name})"
            )
        return f"shiftleft(CASE WHEN {name} IS NULL THEN 0 WHEN {is_encodable} THEN bigint({scaled}) - ({origin}) END, {start})"

    def unpacked(self, dtype: str) -> str:
        name, steps, origin, start, bits = self
        encoded = f"(shiftright({PACKED}, {start}) & {2**bits - 1})"
        decoded = f"CAST(({encoded} + ({origin})) / {steps}D AS {dtype})"
        return f"CASE WHEN {PACKED} IS NULL THEN {UNUSUAL}.{name} WHEN {encoded} > 0 THEN {decoded} END AS {name}"


_BIT_FIELDS = (
    _BitField("humidity", 1, -1, 0, 7),
    _BitField("temperature", 10, -1024, 7, 11),
    _BitField("wind_speed", 10, -1, 18, 9),
    _BitField("precip_prob", 1, -1, 27, 7),
    _BitField("sky_code", 1, -1, 34, 4),
    _BitField("forecast_hour", 1, -1, 38, 5),
)
_FIELD_NAMES = [field.name for field in _BIT_FIELDS]


def pack_readings(df: DataFrame) -> DataFrame:
    """Replace the forecast hour and the five measures with the ``PACKED`` and ``UNUSUAL`` columns."""
    dtypes = dict(df.dtypes)
    packed_df = df.selectExpr(
        "*",
        f"{' | '.join(field.packed(dtypes[field.name]) for field in _BIT_FIELDS)} AS {PACKED}",
    )
    fallback_expr = (
        f"IF({PACKED} IS NULL, struct({', '.join(_FIELD_NAMES)}), NULL) AS {UNUSUAL}"
    )
    return move_packed_columns_last(
        packed_df.selectExpr(fallback_expr, "*").drop(*_FIELD_NAMES), "spot_name"
    )


def move_packed_columns_last(df: DataFrame, *keys: str) -> DataFrame:
    """Move ``keys`` and ``PACKED`` to the end. Rows compress better when the columns that vary are adjacent."""
    trailing_columns = [*keys, PACKED]
    return df.select(
        *(name for name in df.columns if name not in trailing_columns),
        *trailing_columns,
    )


def unpack_readings(df: DataFrame) -> DataFrame:
    """Restore the columns packed by ``pack_readings``. The original column order is not preserved."""
    dtypes = dict(df.select(f"{UNUSUAL}.*").dtypes)
    return df.selectExpr(
        "*", *(field.unpacked(dtypes[field.name]) for field in _BIT_FIELDS)
    ).drop(PACKED, UNUSUAL)
