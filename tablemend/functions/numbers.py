"""Parsing of numeric strings. Values that are invalid for the target type become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from tablemend.functions.names import ColumnLike, column

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")

_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?"
_PLAIN_INTEGER_PATTERN = r"^\s*+[+-]?\d++(?:\.0*+)?\s*+\z"
_DECIMAL_PATTERN = rf"^\s*+[+-]?{_DECIMAL}\s*+\z"
_FLOATING_PATTERN = rf"^\s*+[+-]?(?:{_DECIMAL}|(?i:inf|infinity))\s*+\z"


def is_numeric_type(dtype: str) -> bool:
    """Return whether ``dtype`` is the name of a numeric Spark type."""
    return dtype in INTEGER_TYPES + FLOATING_TYPES or dtype.startswith("decimal")


def parse_integer(text: ColumnLike, dtype: str = "bigint") -> Column:
    """Parse an integer with full 64-bit precision, accepting forms like ``12.0`` and ``1.2e1``."""
    text = column(text)
    as_decimal = text.try_cast("decimal(38,18)")
    return when(
        text.rlike(_PLAIN_INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast(dtype),
    ).when(
        text.rlike(_DECIMAL_PATTERN) & (as_decimal % 1 == 0), as_decimal.try_cast(dtype)
    )


def parse_float(text: ColumnLike, dtype: str = "double") -> Column:
    """Parse a decimal number or infinity. Unlike Spark's cast, this rejects ``2f`` and ``NaN``."""
    text = column(text)
    return when(text.rlike(_FLOATING_PATTERN), text.try_cast(dtype))


def parse_as_type(text: ColumnLike, dtype: str) -> Column:
    """Parse ``text`` as the Spark type ``dtype``."""
    if dtype in INTEGER_TYPES:
        return parse_integer(text, dtype)
    if dtype in FLOATING_TYPES:
        return parse_float(text, dtype)
    return column(text).try_cast(dtype)
