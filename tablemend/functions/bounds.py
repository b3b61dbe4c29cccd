"""Range checks and imputation. Values and bounds may be null, and bounds may be inverted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, when

from tablemend.functions.missing import nan_to_null
from tablemend.functions.names import ColumnLike, column


def fill_missing_bounds(
    value: ColumnLike, low: ColumnLike, high: ColumnLike
) -> tuple[Column, Column]:
    """Return both bounds, filling a null one with the min/max of the value and the other bound."""
    value = column(value)
    low = column(low)
    high = column(high)
    return coalesce(low, least(value, high)), coalesce(high, greatest(value, low))


def imputed(value: ColumnLike, low: ColumnLike, high: ColumnLike) -> Column:
    """Impute a null value with the midpoint of the bounds, or with the only non-null bound."""
    low, high = column(low), column(high)
    return coalesce(column(value), nan_to_null((low + high) / 2), low, high)


def get_violated_bound(value: ColumnLike, low: ColumnLike, high: ColumnLike) -> Column:
    """Return ``highest`` if above ``high``, else ``lowest`` if below ``low``, else null."""
    value = column(value)
    return when(value > column(high), "highest").when(value < column(low), "lowest")


def clamp(value: ColumnLike, low: ColumnLike, high: ColumnLike) -> Column:
    """Clamp a value to the bound it violates. Null bounds are ignored.

    At most one bound is applied, so with inverted bounds ``low=5, high=3`` the values 2, 4 and 6
    become 5, 3 and 3, whereas nesting ``least`` and ``greatest`` would always return 3.
    """
    value = column(value)
    low = column(low)
    high = column(high)
    return when(value > high, high).when(value < low, low).otherwise(value)
