"""Null-handling helpers. NaN is treated as null, and a null condition is treated as false."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, nanvl

from tablemend.functions.names import ColumnLike, column, quoted


def holds(condition: Column) -> Column:
    """Return true where ``condition`` is true, and false where it is false or null."""
    return condition.eqNullSafe(True)


def is_not_true(condition: Column) -> Column:
    """Return true where ``condition`` is false or null. Plain negation would propagate nulls."""
    return ~holds(condition)


def is_distinct_from(left: ColumnLike, right: ColumnLike) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~column(left).eqNullSafe(column(right))


def any_of(conditions: Iterable[ColumnLike]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, map(column, conditions), lit(False))


def null_to_zero(value: ColumnLike) -> Column:
    """Replace null with 0, such as a count left unmatched by an outer join."""
    return coalesce(column(value), lit(0))


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(column(value), lit(None))


def replace_nan_with_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN with null in ``columns``, or in all floating-point columns by default."""
    replacements = {
        name: expr(f"nanvl({quoted(name)}, CAST(NULL AS {dtype}))")
        for name, dtype in df.dtypes
        if dtype in ("double", "float") and (not columns or name in columns)
    }
    return df.withColumns(replacements) if replacements else df
