"""Compute extents: the minimum and maximum value across a parent's child rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablemend.functions.missing import replace_nan_with_null
from tablemend.operators import salted
from tablemend.operators.joins import JoinKeys, normalize_join_keys


class Span(NamedTuple):
    """The names of the columns that hold a range's lower and upper bounds."""

    low: str
    high: str


def as_span(df: DataFrame, value_col: str, span: Span) -> DataFrame:
    """Set both bounds of ``span`` to ``value_col``, in preparation for ``merge_spans``."""
    return replace_nan_with_null(df, value_col).withColumns(
        {c: col(value_col) for c in span}
    )


def merge_spans(df: DataFrame, keys: Sequence[str], *spans: Span) -> DataFrame:
    """Aggregate to one row per key with the overall bounds of each span, ignoring nulls.

    Merging is associative, so an extent can be propagated along a chain of foreign keys one table
    at a time, without duplicate keys causing join fan-out.
    """
    return df.groupBy(*keys).agg(*span_aggregates(*spans))


def span_aggregates(*spans: Span) -> list[Column]:
    """Return the min and max aggregates for ``spans``, aliased to their input column names."""
    return [
        agg
        for low, high in spans
        for agg in (F.min(low).alias(low), F.max(high).alias(high))
    ]


def attach_extent(
    parent_df: DataFrame, child_df: DataFrame, keys: JoinKeys, *spans: Span
) -> DataFrame:
    """Add the merged ``spans`` of each parent's child rows, or nulls if it has none.

    ``keys`` maps parent columns to child columns. Null keys never match.
    """
    child_keys = list(normalize_join_keys(keys).values())
    extents = merge_spans(child_df.dropna(subset=child_keys), child_keys, *spans)
    return salted.lookup(parent_df, extents, keys, "left")
