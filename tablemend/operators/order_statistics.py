"""Compute exact medians and ranks without collecting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from tablemend.operators.joins import lookup
from tablemend.operators.sequences import OrderedGroups, sum_before, group_sum


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the median of the non-null values per key as ``output_col``.

    For an even count, the two middle values are averaged. ``weight`` names a column of frequency
    weights. Spark's built-in exact median would hold all of a group's distinct values in one
    task's memory.
    """
    counts = _value_counts(
        df.where(col(value_col).isNotNull()), keys, value_col, weight
    )
    middle_values = counts.where(
        "2 * _below <= _total AND _total <= 2 * (_below + _count)"
    )
    lower, upper = F.min(value_col), F.max(value_col)
    median = when(lower == upper, lower).otherwise((lower + upper) / 2)
    return middle_values.groupBy(*keys).agg(median.alias(output_col))


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of rows with a greater value.

    Ties share a rank and nulls get a null rank. ``df`` is read twice, so it should be materialized.
    """
    counts = _value_counts(
        df.withColumn("_known", isnotnull(value_col)), ["_known"], value_col
    )
    ranks = counts.where("_known").select(
        value_col, expr("_total - _below - _count + 1").alias(output_col)
    )
    return lookup(df, ranks, [value_col], "left")


def _value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the row count, count of smaller values and group total for each key and value."""
    counts = df.groupBy(*keys, value_col).agg(F.sum(weight or lit(1)).alias("_count"))
    ordered_groups = OrderedGroups.of(counts, keys, [value_col])
    return ordered_groups.scan(
        _below=sum_before("_count"), _total=group_sum("_count")
    ).rows
