"""Find a column's frequent values (heavy hitters) without shuffling the full column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tablemend.operators.joins import union_all


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's values, including null, with relative frequency >= ``min_support``.

    The first scan builds a Misra-Gries summary of at most ``1 / min_support`` candidates per
    column, with no false negatives. The second counts the candidates exactly and groups all other
    values into one bucket.
    Output columns: ``column_name``, ``value``, ``value_rows`` and ``table_rows``.
    """
    candidates = df.freqItems(list(columns), support=min_support).first()
    return union_all(
        _count(
            df, col_name, [value for value in values if value is not None], min_support
        )
        for col_name, values in zip(columns, candidates)
    )


def _count(
    df: DataFrame, col_name: str, candidates: list, min_support: float
) -> DataFrame:
    value = col(col_name)
    is_candidate = value.isNull() | value.isin(candidates)
    counts = df.groupBy(
        is_candidate.alias("is_candidate"), when(is_candidate, value).alias("value")
    ).agg(count("*").alias("value_rows"))
    return (
        counts.selectExpr(
            "collect_list(struct(*)) AS counts", "sum(value_rows) AS table_rows"
        )
        .selectExpr("inline(counts)", "table_rows")
        .where(
            col("is_candidate") & (col("value_rows") >= col("table_rows") * min_support)
        )
        .select(lit(col_name).alias("column_name"), "value", "value_rows", "table_rows")
    )
