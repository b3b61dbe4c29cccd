"""Data repair transformations. Each returns a new DataFrame and preserves unrelated columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, max_by, struct, when

from tablemend.functions.bounds import clamp, imputed
from tablemend.functions.missing import replace_nan_with_null
from tablemend.functions.names import ColumnLike, column, quoted
from tablemend.operators import salted, screened
from tablemend.operators.extents import Span
from tablemend.operators.joins import JoinKeys, drop_null_join_keys, find_missing_keys


def enforce_column_ordering(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Set ``end_col`` to ``start_col`` unless both are non-null and already in order.

    A null ``start_col`` therefore sets ``end_col`` to null.
    """
    start = column(start_col)
    return df.withColumn(
        end_col, when(start.isNotNull(), greatest(start, column(end_col)))
    )


def drop_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: JoinKeys
) -> DataFrame:
    """Drop child rows with no matching parent. Duplicate parent keys do not cause fan-out."""
    if not (
        screened.is_file_scan(child_df)
        and screened.is_shuffled_join(child_df, parent_df, keys)
    ):
        return salted.matching(child_df, parent_df, keys)
    # Find missing parents from the keys alone to avoid shuffling child rows that have a parent.
    child_df = drop_null_join_keys(child_df, keys, "left_semi")
    orphan_keys = find_missing_keys(child_df, parent_df, keys)

    def anti_join(df: DataFrame) -> DataFrame:
        return salted.lookup(
            df, orphan_keys, orphan_keys.columns, "left_anti", stored=child_df
        )

    return screened.transform_matching_rows(
        child_df, anti_join, (orphan_keys, orphan_keys.columns)
    )


def overwrite_span(df: DataFrame, stored: Span, observed: Span) -> DataFrame:
    """Overwrite the ``stored`` span with ``observed``, dropping rows missing an observed bound."""
    updated_df = df.dropna(subset=list(observed)).withColumns(
        {dst: column(src) for dst, src in zip(stored, observed)}
    )
    return updated_df.drop(*observed)


def fill_span(df: DataFrame, stored: Span, observed: Span) -> DataFrame:
    """Fill missing ``stored`` bounds from ``observed``, and drop rows still missing both.

    An existing bound is never changed, even if filling the other bound inverts the span.
    """
    filled_df = replace_nan_with_null(df, *stored, *observed).withColumns(
        {dst: coalesce(column(dst), column(src)) for dst, src in zip(stored, observed)}
    )
    return filled_df.drop(*observed).dropna(how="all", subset=list(stored))


def impute_and_clamp(df: DataFrame, value_col: str, bounds: Span) -> DataFrame:
    """Impute missing values in ``value_col`` from ``bounds``, then clamp to those bounds."""
    df = replace_nan_with_null(df, value_col, *bounds)
    return df.withColumn(value_col, clamp(imputed(value_col, *bounds), *bounds))


def recency_order(time_col: ColumnLike, *tiebreakers: ColumnLike) -> Column:
    """Build a sort key from ``time_col`` (nulls last), then ``tiebreakers`` (nulls first)."""
    far_future = expr("TIMESTAMP_NTZ '+200000-01-01 00:00:00'")
    return struct(coalesce(column(time_col), far_future), *map(column, tiebreakers))


def keep_max_by(df: DataFrame, keys: Sequence[str], order_by: ColumnLike) -> DataFrame:
    """Keep the row with the highest ``order_by`` value per key. Null keys are grouped too.

    Partial aggregation means each task shuffles only one candidate per key, regardless of skew.
    """
    non_key_cols = [quoted(name) for name in df.columns if name not in keys]
    if not non_key_cols:
        return df.distinct()
    # Project first to compute the sort key once per row instead of once per comparison.
    projected = df.select(
        *map(quoted, keys),
        struct(*non_key_cols).alias("_row"),
        column(order_by).alias("_order"),
    )
    deduped = projected.groupBy(*map(quoted, keys)).agg(
        max_by("_row", "_order").alias("_row")
    )
    return deduped.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], time_col: ColumnLike, *tiebreakers: ColumnLike
) -> DataFrame:
    """Keep the most recent row for each key, as defined by ``recency_order``."""
    return keep_max_by(df, keys, recency_order(time_col, *tiebreakers))
