"""Collapse duplicate rows into one row with a count, and expand them again.

Joining duplicate child rows to duplicate parent rows produces their Cartesian product.
Deduplicating first and expanding last produces only the pairs that the result needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tablemend.functions.names import quoted

# Expand duplicates in blocks of this size to cap the array length for heavily duplicated rows.
BLOCK_ROWS = 100_000


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(count_col))


def expand_duplicates(
    df: DataFrame,
    count_col: str,
    block_rows: int = BLOCK_ROWS,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    If ``partition_by`` is given, first repartition the blocks by those columns and block offset.
    """
    last_index = f"{quoted(count_col)} - 1"
    block_sql = f"explode(sequence(0L, {last_index}, {block_rows:d}L)) AS _block"
    copy_sql = f"explode(sequence(0L, least({last_index} - _block, {block_rows - 1:d}))) AS _copy"
    df = df.selectExpr("*", block_sql)
    if partition_by:
        df = df.repartition(*map(quoted, partition_by), "_block")
    return df.selectExpr("*", copy_sql).drop(count_col, "_block", "_copy")
