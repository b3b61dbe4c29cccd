"""Synchronize a subset of a stored table with newly computed rows, writing only the changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    explode_outer,
    expr,
    struct,
)

from tablemend.functions.missing import is_distinct_from
from tablemend.functions.names import quoted
from tablemend.operators.joins import union_all
from tablemend.sources.scratch import materialize
from tablemend.sources.stored_table import StoredTable


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], with_copies: bool = False
) -> DataFrame:
    """Return each changed key with its ``action`` and the full ``old`` and ``new`` rows.

    Keys must be unique in both tables, which rules out key skew. Set ``with_copies`` to allow
    exact duplicate rows, which count once: a single aggregation deduplicates and pairs them.
    """
    row_struct = struct(*map(quoted, old_df.columns))
    old_df = old_df.select(row_struct.alias("old"))
    new_df = new_df.select(row_struct.alias("new"))
    if with_copies:
        group_keys = (
            expr(f"coalesce(old.{key}, new.{key})") for key in map(quoted, keys)
        )
        agg_exprs = (
            array_distinct(collect_set(side)).alias(side) for side in ("old", "new")
        )
        pairs = union_all([old_df, new_df]).groupBy(*group_keys).agg(*agg_exprs)
        pairs = pairs.withColumn("old", explode_outer("old"))
        pairs = pairs.withColumn("new", explode_outer("new"))
    else:
        join_condition = " AND ".join(
            f"old.{key} <=> new.{key}" for key in map(quoted, keys)
        )
        pairs = old_df.join(new_df, expr(join_condition), "full")
    return pairs.where(is_distinct_from("old", "new")).selectExpr(
        *(f"coalesce(new, old).{key} AS {key}" for key in map(quoted, keys)),
        "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS action",
        "old",
        "new",
    )


def synchronize(table: StoredTable, rows: DataFrame, within: DataFrame) -> DataFrame:
    """Replace the stored rows that match ``within`` with ``rows``, and return the changes.

    The write is skipped if nothing changed.
    """
    changes = materialize(
        diff_rows(table.read(only=within), rows, table.keys), "changes"
    )
    if not changes.isEmpty():
        table.upsert(
            changes.where("new IS NOT NULL").select("new.*"),
            deleted=changes.where("new IS NULL"),
        )
    return changes
