"""Null-safe equi-joins that tolerate key skew.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
from a shuffle. A regular join to a side that was just aggregated on the join key reuses the
aggregate's partitioning and silently loses that optimization. Null-safe keys are hashed
differently from grouping keys, so these joins always get shuffles that AQE can split. Spark still
broadcasts a side that it measures as small; no broadcast hints are used here.

AQE detects skew by compressed partition size, and duplicate rows compress to almost nothing.
Callers therefore deduplicate before a join when the result does not need the duplicates, and use
the ``salted`` joins when it does.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablemend.functions.names import column, quoted
from tablemend.functions.numbers import INTEGER_TYPES

JoinKeys = Mapping[str, str] | Sequence[str]


class NonNullKeys(dict[str, str]):
    """Join keys whose right-hand columns are never null, so a null key matches nothing."""


def normalize_join_keys(keys: JoinKeys) -> dict[str, str]:
    """Return a left-to-right column mapping. A list means the same names on both sides."""
    return dict(keys) if isinstance(keys, Mapping) else {name: name for name in keys}


def lookup(
    rows: DataFrame, other: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``other`` with null-safe equality and drop the right-hand join keys.

    Put the skewed side on the left. Reduce ``other`` to the required rows per key beforehand,
    since each additional match duplicates the left row.
    """
    key_map = normalize_join_keys(keys)
    aliases = {right: f"_join_key_{i}" for i, right in enumerate(key_map.values())}
    on_sql = " AND ".join(
        f"{quoted(left)} <=> {aliases[right]}" for left, right in key_map.items()
    )
    rows = drop_null_join_keys(rows, keys, how)
    other = other.withColumnsRenamed(aliases)
    return rows.join(other, F.expr(on_sql), how).drop(*aliases.values())


def drop_null_join_keys(rows: DataFrame, keys: JoinKeys, how: str) -> DataFrame:
    """Filter out null-key rows that the join would shuffle to a single task and then discard."""
    if isinstance(keys, NonNullKeys) and how in ("inner", "left_semi"):
        return rows.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in keys))
    return rows


def matching(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return lookup(rows, distinct_keys(other, keys), keys, "left_semi")


def unmatched(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join)."""
    return lookup(rows, distinct_keys(other, keys), keys, "left_anti")


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``other``."""
    right_keys = distinct_keys(other, keys).withColumn(flag_col, lit(True))
    return lookup(rows, right_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def null_safe_key_columns(rows: DataFrame, keys: JoinKeys) -> list[Column]:
    """Return the expressions that partition ``rows`` in a ``lookup`` on integer or string keys."""
    dtypes, exprs = dict(rows.dtypes), []
    defaults = {
        "string": lit(""),
        **{dtype: lit(0).cast(dtype) for dtype in INTEGER_TYPES},
    }
    for name in normalize_join_keys(keys):
        key = column(name)
        default = defaults.get(dtypes.get(name))
        exprs += [key] if default is None else [coalesce(key, default), key.isNull()]
    return exprs


def aggregate_joined(
    rows: DataFrame, keys: JoinKeys, group_cols: Sequence[str], *totals: Column
) -> DataFrame:
    """Compute ``totals`` by ``group_cols`` after a ``lookup`` on a subset of those columns.

    The join has already co-located each group. Also grouping by the null-safe form of ``keys``
    lets Spark reuse that partitioning and skip a shuffle. It still shuffles if it split a hot key.
    """
    null_safe_keys = {
        f"_key_{i}": expr for i, expr in enumerate(null_safe_key_columns(rows, keys))
    }
    grouped = rows.withColumns(null_safe_keys).groupBy(
        *map(quoted, group_cols), *null_safe_keys
    )
    return grouped.agg(count("*").alias("_rows"), *totals).drop(
        "_rows", *null_safe_keys
    )


def distinct_joined(rows: DataFrame, keys: JoinKeys) -> DataFrame:
    """Deduplicate ``rows``, reusing the join's partitioning as ``aggregate_joined`` does."""
    return aggregate_joined(rows, keys, rows.columns)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, group_size: str, tile_rows: int = 1000
) -> DataFrame:
    """Perform a many-to-many inner join that distributes each large group across tasks.

    AQE only considers a partition's input size, so it cannot detect skew caused by join fan-out.
    Both sides must have the ``group_size`` column, with a single value per key.
    """
    num_tiles = ceil(col(group_size) / tile_rows)
    left = left.withColumn(
        "_tile", pmod(xxhash64(*map(quoted, left.columns)), num_tiles)
    )
    right = right.withColumn("_tile", explode(sequence(lit(0), num_tiles - 1)))
    return lookup(left, right.drop(group_size), [key, "_tile"]).drop("_tile")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys that occur more than once in ``rows``."""
    key_counts = rows.groupBy(*map(quoted, keys)).agg(count("*").alias("_rows"))
    return key_counts.where("_rows > 1").drop("_rows")


def find_missing_keys(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the distinct keys of ``rows`` that do not exist in ``other``."""
    key_cols = [quoted(name) for name in normalize_join_keys(keys)]
    # Repartition, or a downstream join would reuse this partitioning and could not split hot keys.
    return unmatched(rows.select(*key_cols).distinct(), other, keys).repartition(
        *key_cols
    )


def distinct_keys(other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the distinct right-hand join keys in ``other``."""
    return other.select(*map(quoted, normalize_join_keys(keys).values())).distinct()
