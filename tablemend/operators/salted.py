"""Salted versions of the ``joins`` operators, for stored tables whose duplicates must be kept.

Adaptive query execution (AQE) splits skewed partitions by compressed size. Duplicate rows compress
to almost nothing, so they end up in a few oversized tasks. These joins use row counts instead,
sampling the key columns to find hot keys that would overload a task. Rows with those keys are
salted, and their matches are replicated once per salt. Sampling affects only the partitioning,
never the result.

Hot key detection eagerly scans the key columns, so ``rows`` should be cheap to read. It is skipped
for streaming input, or if either side is within Spark's broadcast threshold. Later joins of the
same table on the same columns reuse the cached result, as long as the table's size is unchanged.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, count, expr, lit, xxhash64

from tablemend.functions.names import column, quoted
from tablemend.operators import joins
from tablemend.operators.joins import JoinKeys, distinct_keys, normalize_join_keys

# Approximate number of rows to sample per shuffle partition.
_SAMPLED_PER_TASK = 100

# Salts can hash to the same partition, so split each task's worth of rows across this many salts.
_SALTS_PER_TASK = 4

# Target row count for a task that joins and then aggregates, as it buffers its rows several times.
_GROUPED_PER_TASK = 500_000

_REMEMBERED_SEARCHES = 32


@dataclass(frozen=True)
class _KeyColumns:
    """A table's key columns, compared and hashed by ``origin`` for use as a cache key."""

    rows: DataFrame = field(compare=False)
    origin: Hashable


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti ``joins.lookup``, salting the hot keys of ``rows``.

    If ``rows`` is expensive to compute, pass its source table as ``stored`` for hot key detection.
    """
    key_map = normalize_join_keys(keys)
    rows = joins.drop_null_join_keys(rows, keys, how)
    stored = rows if stored is None else stored
    skip_salting = rows.isStreaming or is_small(stored) or is_small(other)
    hot_keys = (
        None
        if skip_salting
        else _find_hot_keys(stored, list(key_map), _get_shuffle_partitions(rows))
    )
    if hot_keys is None:
        return joins.lookup(rows, other, key_map, how)

    def add_salt_counts(df: DataFrame, key_cols: Iterable[str]) -> DataFrame:
        return joins.lookup(
            df, broadcast(hot_keys), dict(zip(key_cols, key_map)), "left"
        )

    all_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    other = (
        add_salt_counts(other, key_map.values())
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    rows = _assign_round_robin_salts(add_salt_counts(rows, key_map))
    return joins.lookup(rows, other, {**key_map, "_salt": "_salt"}, how).drop("_salt")


def matching(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return lookup(rows, distinct_keys(other, keys), keys, "left_semi")


def unmatched(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join)."""
    return lookup(rows, distinct_keys(other, keys), keys, "left_anti")


def aggregate_and_lookup(
    rows: DataFrame,
    group_cols: Sequence[str],
    totals: Sequence[Column],
    other: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
) -> DataFrame:
    """Compute ``totals`` by ``group_cols`` and inner or left join to a deduplicated ``other``.

    With small groups, aggregating first would shuffle nearly all rows twice, so only rows with hot
    keys are pre-aggregated. The rest are aggregated after the join, reusing its partitioning.
    """

    def aggregate_then_join(df: DataFrame) -> DataFrame:
        return joins.lookup(
            df.groupBy(*map(quoted, group_cols)).agg(*totals), other, keys, how
        )

    if is_small(rows) or is_small(other):
        return aggregate_then_join(rows)
    key_cols, rows = list(normalize_join_keys(keys)), joins.drop_null_join_keys(
        rows, keys, how
    )
    tasks = max(
        _get_shuffle_partitions(rows),
        _count(_key_columns(rows, key_cols)) // _GROUPED_PER_TASK,
    )

    def join_then_aggregate(df: DataFrame) -> DataFrame:
        # Set the partition count explicitly, or AQE would coalesce these partitions of narrow rows.
        repartitioned = df.repartition(tasks, *joins.null_safe_key_columns(df, keys))
        joined = joins.lookup(repartitioned, other, keys, how)
        right_cols = joined.columns[len(df.columns) :]
        aggregated = joins.aggregate_joined(
            joined, keys, [*group_cols, *right_cols], *totals
        )
        return aggregated.select(
            *map(quoted, [*aggregated.drop(*right_cols).columns, *right_cols])
        )

    hot_keys = _find_hot_keys(rows, key_cols, tasks)
    if hot_keys is None:
        return join_then_aggregate(rows)
    skewed_df, non_skewed_df = (
        joins.lookup(rows, broadcast(hot_keys), key_cols, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return join_then_aggregate(non_skewed_df).unionByName(
        aggregate_then_join(skewed_df)
    )


def _assign_round_robin_salts(rows: DataFrame) -> DataFrame:
    """Assign ``_salt`` round-robin to each partition's hot-key rows, including duplicates.

    These rows are first sorted by content hash, so a retried task assigns the same salts even if
    its input order changes. The remaining rows are read separately and are not sorted.
    """
    hashable_cols = (
        column(c).cast("string") if "map<" in dtype else column(c)
        for c, dtype in rows.dtypes
    )
    row_hash = xxhash64(*hashable_cols)
    round_robin_salt = expr(
        "(monotonically_increasing_id() + spark_partition_id()) % _salts"
    )
    skewed = rows.where("_salts IS NOT NULL").withColumn("_salt", row_hash)
    skewed = skewed.sortWithinPartitions("_salt").withColumn("_salt", round_robin_salt)
    return skewed.union(rows.where("_salts IS NULL").withColumn("_salt", lit(0))).drop(
        "_salts"
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame | None:
    """Return the hot keys with their salt counts in ``_salts``, or None if there are none.

    A key is hot if it has more rows than an average task, so there are at most about ``tasks`` hot
    keys, regardless of table size.
    """
    key_columns = _key_columns(rows, keys)
    hot_keys = _collect_hot_keys(key_columns, tasks)
    schema = key_columns.rows.withColumn("_salts", lit(1)).schema
    return rows.sparkSession.createDataFrame(hot_keys, schema) if hot_keys else None


def _key_columns(rows: DataFrame, keys: Sequence[str]) -> _KeyColumns:
    rows = rows.select(*map(quoted, keys))
    cache_key = (
        rows.sparkSession,
        rows.semanticHash(),
        rows.schema.json(),
        _estimate_size_bytes(rows),
    )
    return _KeyColumns(rows, cache_key)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@lru_cache(maxsize=_REMEMBERED_SEARCHES)
def _count(keys: _KeyColumns) -> int:
    return keys.rows.count()


@lru_cache(maxsize=_REMEMBERED_SEARCHES)
def _collect_hot_keys(keys: _KeyColumns, tasks: int) -> pa.Table | None:
    rows_per_task = _count(keys) / tasks
    if rows_per_task <= _SAMPLED_PER_TASK:
        return None
    # PySpark ignores the seed keyword argument unless fraction is also passed by keyword.
    sample = keys.rows.sample(fraction=_SAMPLED_PER_TASK / rows_per_task, seed=0)
    num_salts = ceil(count("*") * _SALTS_PER_TASK / _SAMPLED_PER_TASK).cast("int")
    salt_counts = sample.groupBy(*map(quoted, sample.columns)).agg(
        num_salts.alias("_salts")
    )
    # Collect to the driver so that both sides of the join see the same salt counts.
    return salt_counts.where(f"_salts > {_SALTS_PER_TASK}").toArrow()


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()
