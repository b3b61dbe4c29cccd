"""Declarative data integrity checks, defined by table and column names.

Every check can return its violating rows, or count them more cheaply without listing them.
Key comparisons are null-safe, and a condition that evaluates to null is a violation by default.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from tablemend.dataset import Dataset
from tablemend.functions.missing import is_not_true, replace_nan_with_null
from tablemend.functions.names import column
from tablemend.operators import salted, screened
from tablemend.operators.copies import deduplicate_with_counts, expand_duplicates
from tablemend.operators.joins import lookup, find_missing_keys, unmatched


@dataclass(frozen=True)
class Check(ABC):
    """A named constraint on the rows of a table."""

    name: str
    table: str

    @abstractmethod
    def offenders(self, data: Dataset) -> DataFrame:
        """Return one row per violation."""

    def tally(self, data: Dataset, group_by: Sequence[str] = ()) -> DataFrame:
        """Return the scope and ``group_by`` columns with partial ``violations`` counts to sum."""
        return self.offenders(data).select(
            *data.key(*group_by), expr("1L AS violations")
        )


@dataclass(frozen=True)
class Unique(Check):
    """Checks that ``columns`` are unique. Every row in a duplicate group counts as a violation."""

    columns: Sequence[str]

    def repeated_keys(self, data: Dataset) -> DataFrame:
        """Return duplicate keys with their row counts as ``violations``."""
        grouped = data[self.table].groupBy(*data.key(*self.columns))
        return grouped.agg(count("*").alias("violations")).where("violations > 1")

    def offenders(self, data: Dataset) -> DataFrame:
        df = data[self.table]
        keys = data.key(*self.columns)
        if screened.is_file_scan(df):
            return screened.salted_semi_join(df, self.repeated_keys(data), keys)
        return salted.lookup(df, self.repeated_keys(data), keys, "left_semi")

    def tally(self, data: Dataset, group_by: Sequence[str] = ()) -> DataFrame:
        if group_by:
            return super().tally(data, group_by)
        return self.repeated_keys(data).select(*data.scope, "violations")


@dataclass(frozen=True)
class ForeignKey(Check):
    """Checks that every value of ``column`` exists in ``parent_key`` of the ``parent`` table."""

    column: str
    parent: str
    parent_key: str = "id"

    def offenders(self, data: Dataset) -> DataFrame:
        df = data[self.table]
        parent_df = data[self.parent]
        join_keys = self._link(data)
        if screened.is_file_scan(df) and screened.is_shuffled_join(
            df, parent_df, join_keys
        ):
            return screened.salted_semi_join(
                df, find_missing_keys(df, parent_df, join_keys), list(join_keys)
            )
        return salted.unmatched(df, parent_df, join_keys)

    def tally(self, data: Dataset, group_by: Sequence[str] = ()) -> DataFrame:
        if group_by:
            return super().tally(data, group_by)
        grouped = data[self.table].groupBy(*data.key(self.column))
        counts = grouped.agg(count("*").alias("violations"))
        orphans = unmatched(counts, data[self.parent], self._link(data))
        return orphans.select(*data.scope, "violations")

    def _link(self, data: Dataset) -> dict[str, str]:
        return data.link(self.column, self.parent_key)


@dataclass(frozen=True)
class Parent:
    """A lookup of ``columns`` in ``table``, joining its ``key`` to the child's foreign key ``via``.

    If ``once`` is set, the selected parent rows are deduplicated.
    """

    table: str
    via: str
    columns: Sequence[str]
    key: str = "id"
    once: bool = False

    def rows(self, data: Dataset) -> DataFrame:
        """Select the key and lookup columns from the parent table."""
        df = replace_nan_with_null(
            data[self.table].select(*data.key(self.key, *self.columns))
        )
        return df.distinct() if self.once else df


def join_parents(df: DataFrame, data: Dataset, parents: Sequence[Parent]) -> DataFrame:
    """Join the stored rows in ``df`` to ``parents``, returning every matching combination."""
    return _expand_parent_duplicates(_join_weighted_parents(df, data, parents), parents)


def _expand_parent_duplicates(df: DataFrame, parents: Sequence[Parent]) -> DataFrame:
    """Repeat each row once per combination of its duplicate parent rows."""
    if all(parent.once for parent in parents):
        return df.drop("_weight")
    return expand_duplicates(df, "_weight")


def _join_weighted_parents(
    df: DataFrame, data: Dataset, parents: Sequence[Parent], pre_aggregate: bool = False
) -> DataFrame:
    """Join like ``join_parents``, but multiply ``_weight`` by duplicate counts to avoid fan-out.

    With ``pre_aggregate``, duplicate rows in ``df`` are also collapsed, so no salting is needed.
    """
    joined = df.selectExpr("*", "1L _weight")
    for index, parent in enumerate(parents):
        parent_df = deduplicate_with_counts(parent.rows(data), "_copies")
        join_keys = data.link(parent.via, parent.key)
        if pre_aggregate and index == 0:
            weight = count("*").alias("_weight")
            joined = salted.aggregate_and_lookup(
                df, df.columns, [weight], parent_df, join_keys
            )
        elif pre_aggregate:
            joined = lookup(joined, parent_df, join_keys)
        else:
            source_df = df if parent.via in df.columns else joined
            joined = salted.lookup(joined, parent_df, join_keys, stored=source_df)
        joined = joined.withColumn("_weight", expr("_weight * _copies")).drop("_copies")
    return joined


@dataclass(frozen=True)
class Condition(Check):
    """Checks that the SQL predicate ``holds`` is true for every row.

    The predicate may reference columns of ``parents``, which shadow child columns of the same name.
    It is evaluated on every combination of a row and its matching parent rows; rows missing a
    parent are skipped. Listing the child ``columns`` it references lets ``tally`` pre-aggregate
    duplicate rows before the join.

    ``rows`` builds the input when the check needs derived data, such as parsed timestamps.
    ``once_per`` deduplicates violations on the given columns. With ``unknown_passes``, a row fails
    only if the predicate is false, as in a SQL ``CHECK`` constraint.
    """

    holds: str
    parents: Sequence[Parent] = ()
    rows: Callable[[Dataset], DataFrame] | None = None
    once_per: Sequence[str] = ()
    unknown_passes: bool = False
    columns: Sequence[str] = ()

    def is_violated(self) -> Column:
        """Return a non-null boolean column that flags violations after joining the parents."""
        predicate = expr(self.holds)
        return (
            predicate.eqNullSafe(False)
            if self.unknown_passes
            else is_not_true(predicate)
        )

    def offenders(self, data: Dataset) -> DataFrame:
        df = _join_weighted_parents(self._own_rows(data), data, self.parents)
        df = df.where(self.is_violated())
        if self.once_per:
            return df.select(*data.key(*self.once_per)).distinct()
        return _expand_parent_duplicates(df, self.parents)

    def tally(self, data: Dataset, group_by: Sequence[str] = ()) -> DataFrame:
        if self.once_per:
            return super().tally(data, group_by)
        df = self._own_rows(data)
        pre_aggregate = bool(self.parents and self.columns)
        if pre_aggregate:
            required = data.key(
                *group_by, *self.columns, *(parent.via for parent in self.parents)
            )
            df = df.select(*(column(name) for name in df.columns if name in required))
        df = _join_weighted_parents(df, data, self.parents, pre_aggregate)
        violations = col("_weight").alias("violations")
        return df.where(self.is_violated()).select(*data.key(*group_by), violations)

    def _own_rows(self, data: Dataset) -> DataFrame:
        df = self.rows(data) if self.rows else data[self.table]
        return replace_nan_with_null(
            df.drop(*(name for parent in self.parents for name in parent.columns))
        )


@dataclass(frozen=True)
class Summary(Check):
    """Checks that ``column`` equals the SQL ``aggregate`` of ``child`` rows joined on ``via``.

    The aggregate may reference columns of additional ``parents``, each joined to the child or to
    the previous parent. Rows are checked only if both the stored and computed values are non-null.
    """

    column: str
    aggregate: str
    child: str
    via: str
    parents: Sequence[Parent] = ()
    key: str = "id"

    def offenders(self, data: Dataset) -> DataFrame:
        child_df = join_parents(
            replace_nan_with_null(data[self.child]), data, self.parents
        )
        agg_df = child_df.groupBy(*data.key(self.via)).agg(
            expr(self.aggregate).alias("actual")
        )
        joined = salted.lookup(
            replace_nan_with_null(data[self.table]),
            agg_df,
            data.link(self.key, self.via),
        )
        return joined.where(column(self.column) != col("actual"))
