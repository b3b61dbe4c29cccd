"""Skew-resistant window functions over ordered groups of any size.

A Spark window sends all rows of a group to one task. This module range-partitions rows by group
and sort keys into *slices* of roughly equal size, spreading a skewed group across many tasks. The
window is evaluated within each slice, then combined with partial aggregates from the group's
other slices. There are at most two partial aggregate rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tablemend.functions.missing import null_to_zero
from tablemend.functions.names import ColumnLike, column
from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window aggregate: the sum or nearest non-null ``value`` in the frame set by ``reach``."""

    value: Column
    result: Literal["sum", "nearest"]
    reach: Literal["before", "after", "all"]

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Apply this scan to ``value`` as a standard window function."""
        direction = desc if self.reach == "after" else asc
        frame_end = Window.unboundedFollowing if self.reach == "all" else -1
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        aggregate = (
            F.sum(value) if self.result == "sum" else last(value, ignorenulls=True)
        )
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, frame_end))

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate for a group's rows within one slice."""
        if self.result == "sum":
            return F.sum(self.value)
        agg_func = min_by if self.reach == "after" else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_by)))

    def combined(self, within_slice: Column, cross_slice: Column) -> Column:
        """Merge the within-slice and cross-slice results into the final value."""
        if self.reach == "all":
            return coalesce(cross_slice, within_slice)
        if self.result == "sum":
            return null_to_zero(within_slice) + null_to_zero(cross_slice)
        return coalesce(within_slice, cross_slice)


def sum_before(value: ColumnLike) -> Scan:
    """Build a scan that sums the preceding rows in the group, giving 0 for the first row."""
    return Scan(column(value), "sum", "before")


def group_sum(value: ColumnLike) -> Scan:
    """Build a scan that sums the entire group."""
    return Scan(column(value), "sum", "all")


def last_before(value: ColumnLike) -> Scan:
    """Build a scan that returns the previous non-null value in the group."""
    return Scan(column(value), "nearest", "before")


def first_after(value: ColumnLike) -> Scan:
    """Build a scan that returns the next non-null value in the group."""
    return Scan(column(value), "nearest", "after")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df`` into slices, materializing to keep sampled boundaries stable."""
        sliced = df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(sliced, "slices"), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any columns added by scans."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Return a copy filtered to the rows that satisfy ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def materialized(self) -> OrderedGroups:
        """Return a materialized copy to avoid recomputation, as each scan reads its input twice."""
        return replace(self, sliced=materialize(self.sliced, "slices"))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column for each scan."""
        partition_by = [*self.keys, _SLICE]
        windowed = self.sliced.withColumns(
            {
                name: scan.over(scan.value, partition_by, self.order)
                for name, scan in scans.items()
            }
        )
        joined = lookup(windowed, broadcast(self._carried(scans)), partition_by, "left")
        results = {
            name: scan.combined(col(name), col(f"_carried.{name}"))
            for name, scan in scans.items()
        }
        return replace(self, sliced=joined.withColumns(results).drop("_carried"))

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute cross-slice results for each slice of a group that spans multiple slices."""
        df = self.sliced
        if self.keys:
            # Any group that crosses a slice boundary is the last group in at least one slice.
            last_groups = df.groupBy(_SLICE).agg(
                F.max(struct(*self.keys)).alias("last")
            )
            df = lookup(
                df, broadcast(last_groups.select("last.*")), self.keys, "left_semi"
            )
        partial_aggs = df.groupBy(*self.keys, _SLICE).agg(
            *(scan.summary(self.order).alias(name) for name, scan in scans.items())
        )
        cross_slice_cols = [
            scan.over(col(name), self.keys, [_SLICE]).alias(name)
            for name, scan in scans.items()
        ]
        return partial_aggs.select(
            *self.keys, _SLICE, struct(*cross_slice_cols).alias("_carried")
        )
