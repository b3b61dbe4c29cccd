"""Compute fixed-size statistics for every column, with a single scan per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablemend.dataset import Dataset
from tablemend.functions.dates import DATE_FORMATS, SUPPORTED_DATE_RANGE
from tablemend.functions.missing import replace_nan_with_null
from tablemend.functions.names import quoted
from tablemend.functions.numbers import is_numeric_type
from tablemend.functions.times import RECORD_TIME_PATTERN
from tablemend.operators.suggestions.distributions import find_sentinel_value, quartiles
from tablemend.session import run_together

_PERCENTILES = [step / 1000 for step in range(1001)]

# A string column is inferred to hold dates or times if more than this fraction of its non-null
# values match the pattern.
_MIN_PATTERN_MATCH_RATIO = 0.8

TEXT_PATTERNS = {"date": DATE_FORMATS["iso"], "time": RECORD_TIME_PATTERN}


@dataclass(frozen=True)
class ColumnStats:
    """Statistics for one column. ``kind`` is its Spark type or a key of ``TEXT_PATTERNS``."""

    table: str
    name: str
    kind: str
    rows: int
    present: int
    distinct: int
    percentiles: Sequence[float]
    placeholder: float | None

    @property
    def value(self) -> str:
        """SQL expression for the column, with dates and times parsed and sentinels set to null."""
        quoted_name = quoted(self.name)
        if self.kind == "time":
            return f"try_cast({quoted_name} AS TIMESTAMP_NTZ)"
        if self.kind == "date":
            min_date, max_date = SUPPORTED_DATE_RANGE
            is_valid = f"{self.has_shape} AND {quoted_name} BETWEEN '{min_date}' AND '{max_date}'"
            return f"if({is_valid}, try_cast({quoted_name} AS DATE), NULL)"
        return (
            quoted_name
            if self.placeholder is None
            else f"nullif({quoted_name}, {self.placeholder}D)"
        )

    @property
    def has_shape(self) -> str:
        """SQL predicate that tests whether a value matches the inferred date or time pattern."""
        return _matches_pattern_sql(self.name, self.kind)

    def is_comparable_to(self, other: ColumnStats) -> bool:
        """Return whether an ordering rule between the two columns would be informative.

        Both must have the same type, and numeric columns need overlapping interquartile ranges.
        """
        if self.kind != other.kind:
            return False
        if not (self.percentiles and other.percentiles):
            return self.kind in (*TEXT_PATTERNS, "timestamp", "timestamp_ntz")
        lower_quartiles, upper_quartiles = zip(
            quartiles(self.percentiles), quartiles(other.percentiles)
        )
        return max(lower_quartiles) <= min(upper_quartiles)


def describe_columns(
    spark: SparkSession, dataset: Dataset
) -> dict[str, list[ColumnStats]]:
    """Return statistics for every column, keyed by table name."""
    tasks = [partial(_describe_table, table, rows) for table, rows in dataset.items()]
    return dict(zip(dataset, run_together(spark, tasks)))


def _matches_pattern_sql(name: str, pattern_name: str) -> str:
    return f"{quoted(name)} RLIKE r'{TEXT_PATTERNS[pattern_name]}'"


def _describe_table(table: str, rows: DataFrame) -> list[ColumnStats]:
    stats_exprs = (_column_stats_sql(name, dtype) for name, dtype in rows.dtypes)
    row_count, *raw_stats = (
        replace_nan_with_null(rows).selectExpr("count(*)", *stats_exprs).first()
    )
    columns = []
    for (name, dtype), stats in zip(rows.dtypes, raw_stats):
        matched_patterns = (
            p
            for p, n in zip(TEXT_PATTERNS, stats.shaped)
            if n > _MIN_PATTERN_MATCH_RATIO * stats.present
        )
        counts = (row_count, stats.present, stats.distinct)
        sentinel = find_sentinel_value(stats.percentiles or ())
        percentiles = [value for value in stats.percentiles or () if value != sentinel]
        columns.append(
            ColumnStats(
                table,
                name,
                next(matched_patterns, dtype),
                *counts,
                percentiles,
                sentinel,
            )
        )
    return columns


def _column_stats_sql(name: str, dtype: str) -> str:
    quoted_name = quoted(name)
    match_counts = [
        f"count_if({_matches_pattern_sql(name, pattern_name)})"
        for pattern_name in TEXT_PATTERNS
        if dtype == "string"
    ]
    percentiles = "NULL"
    if is_numeric_type(dtype):
        finite_value = (
            f"if(abs(double({quoted_name})) < double('infinity'), {quoted_name}, NULL)"
        )
        probabilities = ", ".join(f"{p}D" for p in _PERCENTILES)
        percentiles = f"percentile_approx({finite_value}, array({probabilities}), 2000)"
    return f"""struct(
        count({quoted_name}) AS present,
        approx_count_distinct({quoted_name}) AS distinct,
        array({", ".join(match_counts)}) AS shaped,
        {percentiles} AS percentiles
    )"""
