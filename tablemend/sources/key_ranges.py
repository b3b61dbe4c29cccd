"""Range predicates on a batch's keys, for Parquet data skipping through predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull

from tablemend.functions.names import quoted

_NUM_BUCKETS = 4096

# With many more ranges, the scan's generated method becomes too large for the JVM to compile.
_MAX_RANGES = 16


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate on the integer ``key`` that matches all its values in ``df`` and few others.

    Keys are grouped into a fixed number of buckets, which are merged into ranges split at the
    largest gaps. A late-arriving row therefore gets its own range instead of widening another.
    """
    quoted_key = quoted(key)
    min_key, max_key, has_null = df.agg(
        F.min(quoted_key), F.max(quoted_key), bool_or(isnull(quoted_key))
    ).first()
    predicates = [f"{quoted_key} IS NULL"] if has_null else []
    if min_key is not None:
        bucket = expr(
            f"{quoted_key} DIV {(max_key - min_key) // _NUM_BUCKETS + 1}L"
        ).alias("cell")
        bounds_df = df.groupBy(bucket).agg(F.min(quoted_key), F.max(quoted_key))
        bounds = sorted(bounds_df.where("cell IS NOT NULL").drop("cell").collect())
        indices_by_gap = sorted(
            range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
        )
        split_points = sorted(indices_by_gap[: _MAX_RANGES - 1])
        predicates += [
            f"{quoted_key} >= {bounds[start][0]}L AND {quoted_key} <= {bounds[end - 1][1]}L"
            for start, end in zip([0, *split_points], [*split_points, len(bounds)])
        ]
    return expr(" OR ".join(predicates) or "false")
