"""Compute exact statistics for every column in a dataset, scanning each table once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablemend.dataset import Dataset
from tablemend.functions.missing import replace_nan_with_null
from tablemend.functions.names import quoted
from tablemend.functions.numbers import FLOATING_TYPES, INTEGER_TYPES, is_numeric_type
from tablemend.operators.joins import lookup, union_all
from tablemend.sources.literals import create_literal_df


def profile_columns(dataset: Dataset) -> DataFrame:
    """Return one row per table and column with missing and distinct counts, skew and min/max.

    ``top_count`` is the number of rows with the most frequent value. NaN counts as missing.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, df in dataset.items():
        exprs = []
        for name, dtype in df.dtypes:
            exprs.append(_encode_value_sql(len(column_metadata), name, dtype))
            column_metadata.append(
                (len(column_metadata), table, name, dtype == "string")
            )
        stack_sql = (
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (column_no, whole, real, text)"
        )
        unpivoted_dfs.append(replace_nan_with_null(df).selectExpr(stack_sql))

    value_counts = (
        union_all(unpivoted_dfs).groupBy("column_no", "whole", "real", "text").count()
    )
    stats_df = (
        value_counts.selectExpr("*", "coalesce(real, whole) AS number")
        .selectExpr("*", "number IS NOT NULL OR text IS NOT NULL AS present")
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(present, 0, count)) AS missing"),
            expr("count_if(present) AS distinct_values"),
            expr("max(if(present, count, 0)) AS top_count"),
            expr("min(number) AS min_number"),
            expr("max(number) AS max_number"),
            expr("max(length(text)) AS max_length"),
        )
    )
    schema = "column_no int, table_name string, column_name string, is_text boolean"
    metadata_df = create_literal_df(stats_df.sparkSession, column_metadata, schema)
    count_cols = ("row_count", "missing", "distinct_values", "top_count")
    return lookup(metadata_df, stats_df, ["column_no"], "left").selectExpr(
        "table_name",
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
        "min_number",
        "max_number",
        "if(is_text, max_length, NULL) AS max_length",
    )


def _encode_value_sql(index: int, col_name: str, dtype: str) -> str:
    """Build SQL that encodes a column as BIGINT, DOUBLE and STRING fields without collisions."""
    value = quoted(col_name)
    integer = value if dtype in INTEGER_TYPES else "NULL"
    double = value if is_numeric_type(dtype) and dtype not in INTEGER_TYPES else "NULL"
    text = "NULL" if dtype in INTEGER_TYPES + FLOATING_TYPES else value
    return f"{index}, CAST({integer} AS BIGINT), CAST({double} AS DOUBLE), CAST({text} AS STRING)"
