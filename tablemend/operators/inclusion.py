"""Measure inclusion dependencies between each integer column and each table's ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    explode,
    expr,
    lit,
)

from tablemend.dataset import Dataset
from tablemend.functions.names import quoted
from tablemend.functions.numbers import INTEGER_TYPES
from tablemend.operators.joins import lookup, union_all
from tablemend.sources.literals import create_literal_df

_WORD_BITS = 64
_PAIR_SCHEMA = "child int, parent int, child_table string, child_column string, parent_table string"


def compute_id_containment(dataset: Dataset, key: str = "id") -> DataFrame:
    """Return one row per integer column (other than ``key``) and candidate parent table.

    ``containment`` is the fraction of the column's distinct values that are parent keys, and
    ``coverage`` is the fraction of parent keys found in the column. All pairs are measured in one
    shuffle, which builds a bitmask for each value of the columns that contain it.
    """
    columns = [
        (table, name)
        for table, df in dataset.items()
        for name, dtype in df.dtypes
        if dtype in INTEGER_TYPES
    ]
    key_indices = [index for index, (_, name) in enumerate(columns) if name == key]
    column_set_counts = _count_values_by_column_set(dataset, columns)

    # Also pair each column with itself to get its distinct count along with its overlaps.
    paired_cols = array_union(
        array_intersect("holders", lit(key_indices)), array("child")
    )
    overlaps = (
        column_set_counts.withColumn("child", explode("holders"))
        .select("child", explode(paired_cols).alias("parent"), "count")
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("shared"))
    )
    pairs = create_literal_df(
        column_set_counts.sparkSession,
        [
            (child, parent, *columns[child], columns[parent][0])
            for child in range(len(columns))
            if child not in key_indices
            for parent in key_indices
        ],
        _PAIR_SCHEMA,
    )
    measures = {
        "child_values": "child, child",
        "contained_values": "child, parent",
        "parent_ids": "parent, parent",
    }
    stack_args = ", ".join(
        f"'{name}', {pair_sql}" for name, pair_sql in measures.items()
    )
    group_cols = ("child_table", "child_column", "parent_table")
    unpivoted = pairs.selectExpr(
        *group_cols, f"stack(3, {stack_args}) AS (measure, child, parent)"
    )
    return (
        lookup(unpivoted, overlaps, ["child", "parent"], "left")
        .groupBy(*group_cols)
        .pivot("measure", list(measures))
        .sum("shared")
        .fillna(0)
        .selectExpr(
            *group_cols,
            "child_values",
            "contained_values",
            "try_divide(contained_values, child_values) AS containment",
            "try_divide(contained_values, parent_ids) AS coverage",
        )
    )


def _count_values_by_column_set(
    dataset: Dataset, columns: list[tuple[str, str]]
) -> DataFrame:
    """Count distinct values by the exact set of ``columns`` (as indices) that contain them."""
    unpivoted_dfs = []
    for table, df in dataset.items():
        stack_args = [
            f"{index}, CAST({quoted(name)} AS BIGINT)"
            for index, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        if stack_args:
            stack_sql = (
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
            )
            unpivoted_dfs.append(df.selectExpr(stack_sql))
    mask_words = [
        f"bit_or(if(number DIV {_WORD_BITS} = {word}, shiftleft(1L, number % {_WORD_BITS}), 0))"
        for word in range(len(columns) // _WORD_BITS + 1)
    ]
    is_bit_set = f"bit_get(mask[CAST(number DIV {_WORD_BITS} AS INT)], number % {_WORD_BITS}) = 1"
    return (
        union_all(unpivoted_dfs)
        .where("value IS NOT NULL")
        .groupBy("value")
        .agg(expr(f"array({', '.join(mask_words)}) AS mask"))
        .groupBy("mask")
        .count()
        .selectExpr(
            f"filter(sequence(0, {len(columns) - 1}), number -> {is_bit_set}) AS holders",
            "count",
        )
    )
