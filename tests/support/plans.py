"""Helpers for capturing a job's physical plans and detecting scalability problems."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@contextmanager
def recorded_frames():
    """Yield a list that records every DataFrame written or collected inside the block."""
    dfs = []

    def wrap_action(action, get_df):
        def wrapper(instance, *args, **kwargs):
            dfs.append(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv"):
            action = wrap_action(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, name, action)
        for name in ("collect", "isEmpty"):
            patch.setattr(
                DataFrame, name, wrap_action(getattr(DataFrame, name), lambda df: df)
            )
        yield dfs


def get_physical_plan(df):
    """Return a DataFrame's physical plan operators as (depth, description) pairs."""
    plan_text = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[-1]
    )
    matches = (
        re.fullmatch(r"([ :+-]*)(?:\*\(\d+\) )?(.+)", line)
        for line in plan_text.splitlines()
    )
    return [(len(match[1]) // 3, match[2]) for match in matches if match]


def count_scanned_rows(df):
    """Return the total rows output by the Parquet scans of an already collected DataFrame."""

    def count_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())


def find_unscalable_operators(plan):
    return [
        operator for _, operator in plan if operator.startswith(UNSCALABLE_OPERATORS)
    ]


def find_unsplittable_joins(plan):
    """Return sort-merge joins that reuse upstream partitioning, so AQE cannot split a hot key."""

    def iter_inputs(index):
        depth = plan[index][0]
        for child_index in range(index + 1, len(plan)):
            if plan[child_index][0] <= depth:
                return
            if plan[child_index][0] == depth + 1:
                is_passthrough = plan[child_index][1].startswith(
                    ("Sort ", "Project", "Filter", "Union")
                )
                yield from (
                    iter_inputs(child_index)
                    if is_passthrough
                    else [plan[child_index][1]]
                )

    return [
        operator
        for index, (_, operator) in enumerate(plan)
        if operator.startswith("SortMergeJoin")
        and not all(side.startswith("Exchange") for side in iter_inputs(index))
    ]
