"""Evaluate checks in batches. Checks with the same input share one scan and one set of joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from tablemend.dataset import Dataset
from tablemend.functions.missing import replace_nan_with_null
from tablemend.functions.names import quoted
from tablemend.operators.checks import Check, Condition, Summary, join_parents
from tablemend.operators.joins import lookup, union_all
from tablemend.sources.literals import create_literal_df


def measure(
    spark: SparkSession, dataset: Dataset, checks: Sequence[Check]
) -> DataFrame:
    """Evaluate each check and return its ``name``, ``tested_rows`` and ``violations``.

    ``Condition`` and ``Summary`` checks count only the rows where their predicate is not null.
    """
    checks_by_input = defaultdict(list)
    for check in checks:
        checks_by_input[_check_input_key(check)].append(check)
    results = [
        create_literal_df(
            spark, [], "name string, tested_rows bigint, violations bigint"
        )
    ]
    for group in checks_by_input.values():
        if isinstance(group[0], Condition):
            results.append(_evaluate_conditions(dataset, group))
        elif isinstance(group[0], Summary):
            results.append(_evaluate_aggregate_checks(dataset, group))
        else:
            results.append(_evaluate_key_check(dataset, group[0]))
    totals = union_all(results).groupBy("name").sum("tested_rows", "violations")
    return totals.toDF("name", "tested_rows", "violations").fillna(0)


def _check_input_key(check: Check) -> Hashable:
    if isinstance(check, Condition):
        return check.table, repr(check.parents)
    if isinstance(check, Summary):
        return check.table, check.child, check.via, repr(check.parents)
    return check.name


def _evaluate_key_check(dataset: Dataset, check: Check) -> DataFrame:
    row_count = dataset[check.table].agg(count("*").alias("tested_rows"))
    return union_all([row_count, check.tally(dataset)]).withColumn(
        "name", lit(check.name)
    )


def _evaluate_conditions(dataset: Dataset, checks: Sequence[Condition]) -> DataFrame:
    joined = join_parents(
        replace_nan_with_null(dataset[checks[0].table]), dataset, checks[0].parents
    )
    return _count_outcomes(joined, {check.name: check.holds for check in checks})


def _evaluate_aggregate_checks(
    dataset: Dataset, checks: Sequence[Summary]
) -> DataFrame:
    first_check = checks[0]
    agg_aliases = {check.aggregate: f"_actual_{i}" for i, check in enumerate(checks)}
    children = join_parents(
        replace_nan_with_null(dataset[first_check.child]), dataset, first_check.parents
    )
    child_aggs = children.groupBy(first_check.via).agg(
        *(expr(aggregate).alias(name) for aggregate, name in agg_aliases.items())
    )
    joined = lookup(
        replace_nan_with_null(dataset[first_check.table]),
        child_aggs,
        {first_check.key: first_check.via},
    )
    predicates = {
        check.name: f"{quoted(check.column)} = {agg_aliases[check.aggregate]}"
        for check in checks
    }
    return _count_outcomes(joined, predicates)


def _count_outcomes(df: DataFrame, predicates: dict[str, str]) -> DataFrame:
    outcomes = df.selectExpr(
        *(f"{predicate} AS test_{i}" for i, predicate in enumerate(predicates.values()))
    )
    counts = [
        struct(
            lit(name).alias("name"),
            expr(f"count(test_{i}) AS tested_rows"),
            expr(f"count_if(NOT test_{i}) AS violations"),
        )
        for i, name in enumerate(predicates)
    ]
    return outcomes.agg(array(*counts).alias("counts")).select(inline("counts"))
