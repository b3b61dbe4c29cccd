"""Infer data quality rules from dirty tables.

``columns`` profiles each column, ``candidates`` generates plausible rules from those statistics,
and ``trials`` evaluates each rule on the full tables. A rule that holds for far more rows than
expected by chance is suggested as a check, and the rows that violate it are treated as errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from tablemend.dataset import Dataset
from tablemend.operators.check_settings import check_to_json
from tablemend.operators.joins import lookup
from tablemend.operators.suggestions.candidates import (
    infer_foreign_keys,
    generate_candidate_rules,
)
from tablemend.operators.suggestions.columns import describe_columns
from tablemend.operators.suggestions.trials import measure
from tablemend.session import run_together
from tablemend.sources.literals import create_literal_df

_LABEL_SCHEMA = "name string, kind string, table_name string, rule string, chance double, check string"


def suggest_checks(
    spark: SparkSession, dataset: Dataset, min_strength: float = 0.6
) -> DataFrame:
    """Suggest data quality checks for a dataset. Primary key columns must be named ``id``.

    ``confidence`` is the fraction of tested rows that satisfy a rule. ``strength`` rescales it so
    that 0 is the pass rate expected by chance and 1 means every row passes (Cohen's kappa).
    ``check`` holds the JSON config from which ``check_settings`` builds a check that reports
    exactly the rule's violations.
    """
    column_stats, foreign_keys = run_together(
        spark,
        [lambda: describe_columns(spark, dataset), lambda: infer_foreign_keys(dataset)],
    )
    candidates = generate_candidate_rules(column_stats, foreign_keys)
    labels = [
        (check.name, kind, check.table, rule, baseline, check_to_json(check))
        for kind, rule, check, baseline in candidates
    ]
    metrics = measure(spark, dataset, [candidate.check for candidate in candidates])
    return (
        lookup(create_literal_df(spark, labels, _LABEL_SCHEMA), metrics, ["name"])
        .withColumn("confidence", 1 - try_divide("violations", "tested_rows"))
        .withColumn("strength", expr("try_divide(confidence - chance, 1 - chance)"))
        .where(col("strength") >= min_strength)
        .selectExpr("* EXCEPT (chance, check)", "check")
    )
