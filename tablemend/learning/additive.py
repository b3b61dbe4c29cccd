"""An additive model over categorical factors of any cardinality, fitted by backfitting.

A prediction is an intercept plus one effect per stage. Each stage is stored as a table with one
row per factor level, so training uses aggregations and scoring uses joins. Unlike a coefficient
vector, the model never has to fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, rint

from tablemend.functions.missing import null_to_zero
from tablemend.operators.joins import lookup
from tablemend.sources.folders import read_parquet, write_parquet
from tablemend.sources.literals import create_literal_df

# Pseudo-count of zero-residual rows added when computing a level's effect (its mean residual).
SHRINKAGE = 0.2

_SETTINGS_SCHEMA = "stage int, factor string, max_pull double, intercept double"


class Stage(NamedTuple):
    """One backfitting pass over a factor, with residuals clipped to ``[-max_pull, max_pull]``."""

    factor: str
    max_pull: float = float("inf")

    def pull(self, residual: Column) -> Column:
        """Return a row's contribution to its level's total: the clipped, quantized residual."""
        return quantize(
            least(greatest(residual, lit(-self.max_pull)), lit(self.max_pull))
        )


def quantize(value: Column) -> Column:
    """Round to a multiple of ``2**-16`` so that floating-point sums are order-independent."""
    return rint(value * 2.0**16) / 2.0**16


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Each ``effects`` table has the columns ``level``, ``total`` and ``rows``."""

    intercept: float | None
    stages: Sequence[Stage]
    effects: Sequence[DataFrame]

    @staticmethod
    def train(
        df: DataFrame, target_col: str, stages: Sequence[Stage], model_dir: str
    ) -> None:
        """Fit each stage on the residuals of the previous stages and save the model."""
        intercept = df.agg(avg(quantize(col(target_col)))).first()[0]
        df = df.withColumn("_residual", col(target_col) - lit(intercept))
        for index, stage in enumerate(stages):
            effects = df.groupBy(col(stage.factor).alias("level")).agg(
                F.sum(stage.pull(col("_residual"))).alias("total"),
                count("*").alias("rows"),
            )
            effects = write_parquet(effects, model_dir, f"stage_{index}")
            df = lookup(df, effects, {stage.factor: "level"})
            residual = col("_residual") - _effect()
            df = df.withColumn("_residual", residual).drop("total", "rows")
        settings = [(index, *stage, intercept) for index, stage in enumerate(stages)]
        write_parquet(
            create_literal_df(df.sparkSession, settings, _SETTINGS_SCHEMA),
            model_dir,
            "stages",
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> AdditiveModel:
        """Load the model that ``train`` saved to ``model_dir``."""
        settings = sorted(read_parquet(spark, model_dir, "stages").collect())
        return cls(
            settings[0].intercept,
            [Stage(row.factor, row.max_pull) for row in settings],
            [read_parquet(spark, model_dir, f"stage_{row.stage}") for row in settings],
        )

    def predict(self, df: DataFrame, pred_col: str) -> DataFrame:
        """Add predictions as ``pred_col``. They are null if the training set was empty."""
        df = df.withColumn(pred_col, lit(self.intercept).cast("double"))
        for stage, effects in zip(self.stages, self.effects):
            df = lookup(df, effects, {stage.factor: "level"}, "left")
            df = df.withColumn(pred_col, col(pred_col) + null_to_zero(_effect())).drop(
                "total", "rows"
            )
        return df

    def predict_from_others(
        self, df: DataFrame, target_col: str, pred_col: str
    ) -> DataFrame:
        """Score training rows with leave-one-out effects that exclude each row's own contribution.

        Also adds ``<factor>_peers`` for each factor: the number of other rows with the same level.
        """
        intercept = lit(self.intercept).cast("double")
        df = df.withColumns(
            {pred_col: intercept, "_residual": col(target_col) - intercept}
        )
        residual = col("_residual")
        peer_count = col("rows") - 1
        for stage, effects in zip(self.stages, self.effects):
            loo_effect = (col("total") - stage.pull(residual)) / (
                peer_count + SHRINKAGE
            )
            updates = {
                pred_col: col(pred_col) + loo_effect,
                "_residual": residual - _effect(),
                f"{stage.factor}_peers": peer_count,
            }
            df = lookup(df, effects, {stage.factor: "level"})
            df = df.withColumns(updates).drop("total", "rows")
        return df.drop("_residual")


def _effect() -> Column:
    return col("total") / (col("rows") + SHRINKAGE)
