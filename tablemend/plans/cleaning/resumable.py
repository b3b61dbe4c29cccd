"""Cleaning pipeline that checkpoints every step, so a restart resumes where the last run stopped."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tablemend.dataset import Dataset
from tablemend.functions.names import quoted
from tablemend.operators.joins import union_all
from tablemend.plans.cleaning.steps import STEPS, Step, repair_item_prices
from tablemend.sources.files import child
from tablemend.sources.folders import load_dataset, write_csv_dataset
from tablemend.sources.scratch import output_folder
from tablemend.sources.stored_table import StoredTable


def fingerprint(data: Dataset) -> str:
    """Hash the tables' schemas and rows, independently of row order and file layout."""
    checksum_dfs = []
    for table, df in data.items():
        # Hash functions skip nulls, so also hash a null indicator for each column.
        hash_args = ", ".join(
            f"{quoted(name)}, isnull({quoted(name)})" for name in df.columns
        )
        row_hash = f"CAST(xxhash64({hash_args}) AS DECIMAL(28, 0))"
        checksum_dfs.append(
            df.selectExpr(
                f"'{table}' AS name", "count(*) AS n", f"sum({row_hash}) AS h"
            )
        )
    checksums = sorted(tuple(row) for row in union_all(checksum_dfs).collect())
    schemas = sorted((table, df.dtypes) for table, df in data.items())
    return hashlib.sha256(repr((schemas, checksums)).encode()).hexdigest()[:32]


def _result_table(spark: SparkSession, checkpoint_dir: str, step: Step) -> StoredTable:
    # Price repair shuffles items by dish. Re-sorting by id improves compression, in later steps too.
    sort_col = "id" if step.repair is repair_item_prices else None
    return StoredTable(
        spark, child(checkpoint_dir, f"{step.number}_{step.name}"), sorted_by=sort_col
    )


class ResumableCleaning:
    """Runs the eight repair steps on ``data``, checkpointing each result under ``state_dir``.

    Checkpoints are keyed by the input's fingerprint, so they are never reused for another input.
    A checkpoint's version is the number of the run that computed it.
    """

    def __init__(self, spark: SparkSession, data: Dataset, state_dir: str):
        self.data = data
        checkpoint_dir = child(state_dir, fingerprint(data))
        self.results = {
            step: _result_table(spark, checkpoint_dir, step) for step in STEPS
        }

    def run(self, last_step: int = len(STEPS)) -> Dataset:
        """Run the steps through ``last_step``, reusing existing checkpoints, and return the dataset."""
        run_no = (
            max(0, *(checkpoint.version for checkpoint in self.results.values())) + 1
        )
        data = self.data
        for step in STEPS[:last_step]:
            checkpoint = self.results[step]
            if not checkpoint.exists():
                checkpoint.replace(step.repair(data), version=run_no)
            data = data.replace(**{step.table: checkpoint.read})
        return data

    def progress(self) -> DataFrame:
        """Return one row per completed step, with its run number, row count and id range."""
        return union_all(
            self._summary(step) for step in STEPS if self.results[step].exists()
        )

    def _summary(self, step: Step) -> DataFrame:
        checkpoint = self.results[step]
        return checkpoint.read().select(
            lit(step.number).alias("step_no"),
            lit(step.name).alias("step_name"),
            lit(checkpoint.version).alias("run_no"),
            count("*").alias("rows_out"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )


def clean_resumably(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_step: int = len(STEPS),
) -> DataFrame:
    """Clean a dataset with a checkpoint after each step, and report which run computed each step.

    Steps already checkpointed in ``output_dir`` for the same input are skipped.
    The cleaned tables are written only if ``last_step`` is the final step.
    """
    if not 1 <= last_step <= len(STEPS):
        raise ValueError(
            f"last_step must lie between 1 and {len(STEPS)}, not {last_step}"
        )
    folder = output_folder(spark, data_dir, output_dir)
    pipeline = ResumableCleaning(
        spark, load_dataset(spark, data_dir), child(folder, "steps")
    )
    cleaned = pipeline.run(last_step)
    if last_step == len(STEPS):
        write_csv_dataset(spark, cleaned, folder)
    return pipeline.progress()


def resume_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 4,
) -> DataFrame:
    """Simulate recovery: stop ``clean_resumably`` after step ``stop_after``, then resume it."""
    folder = output_folder(spark, data_dir, output_dir)
    clean_resumably(spark, data_dir, folder, last_step=stop_after)
    return clean_resumably(spark, data_dir, folder)
