"""Recompute the stored menu and dish counts, which go stale when cleaning drops pages and items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablemend.dataset import Dataset
from tablemend.functions.missing import null_to_zero
from tablemend.operators.edits import changed_cells, forget_given, remember_given
from tablemend.operators.joins import lookup, union_all
from tablemend.plans.auditing.summaries import STORED_COUNTS, compute_actual_counts
from tablemend.plans.cleaning.full_run import clean
from tablemend.sources.folders import load_dataset, write_parquet_dataset
from tablemend.sources.schemas import optional_column
from tablemend.sources.scratch import materialize_all, output_folder


def clean_and_recount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a dataset and recompute the stored menu and dish counts from the remaining rows.

    Writes the four tables as Parquet, and returns the counts that were overwritten.
    """
    folder = output_folder(spark, data_dir, output_dir)
    cleaned = clean(load_dataset(spark, data_dir))
    child_tables = Dataset(
        {table: cleaned[table] for table in ("menu_page", "menu_item")}
    )
    cleaned = cleaned.replace(**write_parquet_dataset(spark, child_tables, folder))

    counts = compute_actual_counts(cleaned)
    recounted = materialize_all(
        *(
            _update_stored_counts(cleaned[table], counts[table], table)
            for table in counts
        )
    )
    write_parquet_dataset(
        spark, Dataset(dict(zip(counts, map(forget_given, recounted)))), folder
    )
    return union_all(map(changed_cells, recounted, counts))


def _update_stored_counts(
    df: DataFrame, actual_counts: DataFrame, table: str
) -> DataFrame:
    count_cols = STORED_COUNTS[table]
    typed = df.distinct().withColumns(
        {name: optional_column(df, name) for name in count_cols}
    )
    joined = lookup(remember_given(typed, count_cols), actual_counts, ["id"], "left")
    count_exprs = {name: null_to_zero(col("actual")[name]) for name in count_cols}
    return joined.withColumns(count_exprs).drop("actual")
