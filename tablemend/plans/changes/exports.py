"""Derive changes by diffing two full exports, for a source that has no change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from tablemend.dataset import Dataset
from tablemend.functions.missing import is_distinct_from
from tablemend.operators.joins import union_all
from tablemend.operators.synchronize import diff_rows
from tablemend.sources.files import require_distinct_dirs
from tablemend.sources.folders import load_dataset, write_parquet_dataset
from tablemend.sources.schemas import TABLES, cast_optional_columns
from tablemend.sources.scratch import output_folder


def diff_exports(
    spark: SparkSession, data_dir: str, other_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the inserts, updates and deletes from the export in ``data_dir`` to ``other_dir``.

    Writes one ``<table>_differences`` per table with ``id``, ``op``, the ``changed_columns`` of an
    update and the full ``new`` row, which is null for a delete. Duplicate rows count once, NaN is
    treated as null, strings are compared exactly, and a column missing from one export is null there.
    """
    folder = output_folder(spark, data_dir, output_dir)
    require_distinct_dirs(spark, other_dir, folder)
    old = load_dataset(spark, data_dir)
    new = load_dataset(spark, other_dir)
    differences = {
        f"{table}_differences": _differences(old[table], new[table]) for table in TABLES
    }
    written = write_parquet_dataset(spark, Dataset(differences), folder)
    return union_all(
        df.select(lit(table).alias("table_name"), "id", "op", "changed_columns")
        for table, df in zip(TABLES, written.values())
    )


def _differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df, new_df = cast_optional_columns(old_df), cast_optional_columns(new_df)
    schema_df = union_all([old_df, new_df]).limit(0)
    old_df, new_df = (union_all([schema_df, df]) for df in (old_df, new_df))
    changed_names = (
        when(is_distinct_from(col("old")[c], col("new")[c]), c)
        for c in schema_df.columns
    )
    changed_columns = when(col("action") == "update", concat_ws(",", *changed_names))
    return diff_rows(old_df, new_df, ["id"], with_copies=True).select(
        "id", col("action").alias("op"), changed_columns.alias("changed_columns"), "new"
    )
