"""Dataset folders, which store each table as ``<table>.parquet`` or under its CSV name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablemend.dataset import Dataset
from tablemend.errors import MalformedCsvError
from tablemend.functions.missing import replace_nan_with_null
from tablemend.session import run_together, enable_skew_handling
from tablemend.sources import files
from tablemend.sources.csv_files import read_csv, write_csv
from tablemend.sources.literals import create_literal_df
from tablemend.sources.schemas import CSV_NAMES, DECLARED_COLUMNS, TABLES, to_ddl


def parquet_path(folder: str, table: str) -> str:
    """Return the Parquet path of a table in a dataset folder."""
    return files.child(folder, f"{table}.parquet")


def read_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table as stored, without normalization."""
    return spark.read.parquet(parquet_path(folder, table))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from Parquet, falling back to CSV, and replace NaN with null."""
    if _is_csv(spark, folder, table):
        return read_csv(
            spark, files.child(folder, CSV_NAMES[table]), DECLARED_COLUMNS[table]
        )
    return replace_nan_with_null(read_parquet(spark, folder, table))


def open_dataset(
    spark: SparkSession, folder: str, tables: Sequence[str] = TABLES
) -> Dataset:
    """Return a dataset that lazily loads the given tables, by default the four menu tables.

    In Parquet menu tables ``id`` is a non-null primary key. In CSV files it may be null.
    Also calls ``enable_skew_handling`` on the session, since the tables will be joined.
    """
    enable_skew_handling(spark)
    has_non_null_ids = all(
        table in CSV_NAMES and not _is_csv(spark, folder, table) for table in tables
    )
    loaders = {table: partial(read_table, spark, folder, table) for table in tables}
    return Dataset(loaders, filled_ids=has_non_null_ids)


def load_dataset(
    spark: SparkSession, folder: str, tables: Sequence[str] = TABLES
) -> Dataset:
    """Like ``open_dataset``, but open tables eagerly and concurrently, for jobs that read them all."""
    return _open_all(spark, open_dataset(spark, folder, tables))


def load_csv_folder(spark: SparkSession, folder: str) -> tuple[Dataset, dict[str, str]]:
    """Load the four menu tables from CSV and return them with the reason for each rejected file.

    A rejected file is loaded as an empty table.
    """
    tables, rejection_reasons = {}, {}
    for table, file_name in CSV_NAMES.items():
        try:
            tables[table] = read_csv(
                spark, files.child(folder, file_name), DECLARED_COLUMNS[table]
            )
        except MalformedCsvError as error:
            rejection_reasons[file_name] = error.reason
            tables[table] = create_literal_df(
                spark, [], to_ddl(DECLARED_COLUMNS[table])
            )
    return Dataset(tables), rejection_reasons


def write_parquet(
    rows: DataFrame, folder: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, fully replacing any existing one, and read it back."""
    path = parquet_path(folder, table)
    with files.replacing(rows.sparkSession, path) as target:
        writer = rows.write.option("compression", files.PARQUET_CODEC)
        writer.parquet(target, partitionBy=list(partition_by) or None)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_parquet_dataset(
    spark: SparkSession, dataset: Dataset, folder: str
) -> Dataset:
    """Write all tables as Parquet and read them back."""
    return _write_all(
        spark, dataset, lambda table, rows: write_parquet(rows, folder, table)
    )


def write_csv_dataset(
    spark: SparkSession,
    dataset: Dataset,
    folder: str,
    order_by: Mapping[str, Sequence[str]] | None = None,
) -> Dataset:
    """Write the menu tables under their CSV names and read them back."""

    def write_table(table: str, rows: DataFrame) -> DataFrame:
        path = files.child(folder, CSV_NAMES[table])
        return write_csv(rows, path, (order_by or {}).get(table, ()), dataset.scope)

    return _write_all(spark, dataset, write_table)


def _is_csv(spark: SparkSession, folder: str, table: str) -> bool:
    return table in CSV_NAMES and not files.exists(spark, parquet_path(folder, table))


def _open_all(spark: SparkSession, dataset: Dataset) -> Dataset:
    dfs = run_together(
        spark, [partial(dataset.__getitem__, table) for table in dataset]
    )
    return dataset.replace(**dict(zip(dataset, dfs)))


def _write_all(
    spark: SparkSession,
    dataset: Dataset,
    write_table: Callable[[str, DataFrame], DataFrame],
) -> Dataset:
    # Open all tables first, so that nothing is written if any of them is unreadable.
    tables = _open_all(spark, dataset)
    written_dfs = run_together(
        spark, [partial(write_table, *entry) for entry in tables.items()]
    )
    return dataset.replace(**dict(zip(dataset, written_dfs)))
