"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from tablemend.functions.missing import null_to_zero
from tablemend.operators.joins import lookup
from tablemend.plans.deliveries.delivery import Delivery
from tablemend.session import run_together
from tablemend.sources.files import child
from tablemend.sources.schemas import CSV_NAMES, TABLES
from tablemend.sources.scratch import output_folder
from tablemend.sources.stored_table import StoredTable
from tablemend.streaming.runner import process_available_batches, read_stream

_RECORD_COUNTS = {
    "menu": "menus",
    "menu_page": "pages",
    "menu_item": "items",
    "dish": "dishes",
}


class CsvIngest:
    """Appends incoming files to the four menu tables. Rejected files go to ``quarantine`` in full.

    ``file_log`` has one row per file. It is written last, so any logged file is fully committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table_names = (*TABLES, "quarantine")
        self.tables = {
            name: StoredTable(spark, child(folder, name)) for name in table_names
        }
        self.file_log = StoredTable(spark, child(folder, "file_log"))

    def process(self, files: DataFrame, version: int) -> None:
        """Ingest one batch of files."""
        delivery = Delivery(files)
        rejected_files = lookup(
            files, delivery.refused_files(), ["folder", "file_name"]
        )
        outputs = delivery.fixed_tables().replace(quarantine=rejected_files)
        append_tasks = [
            partial(table.append, outputs[name], version)
            for name, table in self.tables.items()
        ]
        run_together(files.sparkSession, append_tasks)
        self.file_log.append(delivery.file_outcomes(), version)

    def folders(self) -> DataFrame:
        """Return the file counts, record counts and completion time of each folder."""
        loaded_count = count_if(isnull("refusal"))
        record_counts = (
            null_to_zero(
                F.sum(when(col("file_name") == CSV_NAMES[table], col("records")))
            )
            for table in _RECORD_COUNTS
        )
        return (
            self.file_log.read()
            .groupBy("folder")
            .agg(
                loaded_count.cast("int").alias("files_loaded"),
                F.count("refusal").cast("int").alias("files_refused"),
                *(
                    count.alias(name)
                    for count, name in zip(record_counts, _RECORD_COUNTS.values())
                ),
                when(loaded_count == len(TABLES), F.max("received_at")).alias(
                    "completed_at"
                ),
            )
        )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest CSV files into four stored tables as they arrive, and track folder completion."""
    folder = output_folder(spark, data_dir, output_dir)
    ingest = CsvIngest(spark, folder)
    process_available_batches(
        read_stream(spark, data_dir, "csv_file", files_per_batch),
        ingest.process,
        folder,
    )
    return ingest.folders()
