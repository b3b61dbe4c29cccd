"""Audit and clean each delivered folder independently within a single Spark job.

The folder is part of every key, so a large folder is distributed across the cluster like any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablemend.dataset import Dataset
from tablemend.operators import salted
from tablemend.operators.joins import lookup, unmatched
from tablemend.operators.record_times import parse_times
from tablemend.plans.auditing.counts import audit_menus
from tablemend.plans.cleaning.full_run import clean
from tablemend.plans.deliveries.delivery import SCOPE
from tablemend.plans.deliveries.loading import open_delivery
from tablemend.sources.folders import write_csv_dataset, write_parquet
from tablemend.sources.schemas import TIMESTAMP_COLUMNS
from tablemend.sources.scratch import output_folder


def audit_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven checks on each delivered folder. Invalid ones get a status and null counts."""
    delivery = open_delivery(spark, data_dir)
    folders = delivery.files.select(*SCOPE)
    report = audit_menus(_with_lenient_times(delivery.fixed_tables()), scopes=folders)
    return lookup(report, delivery.folder_status(), SCOPE).selectExpr(
        *SCOPE,
        "check_no",
        "check_name",
        "status",
        "if(status = 'ok', violations, NULL) AS violations",
    )


def clean_csv_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the delivered folders and write four CSV tables with a ``folder`` column.

    Invalid folders are skipped and listed in the ``set_aside`` table. Returns the items as written.
    """
    folder = output_folder(spark, data_dir, output_dir)
    delivery = open_delivery(spark, data_dir)
    invalid_folders = write_parquet(
        delivery.folder_status().where("status != 'ok'"), folder, "set_aside"
    )
    valid_data = delivery.fixed_tables().transform(
        lambda df: salted.unmatched(df, invalid_folders, SCOPE)
    )
    # Each row holds only its own file's undeclared columns. Spark cannot compare maps, so convert
    # them to arrays of entries.
    valid_data = _convert_extra_columns("map_entries", _with_lenient_times(valid_data))
    cleaned = _convert_extra_columns(
        "map_from_entries", clean(valid_data, ambiguous_ids=True)
    )
    headers = unmatched(delivery.records.where("record_no = 0"), invalid_folders, SCOPE)
    written = write_csv_dataset(
        spark, delivery.with_other_columns(cleaned, headers), folder
    )
    columns = (*SCOPE, "menu_page_id", "dish_id", "id", "price", *TIMESTAMP_COLUMNS)
    return written["menu_item"].select(*columns)


def _with_lenient_times(data: Dataset) -> Dataset:
    """Parse item timestamps without raising on malformed values.

    A malformed timestamp already shows in its folder's status and must not fail the other folders.
    """
    return data.replace(
        menu_item=parse_times(data["menu_item"], TIMESTAMP_COLUMNS, strict=False)
    )


def _convert_extra_columns(sql_function: str, data: Dataset) -> Dataset:
    converted = expr(f"{sql_function}(other_columns)")
    return data.transform(lambda df: df.withColumn("other_columns", converted))
