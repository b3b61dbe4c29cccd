"""Streaming jobs that validate each incoming row and route it to an output or quarantine table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tablemend.dataset import Dataset
from tablemend.functions.missing import is_not_true
from tablemend.operators.change_feeds import SETS_ROW
from tablemend.operators.joins import lookup, flag_matches
from tablemend.operators.record_times import (
    has_malformed_time,
    to_utc_instant,
    parse_times,
)
from tablemend.operators.repairs import enforce_column_ordering
from tablemend.plans.auditing.item_faults import flag_parent_violations
from tablemend.plans.cleaning.steps import prices_from_bounds
from tablemend.plans.menus import BOUNDS, distinct_rows, with_referenced_parents
from tablemend.session import run_together
from tablemend.sources.files import child
from tablemend.sources.folders import open_dataset
from tablemend.sources.schemas import TIMESTAMP_COLUMNS
from tablemend.sources.scratch import materialize, output_folder
from tablemend.sources.stored_table import StoredTable
from tablemend.streaming.runner import (
    process_available_batches,
    deduplicate_batch,
    read_stream,
)


class ItemValidator:
    """Validates item upserts against ``data`` and routes them to ``accepted`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, data: Dataset, folder: str):
        self.data = data
        self.accepted = StoredTable(
            spark, child(folder, "accepted"), sorted_by="change_id"
        )
        self.quarantine = StoredTable(
            spark, child(folder, "quarantine"), sorted_by="change_id"
        )

    def process(self, changes: DataFrame, version: int) -> None:
        """Validate one batch of item changes, skipping deletes, which have nothing to validate."""
        tables = (self.accepted, self.quarantine)
        upserts = deduplicate_batch(
            changes.where(SETS_ROW), "change_id", tables, version
        )
        created_at, updated_at = (
            to_utc_instant(upserts, name) for name in TIMESTAMP_COLUMNS
        )
        verdict = (
            when(has_malformed_time(upserts, TIMESTAMP_COLUMNS), "bad_time")
            .when(is_not_true(created_at <= updated_at), "time_order")
            .when(col("item_page_fk"), "item_page_fk")
            .when(col("item_dish_fk"), "item_dish_fk")
            .when(col("price_bounds"), "price_bounds")
            .otherwise("ok")
        )
        classified = flag_parent_violations(
            upserts, with_referenced_parents(changes, self.data)
        )
        classified = materialize(
            classified.select(*upserts.columns, verdict.alias("verdict")), "batch"
        )
        outputs = (
            classified.where("verdict = 'ok'").drop("verdict"),
            classified.where("verdict != 'ok'"),
        )
        _append_each(tables, outputs, version)

    def verdicts(self) -> DataFrame:
        """Return the validation result of every upsert processed so far."""
        accepted = self.accepted.read().withColumn("verdict", lit("ok"))
        return accepted.unionByName(self.quarantine.read()).select(
            "change_id", "id", "verdict"
        )


class ItemRepairer:
    """Applies the item repairs that depend only on the row itself and its parents in ``data``."""

    def __init__(self, spark: SparkSession, data: Dataset, folder: str):
        self.data = data
        self.repaired = StoredTable(
            spark, child(folder, "repaired_items"), sorted_by="id"
        )
        self.quarantine = StoredTable(
            spark, child(folder, "quarantine"), sorted_by="id"
        )

    def process(self, items: DataFrame, version: int) -> None:
        """Repair one batch of items, and quarantine those that cannot be repaired."""
        tables = (self.repaired, self.quarantine)
        data = with_referenced_parents(items, self.data)
        pages = distinct_rows(data, "menu_page", "menu_id")
        pages = flag_matches(pages, data["menu"], {"menu_id": "id"}, "has_menu")
        dishes = distinct_rows(data, "dish", *BOUNDS).withColumn("has_dish", lit(True))
        joined = deduplicate_batch(items, "id", tables, version)
        joined = lookup(joined, pages.drop("menu_id"), {"menu_page_id": "id"}, "left")
        joined = lookup(joined, dishes, {"dish_id": "id"}, "left")
        rejection_reason = (
            when(has_malformed_time(items, TIMESTAMP_COLUMNS), "bad_time")
            .when(isnull("has_menu"), "item_page_fk")
            .when(~col("has_menu"), "page_menu_fk")
            .when(isnull("has_dish"), "item_dish_fk")
            .when(coalesce("price", *BOUNDS).isNull(), "no_price")
        )
        classified = joined.select(
            *items.columns, *BOUNDS, rejection_reason.alias("reason")
        )
        classified = materialize(classified, "batch")
        repairable = parse_times(
            classified.where("reason IS NULL"), TIMESTAMP_COLUMNS, strict=False
        )
        outputs = (
            prices_from_bounds(
                enforce_column_ordering(repairable, *TIMESTAMP_COLUMNS)
            ).drop("reason"),
            classified.where("reason IS NOT NULL").drop(*BOUNDS),
        )
        _append_each(tables, outputs, version)


def stream_validate_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate each incoming item upsert against the stored pages and dishes, and route it."""
    folder = output_folder(spark, data_dir, output_dir)
    validator = ItemValidator(spark, open_dataset(spark, data_dir), folder)
    changes = read_stream(spark, data_dir, "menu_item_change", files_per_batch)
    process_available_batches(changes, validator.process, folder)
    return validator.verdicts()


def stream_repair_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Repair the timestamps and prices of incoming items, and quarantine unrepairable rows."""
    folder = output_folder(spark, data_dir, output_dir)
    repairer = ItemRepairer(spark, open_dataset(spark, data_dir), folder)
    process_available_batches(
        read_stream(spark, data_dir, "menu_item", files_per_batch),
        repairer.process,
        folder,
    )
    return repairer.repaired.read()


def _append_each(
    tables: tuple[StoredTable, ...], outputs: tuple[DataFrame, ...], version: int
) -> None:
    append_tasks = [
        partial(table.append, df, version) for table, df in zip(tables, outputs)
    ]
    run_together(outputs[0].sparkSession, append_tasks)
