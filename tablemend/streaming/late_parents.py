"""Foreign key validation across two change feeds, where a parent may arrive after its child."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablemend.operators.joins import lookup, union_all, unmatched
from tablemend.sources.files import child
from tablemend.sources.folders import read_table
from tablemend.sources.scratch import output_folder
from tablemend.sources.stored_table import StoredTable
from tablemend.streaming.runner import (
    process_available_batches,
    upsert_aggregates,
    read_stream,
)

_ITEM_COLUMNS = ("change_id", "id", "dish_id", "changed_at")

_STATUS = """
    CASE
        WHEN dish_inserted_at IS NULL THEN 'orphan'
        WHEN dish_inserted_at > changed_at THEN 'parent_late'
        ELSE 'parent_first'
    END
"""


def union_inserts(item_changes: DataFrame, dish_changes: DataFrame) -> DataFrame:
    """Union the inserts from both feeds into one stream, with ``is_dish`` marking the source."""
    items = item_changes.where("op = 'insert' AND dish_id IS NOT NULL")
    dishes = dish_changes.where("op = 'insert'")
    return union_all(
        [
            items.selectExpr(*_ITEM_COLUMNS, "false AS is_dish"),
            dishes.selectExpr("id AS dish_id", "changed_at", "true AS is_dish"),
        ]
    )


class LateParentTracker:
    """Allows ``grace_minutes`` for a new item's dish to be inserted if it is not in ``dishes``.

    An item whose dish has not arrived is stored as an orphan, and is re-evaluated whenever an
    insert for that dish arrives, however late it is delivered.
    """

    def __init__(
        self,
        spark: SparkSession,
        dishes: DataFrame,
        folder: str,
        grace_minutes: int = 60,
    ):
        self.dishes = dishes
        self.grace_minutes = grace_minutes
        self.first_inserts = StoredTable(
            spark, child(folder, "dish_inserts"), keys=["dish_id"]
        )
        self.verdicts = StoredTable(
            spark, child(folder, "verdicts"), keys=["change_id"]
        )

    def process(self, inserts: DataFrame, version: int) -> None:
        """Process one batch from ``union_inserts``."""
        new_dishes = inserts.where("is_dish").selectExpr(
            "dish_id", "changed_at AS inserted_at"
        )
        upsert_aggregates(self.first_inserts, new_dishes, self._earliest, version)

        items = unmatched(
            inserts.where("NOT is_dish").distinct(), self.dishes, {"dish_id": "id"}
        )
        if self.verdicts.exists(before=version):
            items_to_recheck = self.verdicts.read(
                before=version, only=new_dishes.select("dish_id")
            )
            items = union_all([items, items_to_recheck])
        items = items.select(*_ITEM_COLUMNS).distinct()

        within_grace = (
            f"inserted_at <= changed_at + INTERVAL {self.grace_minutes:d} MINUTES"
        )
        classified = (
            lookup(items, self.first_inserts.read(), ["dish_id"], "left")
            .selectExpr(
                *_ITEM_COLUMNS,
                f"if({within_grace}, inserted_at, NULL) AS dish_inserted_at",
            )
            .withColumn("status", expr(_STATUS))
        )
        self.verdicts.upsert(classified, version=version)

    @staticmethod
    def _earliest(dishes: DataFrame) -> DataFrame:
        return dishes.groupBy("dish_id").agg(F.min("inserted_at").alias("inserted_at"))


def stream_late_parents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag new items as orphans if their dish is still missing after a one-hour grace period."""
    folder = output_folder(spark, data_dir, output_dir)
    tracker = LateParentTracker(spark, read_table(spark, data_dir, "dish"), folder)
    inserts = union_inserts(
        read_stream(spark, data_dir, "menu_item_change", files_per_batch),
        read_stream(spark, data_dir, "dish_change", files_per_batch),
    )
    process_available_batches(inserts, tracker.process, folder)
    return tracker.verdicts.read()
