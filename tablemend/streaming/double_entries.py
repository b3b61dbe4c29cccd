"""Sessionize items to detect a dish being re-entered on the same page within minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor

from tablemend.functions.missing import is_not_true
from tablemend.functions.times import epoch_seconds
from tablemend.operators.joins import unmatched
from tablemend.operators.record_times import parse_times
from tablemend.plans.menus import PAGE_DISH_KEY, order_report_columns
from tablemend.sources.files import child
from tablemend.sources.scratch import materialize, output_folder
from tablemend.sources.stored_table import StoredTable
from tablemend.streaming.runner import (
    process_available_batches,
    deduplicate_batch,
    read_stream,
)


class ItemSessionizer:
    """Groups items by page and dish into sessions with gaps of at most ``gap_seconds``.

    Sessions never expire, even single-item ones: a late item may extend a session or merge two.
    """

    COLUMNS = ("id", *PAGE_DISH_KEY, "created_at")

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 300):
        self.gap_seconds = gap_seconds
        self.counted = StoredTable(
            spark, child(folder, "counted_items"), sorted_by="id"
        )
        keys = [*PAGE_DISH_KEY, "started_at"]
        self.bursts = StoredTable(
            spark, child(folder, "bursts"), keys, sorted_by=PAGE_DISH_KEY[0]
        )

    def process(self, items: DataFrame, version: int) -> None:
        """Merge one batch of items into the stored sessions for their (page, dish) keys."""
        items = parse_times(items.select(*self.COLUMNS), ["created_at"], strict=False)
        items = materialize(
            deduplicate_batch(items, "id", [self.counted], version), "batch"
        )
        single_item_sessions = items.dropna().selectExpr(
            *PAGE_DISH_KEY,
            "created_at AS started_at",
            "created_at AS ended_at",
            "1 AS items",
            "id AS first_id",
        )
        # Items in the same gap-sized time bucket always share a session. Pre-aggregating them
        # leaves at most one row per key and bucket, however many items the key has.
        partial_sessions = _merged(
            single_item_sessions, floor(epoch_seconds("started_at") / self.gap_seconds)
        )

        if self.bursts.exists(before=version):
            existing = self.bursts.read(
                before=version, only=items.select(*PAGE_DISH_KEY)
            )
            sessions = materialize(
                self._chained(existing.unionByName(partial_sessions)), "bursts"
            )
            superseded = unmatched(existing, sessions, self.bursts.keys)
            self.bursts.upsert(sessions, deleted=superseded, version=version)
        else:
            self.bursts.replace(self._chained(partial_sessions), version)
        self.counted.append(items.select("id"), version)

    def double_entries(self) -> DataFrame:
        """Return the sessions with two or more items."""
        return order_report_columns(self.bursts.read().where("items > 1"))

    def _chained(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions of the same page and dish that overlap or are within ``gap_seconds``."""
        window = Window.partitionBy(*PAGE_DISH_KEY).orderBy("started_at", "first_id")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = expr(f"INTERVAL {self.gap_seconds:d} SECONDS")
        flagged = sessions.withColumn(
            "starts", is_not_true(col("started_at") <= max_previous_end + gap)
        )
        numbered = flagged.withColumn("burst_no", count_if("starts").over(window))
        return _merged(numbered, col("burst_no"))


def stream_double_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect duplicate submissions: a dish re-entered on the same page within five minutes."""
    folder = output_folder(spark, data_dir, output_dir)
    sessionizer = ItemSessionizer(spark, folder)
    items = read_stream(spark, data_dir, "menu_item", files_per_batch)
    process_available_batches(
        items.select(*sessionizer.COLUMNS), sessionizer.process, folder
    )
    return sessionizer.double_entries()


def _merged(sessions: DataFrame, group_key: Column) -> DataFrame:
    merged = sessions.groupBy(*PAGE_DISH_KEY, group_key.alias("_group")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("items").alias("items"),
        F.min("first_id").alias("first_id"),
    )
    return merged.drop("_group")
