"""Streaming aggregations that maintain one row per key: the latest record, min/max or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, max_by, struct, window, year

from tablemend.dataset import Dataset
from tablemend.operators.change_feeds import SETS_ROW
from tablemend.operators.extents import Span, merge_spans
from tablemend.operators.record_times import has_malformed_time, parse_times
from tablemend.operators.repairs import recency_order
from tablemend.plans.auditing.item_faults import flag_parent_violations
from tablemend.plans.menus import (
    ITEM_PRICES,
    MENU_DATES,
    PAGE_DISH_KEY,
    order_report_columns,
    item_observations,
    with_referenced_parents,
)
from tablemend.sources.files import child
from tablemend.sources.folders import open_dataset
from tablemend.sources.scratch import materialize, output_folder
from tablemend.sources.stored_table import StoredTable
from tablemend.streaming.runner import (
    process_available_batches,
    deduplicate_batch,
    upsert_aggregates,
    read_stream,
)


class LatestItemTracker:
    """Keeps the most recently updated item for each dish and page, and counts the rows seen."""

    COLUMNS = (*PAGE_DISH_KEY, "id", "price", "updated_at")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark,
            child(folder, "latest_items"),
            PAGE_DISH_KEY,
            sorted_by=PAGE_DISH_KEY[0],
        )
        self.quarantine = StoredTable(spark, child(folder, "quarantine"))

    def process(self, items: DataFrame, version: int) -> None:
        """Upsert the latest item per key from a micro-batch, quarantining malformed timestamps."""
        is_malformed = has_malformed_time(items, ["updated_at"])
        self.quarantine.append(items.where(is_malformed), version)
        valid_items = items.where(~is_malformed).select(*self.COLUMNS)
        valid_items = parse_times(valid_items, ["updated_at"], strict=False)
        upsert_aggregates(
            self.table,
            valid_items.withColumn("rows_seen", lit(1)),
            self._winners,
            version,
        )

    @staticmethod
    def _winners(candidates: DataFrame) -> DataFrame:
        item = struct("id", "price", "updated_at").alias("item")
        ranked = candidates.select(
            *PAGE_DISH_KEY,
            "rows_seen",
            item,
            recency_order("updated_at", "id").alias("rank"),
        )
        latest_per_key = ranked.groupBy(*PAGE_DISH_KEY).agg(
            max_by("item", "rank").alias("winner"),
            F.sum("rows_seen").alias("rows_seen"),
        )
        return latest_per_key.select(*PAGE_DISH_KEY, "winner.*", "rows_seen")


class DishExtentAggregator:
    """Maintains each dish's menu year and price ranges, looking up pages and menus in ``data``."""

    COLUMNS = (*PAGE_DISH_KEY, "price")
    YEARS = Span("first_year", "last_year")
    PRICES = Span("min_price", "max_price")

    def __init__(self, spark: SparkSession, data: Dataset, folder: str):
        self.data = data
        path = child(folder, "dish_extents")
        self.table = StoredTable(spark, path, keys=["dish_id"], sorted_by="dish_id")

    def process(self, items: DataFrame, version: int) -> None:
        """Merge a micro-batch of items into the stored ranges."""
        observations = item_observations(
            with_referenced_parents(items.where("dish_id IS NOT NULL"), self.data)
        )
        spans = observations.select(
            "dish_id",
            *(
                year(date_col).alias(bound)
                for bound, date_col in zip(self.YEARS, MENU_DATES)
            ),
            *(
                col(price_col).alias(bound)
                for bound, price_col in zip(self.PRICES, ITEM_PRICES)
            ),
        )
        upsert_aggregates(self.table, spans, self._widest, version)

    def _widest(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["dish_id"], self.YEARS, self.PRICES)


class OrphanRateAggregator:
    """Counts item upserts with foreign key violations in windows that slide by one hour."""

    COLUMNS = ("change_id", "op", "changed_at", "received_at", *PAGE_DISH_KEY, "price")

    # Maps each output column to the SQL predicate for the rows it counts.
    COUNTS = {
        "changes": "true",
        "page_orphans": "item_page_fk",
        "dish_orphans": "item_dish_fk",
        "orphans": "item_page_fk OR item_dish_fk",
        "late_changes": "received_at > changed_at + INTERVAL 1 HOUR",
    }

    def __init__(
        self, spark: SparkSession, data: Dataset, folder: str, window_hours: int = 6
    ):
        self.data = data
        self.window_hours = window_hours
        self.counted = StoredTable(
            spark, child(folder, "counted_changes"), sorted_by="change_id"
        )
        self.windows = StoredTable(
            spark, child(folder, "windows"), ["window_start", "window_end"]
        )

    def process(self, changes: DataFrame, version: int) -> None:
        """Add a micro-batch of changes to their event-time windows, however late they arrive."""
        upserts = changes.where(SETS_ROW).select(*self.COLUMNS)
        upserts = materialize(
            deduplicate_batch(upserts, "change_id", [self.counted], version), "batch"
        )
        # Pre-aggregate by hour to avoid replicating each row across all its sliding windows.
        hourly_counts = (
            flag_parent_violations(upserts, with_referenced_parents(upserts, self.data))
            .groupBy(window("changed_at", "1 hour").start.alias("hour"))
            .agg(
                *(
                    count_if(expr(predicate)).alias(name)
                    for name, predicate in self.COUNTS.items()
                )
            )
        )
        sliding_windows = hourly_counts.select(
            window("hour", f"{self.window_hours} hours", "1 hour"), *self.COUNTS
        )
        counts = sliding_windows.selectExpr(
            "window.start AS window_start", "window.end AS window_end", *self.COUNTS
        )
        upsert_aggregates(self.windows, counts, self._totals, version)
        self.counted.append(upserts.select("change_id"), version)

    def rates(self) -> DataFrame:
        """Return each stored window with its share of upserts violating either foreign key."""
        windows = self.windows.read().withColumn("orphans", expr("orphans / changes"))
        return windows.withColumnRenamed("orphans", "orphan_share")

    def _totals(self, counts: DataFrame) -> DataFrame:
        by_window = counts.groupBy(*self.windows.keys)
        return by_window.agg(*(F.sum(name).alias(name) for name in self.COUNTS))


def stream_keep_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the latest item per dish and page. Late-arriving items never overwrite newer ones."""
    folder = output_folder(spark, data_dir, output_dir)
    tracker = LatestItemTracker(spark, folder)
    items = read_stream(spark, data_dir, "menu_item", files_per_batch)
    process_available_batches(items, tracker.process, folder)
    return order_report_columns(tracker.table.read())


def stream_dish_extents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each dish's first and last year and lowest and highest price as items arrive."""
    folder = output_folder(spark, data_dir, output_dir)
    aggregator = DishExtentAggregator(spark, open_dataset(spark, data_dir), folder)
    items = read_stream(spark, data_dir, "menu_item", files_per_batch)
    process_available_batches(
        items.select(*aggregator.COLUMNS), aggregator.process, folder
    )
    return aggregator.table.read()


def stream_orphan_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the share of item upserts referencing a missing page or dish, in six-hour windows."""
    folder = output_folder(spark, data_dir, output_dir)
    aggregator = OrphanRateAggregator(spark, open_dataset(spark, data_dir), folder)
    changes = read_stream(spark, data_dir, "menu_item_change", files_per_batch)
    process_available_batches(
        changes.select(*aggregator.COLUMNS), aggregator.process, folder
    )
    return aggregator.rates()
