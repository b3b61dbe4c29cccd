"""Jobs that run a single repair on the input tables to preview its effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablemend.functions.bounds import (
    clamp,
    fill_missing_bounds,
    get_violated_bound,
    imputed,
)
from tablemend.operators.record_times import parse_times
from tablemend.operators.repairs import keep_latest
from tablemend.plans.cleaning import steps
from tablemend.plans.menus import BOUNDS, distinct_rows, with_bounds
from tablemend.sources.folders import load_dataset, open_dataset, read_parquet


def repair_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse item timestamps, and reset ``updated_at`` where it is null or before ``created_at``."""
    return steps.repair_time_order(open_dataset(spark, data_dir))


def drop_pages_without_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the pages whose menu exists."""
    return steps.drop_pages_without_menu(open_dataset(spark, data_dir))


def drop_items_without_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the items whose page exists and belongs to an existing menu."""
    data = open_dataset(spark, data_dir)
    pages = steps.drop_pages_without_menu(data)
    return steps.drop_items_without_page(data.replace(menu_page=pages))


def recompute_dish_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each dish's year range from its menus, and drop dishes with no dated menu."""
    return steps.recompute_dish_years(load_dataset(spark, data_dir))


def fill_dish_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dish bounds from item prices, and drop the dishes with no price at all."""
    return steps.fill_dish_price_bounds(open_dataset(spark, data_dir))


def repair_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and clamp item prices using dish bounds, and drop items that still have no price."""
    return steps.repair_item_prices(open_dataset(spark, data_dir))


def impute_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each item's missing price bounds and impute a missing price with their midpoint."""
    items = _items_with_bounds(spark, data_dir).dropna(
        how="all", subset=["price", *BOUNDS]
    )
    low, high = fill_missing_bounds("price", *BOUNDS)
    return items.select(
        "id",
        "dish_id",
        low.alias("low_bound"),
        high.alias("high_bound"),
        imputed("price", *BOUNDS).alias("price"),
        col("price").isNull().alias("imputed"),
    )


def clamp_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp out-of-range prices to their dish's bounds, and report which bound was violated."""
    return _items_with_bounds(spark, data_dir).select(
        "id",
        "dish_id",
        clamp("price", *BOUNDS).alias("price"),
        get_violated_bound("price", *BOUNDS).alias("moved_to"),
    )


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the most recently updated item for each dish on each page."""
    return steps.dedup_keep_latest(open_dataset(spark, data_dir))


def drop_items_without_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the items whose dish exists."""
    return steps.drop_items_without_dish(open_dataset(spark, data_dir))


def keep_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest row of an ``events`` table for each user and event type."""
    events = parse_times(read_parquet(spark, data_dir, "events"), ["ts"])
    events = events.select("user_id", "event_type", "event_id", "ts", "value", "props")
    return keep_latest(events, ["user_id", "event_type"], "ts", "event_id")


def _items_with_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    data = open_dataset(spark, data_dir)
    return with_bounds(distinct_rows(data, "menu_item", "dish_id", "price"), data)
