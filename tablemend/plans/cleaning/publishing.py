"""Publish cleaned menus through a data quality gate that quarantines failing menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, year

from tablemend.dataset import Dataset
from tablemend.functions.dates import floor_to_decade, parse_iso_date
from tablemend.functions.missing import null_to_zero
from tablemend.operators import screened
from tablemend.operators.joins import lookup, matching
from tablemend.plans.auditing.checks import PRICE_BOUNDS, TIME_ORDER
from tablemend.plans.cleaning.full_run import clean
from tablemend.plans.menus import BOUNDS, PAGE_DISH_KEY, distinct_rows
from tablemend.sources.files import child
from tablemend.sources.folders import load_dataset
from tablemend.sources.schemas import TIMESTAMP_COLUMNS, pick
from tablemend.sources.scratch import materialize, output_folder
from tablemend.sources.stored_table import StoredTable


def gated_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, audit, and publish a denormalized listing of the menus whose items pass every check.

    The ``listing`` table is partitioned by decade. Items of failing menus are quarantined in its
    companion table ``held_items``. Both are committed atomically, so no item is ever in both, and
    a failed run leaves the previous versions in place. Returns the audit result for each menu.
    """
    folder = output_folder(spark, data_dir, output_dir)
    items = materialize(
        _denormalize_items(clean(load_dataset(spark, data_dir))), "flat_items"
    )
    audit_results = items.groupBy("menu_id", "decade").agg(
        count("*").alias("items"), count_if("blocking").alias("blocking_items")
    )
    audit_results = audit_results.withColumn("published", col("blocking_items") == 0)
    audit_results = materialize(audit_results, "verdicts")
    valid_menus = audit_results.where("published")
    blocked_menus = audit_results.where("NOT published")

    listing = StoredTable(spark, child(folder, "listing"))
    quarantine = {
        "held_items": _filter_items_by_menu(items, blocked_menus, valid_menus)
    }
    # Rebalance to write well-sized files for each decade and split oversized partitions.
    valid_items = (
        _filter_items_by_menu(items, valid_menus, blocked_menus)
        .drop("blocking")
        .hint("rebalance", "decade")
    )
    listing.replace(valid_items, partition_by=["decade"], companions=quarantine)

    published_counts = (
        listing.read().groupBy("menu_id").agg(count("*").alias("rows_published"))
    )
    audit_results = lookup(audit_results, published_counts, ["menu_id"], "left")
    return audit_results.withColumn("rows_published", null_to_zero("rows_published"))


def _filter_items_by_menu(
    items: DataFrame, included_menus: DataFrame, excluded_menus: DataFrame
) -> DataFrame:
    """Return the items of ``included_menus``. Every other menu must be in ``excluded_menus``.

    Only items that pass the key prefilters of both sets are shuffled.
    """
    join_keys = ["menu_id"]
    if not screened.is_shuffled_join(items, included_menus, join_keys):
        return matching(items, included_menus, join_keys)
    return screened.unmatched(
        screened.prefilter_by_keys(items, included_menus, join_keys),
        excluded_menus,
        join_keys,
    )


def _denormalize_items(cleaned: Dataset) -> DataFrame:
    """Join cleaned items to their page, menu and dish, and flag those that block publishing."""
    menus = distinct_rows(cleaned, "menu", parse_iso_date("date").alias("menu_date"))
    pages = pick(cleaned["menu_page"], "id", "menu_id", "page_number").distinct()
    dishes = pick(cleaned["dish"], "id", "name", *BOUNDS).withColumnRenamed(
        "name", "dish_name"
    )
    items = cleaned["menu_item"].select(
        "id", *PAGE_DISH_KEY, "price", *TIMESTAMP_COLUMNS
    )
    items = lookup(
        items, lookup(pages, menus, {"menu_id": "id"}), {"menu_page_id": "id"}
    )
    derived_cols = {
        "decade": floor_to_decade(year("menu_date")),
        "blocking": TIME_ORDER.is_violated() | PRICE_BOUNDS.is_violated(),
    }
    return (
        lookup(items, dishes, {"dish_id": "id"}).withColumns(derived_cols).drop(*BOUNDS)
    )
