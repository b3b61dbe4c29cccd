"""Diagnostics for missing, unreferenced, duplicate and conflicting ids and foreign keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, lit, when

from tablemend.dataset import Dataset
from tablemend.functions.missing import is_distinct_from, is_not_true, null_to_zero
from tablemend.operators.checks import ForeignKey, Unique
from tablemend.operators.joins import lookup, flag_matches, union_all, unmatched
from tablemend.operators.membership import build_bloom_filter, filter_definitely_absent
from tablemend.operators.record_times import parse_times
from tablemend.operators.repairs import recency_order
from tablemend.operators.sequences import OrderedGroups, last_before
from tablemend.plans.auditing.checks import (
    FOREIGN_KEYS,
    ITEM_DISH_FK,
    ITEM_PAGE_FK,
    PAGE_MENU_FK,
)
from tablemend.plans.menus import PAGE_DISH_KEY, order_report_columns, distinct_rows
from tablemend.session import run_together
from tablemend.sources.folders import (
    load_dataset,
    open_dataset,
    read_table,
    write_parquet,
)
from tablemend.sources.schemas import pick
from tablemend.sources.scratch import output_folder


def missing_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing parent keys, with the number of items lost if their orphans are deleted."""
    data = load_dataset(spark, data_dir)
    items_per_page, items_per_dish = (
        _children(distinct_rows(data, "menu_item", key), key, items=lit(1))
        for key in PAGE_DISH_KEY
    )
    item_counts = items_per_page.select("missing_key", "items_lost")
    pages = lookup(
        distinct_rows(data, "menu_page", "menu_id"),
        item_counts,
        {"id": "missing_key"},
        "left",
    )
    referenced_keys = {
        PAGE_MENU_FK: _children(pages, "menu_id", items=null_to_zero("items_lost")),
        ITEM_PAGE_FK: items_per_page,
        ITEM_DISH_FK: items_per_dish,
    }
    return union_all(
        unmatched(keys, data[check.parent], {"missing_key": "id"}).select(
            lit(check.name).alias("check_name"), "*"
        )
        for check, keys in referenced_keys.items()
    )


def childless_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the menus, pages and dishes that have no items."""
    data = load_dataset(spark, data_dir)
    items = data["menu_item"]
    pages = distinct_rows(data, "menu_page", "menu_id")
    pages = flag_matches(pages, items, {"id": "menu_page_id"}, "used")
    menu_usage = pages.groupBy("menu_id").agg(bool_or("used").alias("used"))
    menus = lookup(distinct_rows(data, "menu"), menu_usage, {"id": "menu_id"}, "left")
    dishes = unmatched(distinct_rows(data, "dish"), items, {"id": "dish_id"})
    parents = {
        "menu": menus,
        "menu_page": pages,
        "dish": dishes.withColumn("used", lit(False)),
    }
    reason = (
        when(col("used").isNull(), "no_pages").otherwise("no_items").alias("reason")
    )
    return union_all(
        df.where(is_not_true(col("used"))).select(
            lit(table).alias("table_name"), "id", reason
        )
        for table, df in parents.items()
    )


def check_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids in each table. No other check covers id uniqueness."""
    data = load_dataset(spark, data_dir)
    return union_all(
        Unique("repeated_ids", table, ["id"])
        .repeated_keys(data)
        .select(lit(table).alias("table_name"), "id", col("violations").alias("copies"))
        for table in data
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which item deduplication would keep in each group, and whether a price is lost."""
    items = parse_times(open_dataset(spark, data_dir)["menu_item"], ["updated_at"])
    items = items.select("id", *PAGE_DISH_KEY, "price", "updated_at").distinct()
    per_price = items.groupBy(*PAGE_DISH_KEY, "price").agg(
        count("*").alias("items"),
        F.max(recency_order("updated_at", "id", "price")).alias("latest"),
    )
    groups = per_price.groupBy(*PAGE_DISH_KEY).agg(
        F.sum("items").alias("items"),
        count("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("latest").alias("kept"),
    )
    kept_price = col("kept.price")
    dedup_columns = {
        "kept_id": col("kept.id"),
        "kept_price": kept_price,
        "loses_price": is_distinct_from(kept_price, "min_price")
        | is_distinct_from(kept_price, "max_price"),
    }
    return order_report_columns(
        groups.where("items > 1").withColumns(dedup_columns).drop("kept")
    )


def check_page_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, duplicates and missing values in each menu's page numbers."""
    pages = pick(
        read_table(spark, data_dir, "menu_page"), "id", "menu_id", "page_number"
    )
    # Normalize null and non-positive page numbers to 0, meaning unnumbered.
    page_number = expr("greatest(page_number, 0) AS number")
    page_counts = pages.where("menu_id IS NOT NULL").groupBy("menu_id", page_number)
    page_counts = page_counts.agg(count_distinct("id").alias("pages"))
    page_counts = (
        OrderedGroups.of(page_counts, ["menu_id"], ["number"])
        .scan(previous=last_before("number"))
        .rows
    )
    findings_sql = """
        stack(
            3,
            number - 1 > coalesce(previous, 0), 'gap', coalesce(previous, 0) + 1, number - 1, 0L,
            number > 0 AND pages > 1, 'repeat', number, number, pages,
            number = 0, 'unnumbered', NULL, NULL, pages
        ) AS (found, problem, from_number, to_number, pages)
    """
    return page_counts.selectExpr("menu_id", findings_sql).where("found").drop("found")


def orphan_prescreen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen pages and items for orphans using persisted Bloom filters of the parent ids.

    A reported row is always an orphan. Bloom filter false positives hide about one missing key
    in 700.
    """
    data = load_dataset(spark, data_dir)
    folder = output_folder(spark, data_dir, output_dir)
    tasks = [partial(_prescreen, data, check, folder) for check in FOREIGN_KEYS]
    return union_all(run_together(spark, tasks)).distinct()


def _prescreen(data: Dataset, check: ForeignKey, folder: str) -> DataFrame:
    bloom_filter = build_bloom_filter(data[check.parent], check.parent_key)
    bloom_filter = write_parquet(bloom_filter, folder, f"{check.parent}_id_summary")
    children = data[check.table].select(
        lit(check.name).alias("check_name"),
        "id",
        col(check.column).alias("missing_key"),
    )
    return filter_definitely_absent(children, "missing_key", bloom_filter)


def _children(df: DataFrame, foreign_key: str, items: Column) -> DataFrame:
    """Return the child row count, lowest child id and sum of ``items`` per foreign key value."""
    return df.groupBy(col(foreign_key).alias("missing_key")).agg(
        count("*").alias("children"),
        F.min("id").alias("first_child_id"),
        F.sum(items).alias("items_lost"),
    )
