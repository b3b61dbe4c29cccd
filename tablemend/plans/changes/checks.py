"""Checks on change feeds and their impact on audit results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from tablemend.operators import screened
from tablemend.operators.as_of import as_of_join
from tablemend.operators.audit import compare_offenders
from tablemend.operators.change_feeds import SETS_ROW, misfit_changes
from tablemend.operators.joins import lookup, union_all
from tablemend.operators.record_times import parse_times
from tablemend.plans.auditing.checks import PRICE_BOUNDS, build_menu_checks
from tablemend.plans.auditing.reports import in_check_order
from tablemend.plans.changes.feeds import (
    apply_feeds,
    read_feed,
    read_feeds,
    set_aside_malformed,
)
from tablemend.plans.menus import BOUNDS, PAGE_DISH_KEY, distinct_rows
from tablemend.sources.folders import load_dataset, open_dataset
from tablemend.sources.schemas import TIMESTAMP_COLUMNS
from tablemend.sources.scratch import materialize


def check_change_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts of existing rows, and updates or deletes of missing rows, in all feeds."""
    data = open_dataset(spark, data_dir)
    feeds = read_feeds(spark, data_dir)

    def tag_with_table(table: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(lit(table).alias("table_name"), "id", *columns)

    existing_ids = union_all(tag_with_table(table, data[table]) for table in feeds)
    changes = union_all(
        tag_with_table(table, feed, "change_id", "op") for table, feed in feeds.items()
    )
    invalid_changes = misfit_changes(existing_ids, changes, ["table_name", "id"])
    return invalid_changes.select(
        "table_name", "change_id", "id", "problem", "previous_change_id"
    )


def check_price_bounds_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upserted item's price against its dish's bounds as of the time of the change."""
    upserts = read_feed(spark, data_dir, "menu_item").where(SETS_ROW)
    upserts = upserts.select(
        "change_id", "changed_at", "id", "dish_id", "price"
    ).distinct()
    dish_changes = read_feed(spark, data_dir, "dish").withColumnRenamed("id", "dish_id")
    dish_changes = dish_changes.select(
        "dish_id", "change_id", "changed_at", "op", *BOUNDS
    )
    upserts = as_of_join(
        upserts,
        dish_changes.distinct(),
        ["dish_id"],
        "changed_at",
        "change_id",
        "change",
    )

    snapshot_bounds = distinct_rows(open_dataset(spark, data_dir), "dish", *BOUNDS)
    snapshot_bounds = snapshot_bounds.select("id", struct(*BOUNDS).alias("exported"))
    effective_bounds = when(col("change").isNull(), col("exported")).when(
        expr(f"change.{SETS_ROW}"), struct(*(f"change.{bound}" for bound in BOUNDS))
    )
    status = when(isnull("dish"), "no_dish").when(expr(PRICE_BOUNDS.holds), "ok")
    return (
        lookup(upserts, snapshot_bounds, {"dish_id": "id"}, "left")
        .withColumns(
            {"dish": effective_bounds, "dish_change_id": col("change.change_id")}
        )
        .select(
            "change_id", "id", "dish_id", "price", "dish_change_id", "dish.*", "dish"
        )
        .withColumn("verdict", status.otherwise("violation"))
        .drop("dish")
    )


def audit_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that the feeds resolved, introduced and left unresolved, per check."""
    data = load_dataset(spark, data_dir)
    feeds, _ = set_aside_malformed(read_feeds(spark, data_dir))
    feeds = {
        **feeds,
        "menu_item": parse_times(feeds["menu_item"], TIMESTAMP_COLUMNS, strict=False),
    }

    # Materialize the items before and after applying the feeds, since six checks read each state.
    items = data["menu_item"].select("id", *PAGE_DISH_KEY, "price", *TIMESTAMP_COLUMNS)
    items = screened.distinct(parse_times(items, TIMESTAMP_COLUMNS), ["id"])
    before = data.replace(menu_item=materialize(items))
    after = apply_feeds(before, feeds)
    after = after.replace(menu_item=materialize(after["menu_item"]))
    return in_check_order(compare_offenders(before, after, build_menu_checks()))
