"""Reports that aggregate the five item checks by violation combination, menu and creation time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    substring,
    trunc,
    try_divide,
    when,
)

from tablemend.dataset import Dataset
from tablemend.functions.missing import any_of, null_to_zero, replace_nan_with_null
from tablemend.functions.sampling import is_sampled
from tablemend.functions.times import format_year_month
from tablemend.operators.joins import lookup, flag_matches
from tablemend.operators.order_statistics import rank_descending
from tablemend.operators.record_times import parse_times
from tablemend.plans.auditing.checks import DUPLICATE_KEYS, PRICE_BOUNDS, TIME_ORDER
from tablemend.plans.menus import BOUNDS, PAGE_DISH_KEY, distinct_rows
from tablemend.sources.folders import load_dataset, open_dataset
from tablemend.sources.schemas import TIMESTAMP_COLUMNS
from tablemend.sources.scratch import materialize

# Maps each item check to the report column that holds its violation count.
VIOLATION_COUNT_COLUMNS = {
    "duplicate_keys": "duplicate_items",
    "time_order": "time_items",
    "item_page_fk": "page_items",
    "item_dish_fk": "dish_items",
    "price_bounds": "price_items",
}
VIOLATION_FLAGS = tuple(VIOLATION_COUNT_COLUMNS)


def flag_parent_violations(items: DataFrame, data: Dataset) -> DataFrame:
    """Add the flags ``item_page_fk``, ``item_dish_fk`` and ``price_bounds`` to ``items``."""
    dishes = distinct_rows(data, "dish", *BOUNDS).withColumn("_has_dish", lit(True))
    joined = flag_matches(
        items, data["menu_page"], data.link("menu_page_id"), "_has_page"
    )
    joined = lookup(
        replace_nan_with_null(joined, "price"), dishes, data.link("dish_id"), "left"
    )
    has_dish = col("_has_dish").isNotNull()
    flags = {
        "item_page_fk": ~col("_has_page"),
        "item_dish_fk": ~has_dish,
        "price_bounds": has_dish & PRICE_BOUNDS.is_violated(),
    }
    return joined.withColumns(flags).drop("_has_page", "_has_dish", *BOUNDS)


def flag_item_violations(
    data: Dataset, item_filter: Column | None = None, strict: bool = True
) -> DataFrame:
    """Return the distinct items with a flag for every check in ``VIOLATION_FLAGS``.

    ``item_filter`` limits the items returned, but they are still checked against the full tables.
    If ``strict`` is false, a malformed timestamp is flagged as a violation instead of raising.
    """
    items = (
        data["menu_item"]
        if item_filter is None
        else data["menu_item"].where(item_filter)
    )
    out_of_order = TIME_ORDER.is_violated().alias("time_order")
    parsed_data = data.replace(menu_item=parse_times(items, TIMESTAMP_COLUMNS, strict))
    items = distinct_rows(
        parsed_data, "menu_item", *PAGE_DISH_KEY, "price", "created_at", out_of_order
    )
    duplicate_keys = DUPLICATE_KEYS.repeated_keys(data)
    items = flag_matches(
        items, duplicate_keys, data.key(*PAGE_DISH_KEY), "duplicate_keys"
    )
    return flag_parent_violations(items, data)


def violation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items for each combination of violations, including items with no violations."""
    flagged = flag_item_violations(open_dataset(spark, data_dir))
    combinations = flagged.groupBy(*VIOLATION_FLAGS).agg(count("*").alias("items"))
    # Five flags have at most 32 combinations, so they can be collected into one row with the total.
    collected = combinations.selectExpr(
        "collect_list(struct(*)) AS rows", "sum(items) AS total"
    )
    return collected.selectExpr("inline(rows)", "total").selectExpr(
        *VIOLATION_FLAGS, "items", "items / total AS share"
    )


def menu_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items with violations per menu, and rank the menus for re-transcription."""
    data = load_dataset(spark, data_dir)
    flags = [flag for flag in VIOLATION_FLAGS if flag != "item_page_fk"]
    per_page = (
        flag_item_violations(data)
        .groupBy("menu_page_id")
        .agg(*_violation_counts(flags))
    )
    count_columns = per_page.columns[1:]

    pages = distinct_rows(data, "menu_page", "menu_id")
    per_menu = (
        lookup(pages, per_page, {"id": "menu_page_id"}, "left")
        .groupBy("menu_id")
        .agg(
            count("*").alias("pages"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    menus = distinct_rows(data, "menu").withColumnRenamed("id", "menu_id")
    scores = lookup(menus, per_menu, ["menu_id"], "left").select(
        "menu_id",
        *(null_to_zero(name).alias(name) for name in ["pages", *count_columns]),
        try_divide("faulty_items", "items").alias("faulty_share"),
    )
    return rank_descending(materialize(scores, "scores"), "faulty_items", "review_rank")


def violation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item violations by creation month and year, to show when transcription errors arose."""
    flagged = flag_item_violations(open_dataset(spark, data_dir))
    per_month = flagged.groupBy(
        trunc(col("created_at").cast("date"), "month").alias("month")
    )
    per_month = per_month.agg(*_violation_counts(VIOLATION_FLAGS))
    count_columns = per_month.columns[1:]

    year_month = format_year_month("month")
    periods = when(year_month.isNull(), lit(["unknown", "all"])).otherwise(
        array(year_month, substring(year_month, 1, 4), lit("all"))
    )
    totals = (
        per_month.select(explode(periods).alias("period"), *count_columns)
        .groupBy("period")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return totals.withColumn("faulty_share", expr("faulty_items / items")).drop(
        "faulty_items"
    )


def sampled_audit(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate item violation rates from a deterministic sample, before running a full audit."""
    sample_filter = is_sampled(fraction, "id", seed=seed)
    flagged = flag_item_violations(
        open_dataset(spark, data_dir), sample_filter, strict=False
    )
    totals = flagged.agg(
        count("*").alias("sample_items"),
        *(count_if(flag).alias(flag) for flag in VIOLATION_FLAGS),
    )
    per_check = totals.unpivot(
        "sample_items", list(VIOLATION_FLAGS), "check_name", "sample_violations"
    )
    return per_check.select(
        "check_name",
        "sample_items",
        "sample_violations",
        try_divide("sample_violations", "sample_items").alias("estimated_share"),
    )


def _violation_counts(flags: list[str] | tuple[str, ...]) -> list[Column]:
    return [
        count("*").alias("items"),
        *(count_if(flag).alias(VIOLATION_COUNT_COLUMNS[flag]) for flag in flags),
        count_if(any_of(flags)).alias("faulty_items"),
    ]
