"""Iterate the cleaning until it converges. It is not idempotent, so one pass may not be enough."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from tablemend.dataset import Dataset
from tablemend.operators import screened
from tablemend.operators.joins import lookup, find_duplicate_keys, union_all
from tablemend.plans.cleaning import steps
from tablemend.plans.cleaning.full_run import clean
from tablemend.plans.menus import BOUNDS, YEARS, with_bounds
from tablemend.sources.folders import load_dataset, write_csv_dataset
from tablemend.sources.literals import create_literal_df
from tablemend.sources.scratch import materialize, output_folder

# Columns compared between passes. Each row also stores their values from the previous two passes.
_COMPARED_COLUMNS = {"menu_item": ("price",), "dish": (*YEARS, *BOUNDS)}
_HISTORY_SUFFIXES = ("_one_ago", "_two_ago")

_REPORT_SCHEMA = (
    "round_no int, state string, items bigint, dishes bigint, "
    "prices_changed bigint, dishes_changed bigint"
)


class _IterationStats(NamedTuple):
    number: int
    state: str
    items: int
    dishes: int
    prices_changed: int
    dishes_changed: int


def clean_until_stable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_passes: int = 10,
) -> DataFrame:
    """Repeat the cleaning until the tables converge or start to cycle, and report on each pass.

    The tables of the last pass are written as CSV. Prices with inverted bounds oscillate between
    passes, so a dataset that has any ends as ``cycling`` instead of ``stable``.
    """
    output_path = output_folder(spark, data_dir, output_dir)
    first_pass = clean(_add_history_columns(load_dataset(spark, data_dir)))
    items = materialize(first_pass["menu_item"], "items")
    # Later passes treat items with the same dish and price identically, so track one row per group.
    price_groups = items.groupBy("dish_id", "price").agg(count("*").alias("rows"))
    data = first_pass.replace(
        menu_item=price_groups.withColumn("_first_price", col("price"))
    )

    report = [_assess_convergence(1, first_pass.replace(menu_item=items))]
    while report[-1].state == "changing" and len(report) < max_passes:
        data = _reapply_repairs(_add_history_columns(data))
        report.append(_assess_convergence(len(report) + 1, data, weight="rows"))

    data = data.replace(menu_item=_with_latest_prices(items, data["menu_item"]))
    write_csv_dataset(
        spark, data.transform(lambda df: df.drop(*_HISTORY_SUFFIXES)), output_path
    )
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def _with_latest_prices(items: DataFrame, price_groups: DataFrame) -> DataFrame:
    """Apply the final prices to first-pass items. Dishes with unchanged prices skip the join."""
    final_prices = price_groups.selectExpr(
        "dish_id", "_first_price", "price AS _last_price"
    )

    def update_prices(df: DataFrame) -> DataFrame:
        df = lookup(df, final_prices, {"dish_id": "dish_id", "price": "_first_price"})
        return df.withColumn("price", col("_last_price")).drop("_last_price")

    # A first-pass price maps to several final prices if its dish has conflicting rows.
    ambiguous_prices = find_duplicate_keys(final_prices, ["dish_id", "_first_price"])
    changed_prices = union_all(
        [
            final_prices.where("_first_price IS DISTINCT FROM _last_price"),
            ambiguous_prices,
        ]
    )
    return screened.transform_matching_rows(
        items, update_prices, (changed_prices, ["dish_id"])
    )


def _reapply_repairs(cleaned: Dataset) -> Dataset:
    """Run another cleaning pass on tables that have already been cleaned.

    Such tables have no orphans, duplicates or out-of-order timestamps, and every dish is still on
    all its pages, so its years do not change. Of the eight repairs, only the two price repairs
    can have an effect.
    """
    cleaned = cleaned.replace(
        dish=materialize(steps.fill_dish_price_bounds(cleaned), "dishes")
    )
    items = steps.prices_from_bounds(with_bounds(cleaned["menu_item"], cleaned))
    return cleaned.replace(menu_item=materialize(items, "prices"))


def _add_history_columns(data: Dataset) -> Dataset:
    tables = {}
    for table, columns in _COMPARED_COLUMNS.items():
        current = struct(*columns)
        previous = col("_one_ago") if "_one_ago" in data[table].columns else current
        tables[table] = data[table].withColumns(
            {"_one_ago": current, "_two_ago": previous}
        )
    return data.replace(**tables)


def _assess_convergence(
    iteration: int, data: Dataset, weight: str = "1"
) -> _IterationStats:
    """Compare a pass with the previous two. Each item row counts as ``weight`` items."""
    counts = union_all(
        [_count_changes(data, "menu_item", weight), _count_changes(data, "dish", "1")]
    )
    dishes, items = sorted(counts.fillna(0).collect())
    if iteration >= 2 and items.since_one_ago == dishes.since_one_ago == 0:
        state = "stable"
    elif iteration >= 3 and items.since_two_ago == dishes.since_two_ago == 0:
        state = "cycling"
    else:
        state = "changing"
    return _IterationStats(
        iteration,
        state,
        items.rows,
        dishes.rows,
        items.since_one_ago,
        dishes.since_one_ago,
    )


def _count_changes(data: Dataset, table: str, weight: str) -> DataFrame:
    current = f"struct({', '.join(_COMPARED_COLUMNS[table])})"
    return data[table].selectExpr(
        f"'{table}' AS table_name",
        f"sum({weight}) AS rows",
        *(
            f"sum(if({current} <=> {suffix}, 0, {weight})) AS since{suffix}"
            for suffix in _HISTORY_SUFFIXES
        ),
    )
