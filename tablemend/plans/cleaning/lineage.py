"""Row-level lineage: which cleaning steps change or drop each row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    element_at,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    year,
)

from tablemend.dataset import Dataset
from tablemend.functions.missing import (
    any_of,
    is_distinct_from,
    null_to_zero,
    replace_nan_with_null,
)
from tablemend.operators.copies import deduplicate_with_counts
from tablemend.operators.edits import is_changed, remember_given
from tablemend.operators.extents import as_span, merge_spans
from tablemend.operators.joins import lookup, flag_matches, union_all
from tablemend.operators.record_times import parse_times
from tablemend.operators.repairs import (
    enforce_column_ordering,
    impute_and_clamp,
    recency_order,
)
from tablemend.plans.cleaning.steps import STEPS
from tablemend.plans.menus import (
    BOUNDS,
    ITEM_PRICES,
    MENU_DATES,
    PAGE_DISH_KEY,
    YEARS,
    page_dates,
)
from tablemend.sources.folders import load_dataset
from tablemend.sources.literals import create_literal_df
from tablemend.sources.schemas import TIMESTAMP_COLUMNS
from tablemend.sources.scratch import materialize, materialize_all

# The step that removes each table's duplicate rows. Pages are never deduplicated.
_DEDUP_STEP_BY_TABLE = {"dish": 4, "menu_item": 6, "menu_page": len(STEPS) + 1}


def trace_row_lineage(data: Dataset) -> DataFrame:
    """Return the lineage of every distinct page, item and dish. Each id must identify one distinct row.

    Columns: ``table_name``, ``id``, ``copies`` (input row count), ``dropped_in`` (a step number,
    or null) and ``changed_in`` (an array of step numbers). Rows are flagged instead of dropped,
    so one run replaces the eight joins needed to diff each step's input and output.
    """
    pages = _with_duplicate_counts(data["menu_page"], "menu_id")
    pages = flag_matches(pages, data["menu"], {"menu_id": "id"}, "has_menu")
    page_lineage = pages.select(
        *_lineage_columns("menu_page", drops={2: ~col("has_menu")}, changes={})
    )
    items = materialize(_items_with_menu_dates(data), "placed_items")
    dish_lineage, latest_ids = materialize_all(
        _trace_dish_lineage(data["dish"], items), _winners(items)
    )
    item_lineage = _trace_item_lineage(
        items, latest_ids, kept_dishes=dish_lineage.where("dropped_in IS NULL")
    )
    return union_all([page_lineage, dish_lineage.drop(*BOUNDS), item_lineage])


def step_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each step's dependencies and its input, output, dropped and changed row counts."""
    lineage = trace_row_lineage(load_dataset(spark, data_dir))
    outcome_counts = lineage.groupBy("table_name", "dropped_in", "changed_in").agg(
        count("*").alias("ids"), F.sum("copies").alias("copies")
    )

    def count_rows_after(step_no: Column) -> Column:
        is_retained = col("dropped_in").isNull() | (col("dropped_in") > step_no)
        row_count = when(step_no < col("copies_removed_in"), col("copies")).otherwise(
            col("ids")
        )
        return null_to_zero(F.sum(when(is_retained, row_count)))

    step_no = col("step_no")
    changed_count = when(array_contains("changed_in", step_no), col("ids"))
    return (
        lookup(_build_step_table(spark), outcome_counts, ["table_name"], "left")
        .groupBy("step_no", "step_name", "table_name", "depends_on")
        .agg(
            count_rows_after(step_no - 1).alias("rows_in"),
            count_rows_after(step_no).alias("rows_out"),
            (count_rows_after(step_no - 1) - count_rows_after(step_no)).alias(
                "rows_dropped"
            ),
            null_to_zero(F.sum(changed_count)).alias("rows_changed"),
        )
    )


def row_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cleaning steps changed or dropped each affected row."""
    lineage = trace_row_lineage(load_dataset(spark, data_dir))
    row_steps = lineage.selectExpr(
        "*", "explode(array_append(changed_in, dropped_in)) AS step_no"
    )
    return row_steps.where("step_no IS NOT NULL").select(
        "step_no",
        element_at(lit([step.name for step in STEPS]), col("step_no")).alias(
            "step_name"
        ),
        "table_name",
        "id",
        expr("if(step_no = dropped_in, 'dropped', 'changed') AS action"),
    )


def _with_duplicate_counts(df: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_with_counts(
        replace_nan_with_null(df.select("id", *columns)), "copies"
    )


def _lineage_columns(
    table: str, drops: Mapping[int, Column], changes: Mapping[int, Column]
) -> list[Column]:
    """Build the ``trace_row_lineage`` columns from each step's drop and change conditions."""
    dropped_in = coalesce(
        *(when(condition, step_no) for step_no, condition in drops.items())
    )
    changed_in = [
        when(condition & (dropped_in.isNull() | (dropped_in > step_no)), step_no)
        for step_no, condition in changes.items()
    ]
    return [
        lit(table).alias("table_name"),
        col("id"),
        col("copies"),
        dropped_in.alias("dropped_in"),
        array_compact(array(*changed_in).cast("array<int>")).alias("changed_in"),
    ]


def _items_with_menu_dates(data: Dataset) -> DataFrame:
    """Return distinct items with their menu dates and flags for the effects of steps 1-3."""
    items = remember_given(
        parse_times(data["menu_item"], TIMESTAMP_COLUMNS), ["updated_at"]
    )
    items = enforce_column_ordering(items, *TIMESTAMP_COLUMNS).withColumn(
        "new_time", is_changed("updated_at")
    )
    items = _with_duplicate_counts(
        items, *PAGE_DISH_KEY, "price", "updated_at", "new_time"
    )
    pages = page_dates(data).select("id", *MENU_DATES, lit(True).alias("has_page"))
    return lookup(items, pages, {"menu_page_id": "id"}, "left").fillna(
        {"has_page": False}
    )


def _trace_dish_lineage(dishes: DataFrame, items: DataFrame) -> DataFrame:
    """Return each dish's lineage columns and filled price bounds."""
    item_ranges = as_span(
        items.where("has_page AND dish_id IS NOT NULL"), "price", ITEM_PRICES
    )
    dish_ranges = merge_spans(item_ranges, ["dish_id"], MENU_DATES, ITEM_PRICES)
    dishes = lookup(
        _with_duplicate_counts(dishes, *YEARS, *BOUNDS),
        dish_ranges,
        {"id": "dish_id"},
        "left",
    )
    years = {name: year(date_col) for name, date_col in zip(YEARS, MENU_DATES)}
    bounds = {
        name: coalesce(name, observed_col)
        for name, observed_col in zip(BOUNDS, ITEM_PRICES)
    }
    lineage_cols = _lineage_columns(
        "dish",
        drops={4: isnull(MENU_DATES.low), 5: coalesce(*bounds.values()).isNull()},
        changes={
            4: any_of(is_distinct_from(name, value) for name, value in years.items()),
            5: any_of(is_distinct_from(name, value) for name, value in bounds.items()),
        },
    )
    return dishes.select(
        *lineage_cols, *(value.alias(name) for name, value in bounds.items())
    )


def _winners(items: DataFrame) -> DataFrame:
    """Return the latest item id and latest priced item id for the few duplicated (page, dish) keys."""
    # Items in a group share a dish, so either all of their missing prices are imputed or none are.
    # Computing the latest item for both cases avoids joining to the dishes before aggregating.
    order = recency_order("updated_at", "id")
    grouped = items.where("has_page").groupBy(*PAGE_DISH_KEY)
    latest_ids = grouped.agg(
        count("*").alias("rivals"),
        max_by("id", order).alias("latest"),
        max_by("id", when(isnotnull("price"), order)).alias("latest_priced"),
    )
    return latest_ids.where("rivals > 1").drop("rivals")


def _trace_item_lineage(
    items: DataFrame, latest_ids: DataFrame, kept_dishes: DataFrame
) -> DataFrame:
    items = lookup(items, latest_ids, PAGE_DISH_KEY, "left")
    items = lookup(items, kept_dishes.select("id", *BOUNDS), {"dish_id": "id"}, "left")
    items = impute_and_clamp(remember_given(items, ["price"]), "price", BOUNDS)
    has_dish = coalesce(*BOUNDS).isNotNull()
    lineage_cols = _lineage_columns(
        "menu_item",
        drops={
            3: ~col("has_page"),
            6: isnull("price"),
            7: col("id")
            != when(has_dish, col("latest")).otherwise(col("latest_priced")),
            8: ~has_dish,
        },
        changes={1: col("new_time"), 6: is_changed("price")},
    )
    return items.select(*lineage_cols)


def _build_step_table(spark: SparkSession) -> DataFrame:
    rows = [
        (
            step.number,
            step.name,
            step.table,
            ",".join(map(str, step.depends_on)) or None,
            _DEDUP_STEP_BY_TABLE[step.table],
        )
        for step in STEPS
    ]
    base_schema = "step_no int, step_name string, table_name string, depends_on string"
    return create_literal_df(spark, rows, f"{base_schema}, copies_removed_in int")
