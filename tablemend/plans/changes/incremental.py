"""Incrementally update stored results from the change feeds, recomputing only affected rows.

Each job first stores its result for the base tables, unless it already exists in ``output_dir``.
The feeds may have grown since an earlier run, but the base tables must be the same.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablemend.dataset import Dataset
from tablemend.functions.missing import any_of, is_distinct_from
from tablemend.operators import salted, screened
from tablemend.operators.change_feeds import apply_changes
from tablemend.operators.joins import matching, union_all
from tablemend.operators.repairs import fill_span, overwrite_span
from tablemend.operators.synchronize import diff_rows, synchronize
from tablemend.plans.changes.evidence import MENU_YEARS, DishAggregateStore
from tablemend.plans.changes.feeds import (
    Feeds,
    Impact,
    apply_feeds,
    read_feeds,
    set_aside_malformed,
)
from tablemend.plans.cleaning.full_run import clean, clean_items
from tablemend.plans.cleaning.steps import drop_pages_without_menu
from tablemend.plans.menus import (
    BOUNDS,
    ITEM_PRICES,
    PAGE_DISH_KEY,
    YEARS,
    hide_other_columns,
    reveal_other_columns,
    with_referenced_parents,
)
from tablemend.session import run_together
from tablemend.sources.files import child
from tablemend.sources.folders import load_dataset, open_dataset, write_parquet
from tablemend.sources.schemas import TIMESTAMP_COLUMNS, TABLES
from tablemend.sources.scratch import materialize, materialize_all, output_folder
from tablemend.sources.stored_table import StoredTable

_REPORTED_ITEM_COLUMNS = ("menu_page_id", "dish_id", "price", *TIMESTAMP_COLUMNS)


def refresh_dish_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each dish's stored year range from the menu and item feeds, and return the changes.

    Ranges are derived from stored item counts per year, so they can shrink as well as grow.
    """
    output_path = output_folder(spark, data_dir, output_dir)
    data = open_dataset(spark, data_dir)
    feeds = read_feeds(spark, data_dir, ["menu", "menu_item"])
    stored = StoredTable(spark, child(output_path, "dish_years"), keys=["dish_id"])
    aggregate_store, impact = run_together(
        spark,
        [
            partial(DishAggregateStore, spark, data, output_path),
            partial(Impact.of, data, feeds),
        ],
    )
    stored.replace(_dish_years(aggregate_store.given_extents()), version=0)
    updated_years = _dish_years(aggregate_store.changed_extents(impact))
    return synchronize(stored, updated_years, within=impact.dishes).selectExpr(
        "dish_id",
        "old.first_appeared AS old_first",
        "old.last_appeared AS old_last",
        "new.first_appeared AS new_first",
        "new.last_appeared AS new_last",
    )


def clean_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored cleaned tables from the feeds, with the same result as a full recompute.

    An affected dish is repaired from stored counts of its items' years and prices. All its items
    are reprocessed only if its bounds change or it enters or leaves the cleaned table; otherwise
    only those with an affected (page, dish) key are. The stored tables have one row per id.
    Item changes with a malformed timestamp are written to ``quarantine``.
    Returns the inserts, updates and deletes of cleaned items.
    """
    output_path = output_folder(spark, data_dir, output_dir)
    data = load_dataset(spark, data_dir)
    feeds, malformed = set_aside_malformed(read_feeds(spark, data_dir))
    stored = {
        table: StoredTable(spark, child(output_path, table), keys=["id"])
        for table in TABLES
    }
    aggregate_store, impact, _, _ = run_together(
        spark,
        [
            partial(DishAggregateStore, spark, data, output_path),
            partial(Impact.of, data, feeds),
            partial(_initialize_cleaned_tables, spark, data, stored),
            partial(write_parquet, malformed.distinct(), output_path, "quarantine"),
        ],
    )

    changed = apply_feeds(data, {table: feeds[table] for table in ("menu", "dish")})
    menus, dishes = materialize_all(
        changed["menu"], _repair_affected_dishes(changed, aggregate_store, impact)
    )
    affected_dish_ids = impact.dishes.selectExpr("dish_id AS id")
    pending_dishes = StoredTable(spark, child(output_path, "unsettled_dishes"))
    _record_changed_bounds(
        pending_dishes, stored["dish"].read(only=affected_dish_ids), dishes
    )
    page_dish_keys, items = _get_items_to_reprocess(
        data, feeds, impact, pending_dishes.read()
    )

    # Select the keys the feeds may have affected in each table, then compute their new rows.
    affected_keys = {
        "menu": feeds["menu"].select("id"),
        "menu_page": feeds["menu"].selectExpr("id AS menu_id"),
        "menu_item": page_dish_keys,
        "dish": affected_dish_ids,
    }
    affected_data = data.replace(
        menu=matching(menus, affected_keys["menu"], ["id"]), dish=dishes
    )
    items = clean_items(
        with_referenced_parents(items, data.replace(menu=menus)).replace(dish=dishes)
    )
    cleaned = _deduplicate_menus_and_pages(
        affected_data.replace(
            menu_page=drop_pages_without_menu(affected_data), menu_item=items
        )
    )
    sync_tasks = [
        partial(synchronize, stored[name], cleaned[name], affected_keys[name])
        for name in TABLES
    ]
    items = dict(zip(TABLES, run_together(spark, sync_tasks)))["menu_item"]
    pending_dishes.replace(affected_dish_ids.limit(0))

    has_reported_change = any_of(
        is_distinct_from(col(f"old.{name}"), col(f"new.{name}"))
        for name in _REPORTED_ITEM_COLUMNS
    )
    return items.where(has_reported_change).selectExpr(
        "id",
        "action",
        *(f"coalesce(new, old).{name} AS {name}" for name in _REPORTED_ITEM_COLUMNS),
    )


def _dish_years(extents: DataFrame) -> DataFrame:
    return extents.select("dish_id", *MENU_YEARS).toDF("dish_id", *YEARS).dropna()


def _initialize_cleaned_tables(
    spark: SparkSession, data: Dataset, stored: dict[str, StoredTable]
) -> None:
    if not all(table.exists() for table in stored.values()):
        cleaned = _deduplicate_menus_and_pages(clean(data))
        write_tasks = [
            partial(stored[name].replace, cleaned[name], version=0) for name in stored
        ]
        run_together(spark, write_tasks)


def _repair_affected_dishes(
    changed: Dataset, evidence: DishAggregateStore, impact: Impact
) -> DataFrame:
    """Return the affected dishes that cleaning retains, with repaired years and price bounds."""
    extents = materialize(evidence.changed_extents(impact), "extents")
    dishes = salted.lookup(
        hide_other_columns(changed)["dish"], extents, {"id": "dish_id"}
    )
    dishes = fill_span(overwrite_span(dishes, YEARS, MENU_YEARS), BOUNDS, ITEM_PRICES)
    return reveal_other_columns(dishes.distinct())


def _record_changed_bounds(
    pending: StoredTable, old_dishes: DataFrame, new_dishes: DataFrame
) -> None:
    """Add the ids of dishes that were inserted, deleted or given new bounds to ``pending``.

    Ids stay pending until their items are stored, so an interrupted run loses no updates.
    """
    changed_ids = diff_rows(
        old_dishes.select("id", *BOUNDS), new_dishes, ["id"]
    ).select("id")
    pending.replace(
        changed_ids.union(pending.read()).distinct()
        if pending.exists()
        else changed_ids
    )


def _get_items_to_reprocess(
    data: Dataset, feeds: Feeds, impact: Impact, pending_dish_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the (page, dish) keys to reprocess, and their items with the changes applied.

    Covers the keys affected by the feeds and all keys of the dishes in ``pending_dish_ids``.
    """
    base_items = data["menu_item"]
    pending_items = screened.salted_semi_join(
        base_items, pending_dish_ids, {"dish_id": "id"}
    )
    affected_items = screened.salted_semi_join(base_items, impact.places, PAGE_DISH_KEY)
    old_items = materialize(pending_items.union(affected_items), "items")
    page_dish_keys = union_all(
        [impact.places, old_items.select(*PAGE_DISH_KEY)]
    ).distinct()
    return tuple(
        materialize_all(page_dish_keys, apply_changes(old_items, feeds["menu_item"]))
    )


def _deduplicate_menus_and_pages(cleaned: Dataset) -> Dataset:
    """Drop duplicate menu and page rows, since cleaning only deduplicates items and dishes."""
    return cleaned.replace(
        **{name: cleaned[name].distinct() for name in ("menu", "menu_page")}
    )
