"""The eight cleaning steps. Each takes a dataset and returns one repaired table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from tablemend.dataset import Dataset
from tablemend.operators import screened
from tablemend.operators.extents import as_span, attach_extent
from tablemend.operators.joins import distinct_joined, find_duplicate_keys
from tablemend.operators.record_times import parse_times
from tablemend.operators.repairs import (
    drop_orphans,
    enforce_column_ordering,
    fill_span,
    impute_and_clamp,
    keep_latest,
    overwrite_span,
)
from tablemend.plans.menus import (
    BOUNDS,
    ITEM_PRICES,
    MENU_DATES,
    PAGE_DISH_KEY,
    YEARS,
    dishes_with_spans,
    hide_other_columns,
    reveal_other_columns,
    with_bounds,
)
from tablemend.sources.schemas import TIMESTAMP_COLUMNS

Repair = Callable[[Dataset], DataFrame]


def _keeping_other_columns(repair: Repair) -> Repair:
    return wraps(repair)(
        lambda data: reveal_other_columns(repair(hide_other_columns(data)))
    )


def repair_time_order(data: Dataset) -> DataFrame:
    """Parse item timestamps, and reset ``updated_at`` unless it is known to follow ``created_at``."""
    return enforce_column_ordering(
        parse_times(data["menu_item"], TIMESTAMP_COLUMNS), *TIMESTAMP_COLUMNS
    )


def drop_pages_without_menu(data: Dataset) -> DataFrame:
    """Keep the pages whose menu exists."""
    return drop_orphans(data["menu_page"], data["menu"], data.link("menu_id"))


def drop_items_without_page(data: Dataset) -> DataFrame:
    """Keep the items whose page exists."""
    return drop_orphans(data["menu_item"], data["menu_page"], data.link("menu_page_id"))


@_keeping_other_columns
def recompute_dish_years(data: Dataset) -> DataFrame:
    """Recompute each dish's year range from its menus, and drop dishes with no dated menu."""
    return distinct_joined(
        years_from_menu_dates(dishes_with_spans(data, MENU_DATES)), data.key("id")
    )


@_keeping_other_columns
def fill_dish_price_bounds(data: Dataset) -> DataFrame:
    """Fill missing price bounds from item prices, and drop dishes that still have neither bound."""
    prices = as_span(data["menu_item"], "price", ITEM_PRICES)
    dishes = attach_extent(
        data["dish"], prices, data.link("id", "dish_id"), ITEM_PRICES
    )
    return distinct_joined(fill_span(dishes, BOUNDS, ITEM_PRICES), data.key("id"))


@_keeping_other_columns
def repair_item_prices(data: Dataset) -> DataFrame:
    """Impute and clamp item prices using dish bounds, and drop items that still have no price."""
    items = screened.distinct(data["menu_item"].drop("high_price"), ["id"])
    return prices_from_bounds(with_bounds(items, data)).where("price IS NOT NULL")


@_keeping_other_columns
def dedup_keep_latest(data: Dataset) -> DataFrame:
    """Keep the most recently updated item for each dish on each page.

    A null ``updated_at`` counts as the latest. Ties are broken by highest id and, if ids are
    null or duplicated, by highest price and then latest ``created_at``.
    """
    items = data["menu_item"]
    dedup_key = data.key(*PAGE_DISH_KEY)
    tie_breakers = ("id", "price", "created_at")

    def parse_updated_at(df: DataFrame) -> DataFrame:
        return parse_times(df.withColumn("_updated", col("updated_at")), ["_updated"])

    def deduplicate(df: DataFrame) -> DataFrame:
        if dict(df.dtypes)["updated_at"] == "timestamp_ntz":
            return keep_latest(df, dedup_key, "updated_at", *tie_breakers)
        return keep_latest(
            parse_updated_at(df), dedup_key, "_updated", *tie_breakers
        ).drop("_updated")

    def validate_updated_at(df: DataFrame) -> DataFrame:
        # This filter keeps every row but forces parsing, so a malformed timestamp fails the job.
        return (
            parse_updated_at(df)
            .where("isnull(_updated) = isnull(updated_at)")
            .drop("_updated")
        )

    if not screened.is_file_scan(items):
        return deduplicate(items)
    duplicate_filter = find_duplicate_keys(items, dedup_key), dedup_key
    return screened.transform_matching_rows(
        items, deduplicate, duplicate_filter, otherwise=validate_updated_at
    )


def drop_items_without_dish(data: Dataset) -> DataFrame:
    """Keep the items whose dish exists."""
    return drop_orphans(data["menu_item"], data["dish"], data.link("dish_id"))


def years_from_menu_dates(dishes: DataFrame) -> DataFrame:
    """Overwrite each dish's stored years with the years of its ``MENU_DATES`` columns."""
    dishes_with_years = dishes.withColumns(
        {date_col: year(date_col) for date_col in MENU_DATES}
    )
    return overwrite_span(dishes_with_years, YEARS, MENU_DATES)


def prices_from_bounds(items: DataFrame) -> DataFrame:
    """Impute and clamp prices to ``BOUNDS``, then drop the bounds and unvalidated ``high_price``."""
    return impute_and_clamp(items, "price", BOUNDS).drop(*BOUNDS, "high_price")


@dataclass(frozen=True)
class Step:
    """A numbered pipeline step that rewrites ``table`` and also reads the tables in ``consults``."""

    number: int
    repair: Repair
    table: str
    consults: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the repair function."""
        return self.repair.__name__

    @property
    def depends_on(self) -> list[int]:
        """The numbers of the upstream steps whose output this step reads."""
        last_writer = {step.table: step.number for step in STEPS[: self.number - 1]}
        input_tables = (self.table, *self.consults)
        return sorted(
            number for table, number in last_writer.items() if table in input_tables
        )

    def apply(self, data: Dataset) -> Dataset:
        """Run this step and return the updated dataset."""
        return data.replace(**{self.table: self.repair(data)})


# Order matters: orphan rows must not affect dish aggregates, but duplicates may still set price bounds.
STEPS = (
    Step(1, repair_time_order, "menu_item"),
    Step(2, drop_pages_without_menu, "menu_page", ("menu",)),
    Step(3, drop_items_without_page, "menu_item", ("menu_page",)),
    Step(4, recompute_dish_years, "dish", ("menu", "menu_page", "menu_item")),
    Step(5, fill_dish_price_bounds, "dish", ("menu_item",)),
    Step(6, repair_item_prices, "menu_item", ("dish",)),
    Step(7, dedup_keep_latest, "menu_item"),
    Step(8, drop_items_without_dish, "menu_item", ("dish",)),
)
