"""The seven integrity checks on menu data, and one job per check that lists the violating ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemend.dataset import Dataset
from tablemend.operators.checks import Check, Condition, ForeignKey, Parent, Unique
from tablemend.operators.record_times import parse_times
from tablemend.plans.menus import (
    BOUNDS,
    MENU_DATES,
    PAGE_DISH_KEY,
    PLAUSIBLE_YEARS,
    YEARS,
    dishes_with_spans,
)
from tablemend.sources.folders import load_dataset, open_dataset
from tablemend.sources.schemas import TIMESTAMP_COLUMNS

_YEARS_MATCH_MENUS = (
    "first_appeared = year(earliest_date) AND last_appeared = year(latest_date)"
)


def _items_with_parsed_times(data: Dataset) -> DataFrame:
    return parse_times(data["menu_item"], TIMESTAMP_COLUMNS)


def _dishes_with_menu_dates(data: Dataset) -> DataFrame:
    return dishes_with_spans(data, MENU_DATES)


def year_range(year_bounds: tuple[int, int] = PLAUSIBLE_YEARS) -> Condition:
    """Build the check that a dish's stored years are in order and within ``year_bounds``."""
    in_range = (
        f"{year_bounds[0]:d} <= first_appeared AND first_appeared <= last_appeared "
        f"AND last_appeared <= {year_bounds[1]:d}"
    )
    return Condition("year_range", "dish", in_range)


def date_validity(year_bounds: tuple[int, int] = PLAUSIBLE_YEARS) -> Condition:
    """Build the check that a dish passes both ``year_range`` and ``YEAR_CONSISTENCY``."""
    predicate = f"{year_range(year_bounds).holds} AND {_YEARS_MATCH_MENUS}"
    return Condition(
        "date_validity",
        "dish",
        predicate,
        rows=_dishes_with_menu_dates,
        once_per=("id",),
    )


DUPLICATE_KEYS = Unique("duplicate_keys", "menu_item", PAGE_DISH_KEY)
TIME_ORDER = Condition(
    "time_order", "menu_item", "created_at <= updated_at", rows=_items_with_parsed_times
)
PAGE_MENU_FK = ForeignKey("page_menu_fk", "menu_page", "menu_id", "menu")
ITEM_PAGE_FK = ForeignKey("item_page_fk", "menu_item", "menu_page_id", "menu_page")
ITEM_DISH_FK = ForeignKey("item_dish_fk", "menu_item", "dish_id", "dish")
YEAR_CONSISTENCY = Condition(
    "year_consistency", "dish", _YEARS_MATCH_MENUS, rows=_dishes_with_menu_dates
)
PRICE_BOUNDS = Condition(
    "price_bounds",
    "menu_item",
    "price BETWEEN lowest_price AND highest_price",
    parents=(Parent("dish", via="dish_id", columns=BOUNDS),),
    columns=("price",),
)

FOREIGN_KEYS = (PAGE_MENU_FK, ITEM_PAGE_FK, ITEM_DISH_FK)


def build_menu_checks(year_bounds: tuple[int, int] = PLAUSIBLE_YEARS) -> list[Check]:
    """Return the seven audit checks, ordered by check number."""
    return [
        DUPLICATE_KEYS,
        TIME_ORDER,
        *FOREIGN_KEYS,
        date_validity(year_bounds),
        PRICE_BOUNDS,
    ]


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every item row that shares its dish and page with another row."""
    return _find_violating_ids(spark, data_dir, DUPLICATE_KEYS, *PAGE_DISH_KEY)


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item rows that were updated before they were created, or lack either timestamp.

    A malformed timestamp fails the job.
    """
    return _find_violating_ids(spark, data_dir, TIME_ORDER, *TIMESTAMP_COLUMNS)


def check_page_menu_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page rows whose menu does not exist."""
    return _find_violating_ids(spark, data_dir, PAGE_MENU_FK, "menu_id")


def check_item_page_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item rows whose page does not exist. The page's own menu is not checked."""
    return _find_violating_ids(spark, data_dir, ITEM_PAGE_FK, "menu_page_id")


def check_item_dish_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item rows whose dish does not exist."""
    return _find_violating_ids(spark, data_dir, ITEM_DISH_FK, "dish_id")


def check_date_validity(
    spark: SparkSession,
    data_dir: str,
    first_year: int = PLAUSIBLE_YEARS[0],
    last_year: int = PLAUSIBLE_YEARS[1],
) -> DataFrame:
    """List the distinct dishes whose years are implausible or inconsistent with their menus."""
    return _find_violating_ids(
        spark, data_dir, date_validity((first_year, last_year)), *YEARS
    )


def check_year_range(
    spark: SparkSession,
    data_dir: str,
    first_year: int = PLAUSIBLE_YEARS[0],
    last_year: int = PLAUSIBLE_YEARS[1],
) -> DataFrame:
    """List the dish rows whose years are missing, implausible or in the wrong order."""
    return _find_violating_ids(
        spark, data_dir, year_range((first_year, last_year)), *YEARS
    )


def check_year_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dish rows whose years do not match their earliest and latest menu dates."""
    return _find_violating_ids(spark, data_dir, YEAR_CONSISTENCY, *YEARS)


def check_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items whose price is not known to be within bounds, once per matching dish row."""
    return _find_violating_ids(spark, data_dir, PRICE_BOUNDS, "dish_id", "price")


def dish_date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the earliest and latest menu dates of each dish to its rows."""
    return _dishes_with_menu_dates(load_dataset(spark, data_dir))


def _find_violating_ids(
    spark: SparkSession, data_dir: str, check: Check, *columns: str
) -> DataFrame:
    """Return the ids of the rows that violate ``check``.

    The table is pruned to ``id`` and ``columns`` first, because a salted join reads every column.
    """
    data = open_dataset(spark, data_dir)
    pruned = data.replace(**{check.table: data[check.table].select("id", *columns)})
    return check.offenders(pruned).select("id")
