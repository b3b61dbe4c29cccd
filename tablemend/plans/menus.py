"""Shared column definitions, joins and aggregations for the four menu tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, when

from tablemend.dataset import Dataset
from tablemend.functions.dates import parse_iso_date
from tablemend.functions.missing import replace_nan_with_null
from tablemend.operators import salted
from tablemend.operators.extents import (
    Span,
    as_span,
    attach_extent,
    merge_spans,
    span_aggregates,
)
from tablemend.operators.joins import lookup
from tablemend.sources.schemas import DECLARED_COLUMNS

# The first and last year in which a menu or a dish can plausibly have appeared.
PLAUSIBLE_YEARS = (1800, 2024)

# An item's natural key: a dish should appear on a page only once. The page comes first because it
# is more selective, which makes sorting by this key cheaper.
PAGE_DISH_KEY = ("menu_page_id", "dish_id")

# The ranges stored on a dish, and the corresponding ranges observed in its items.
YEARS = Span("first_appeared", "last_appeared")
BOUNDS = Span("lowest_price", "highest_price")
MENU_DATES = Span("earliest_date", "latest_date")
ITEM_PRICES = Span("observed_low", "observed_high")

_EXTRA_COLUMN_PREFIX = "other:"


def hide_other_columns(data: Dataset) -> Dataset:
    """Prefix the menu tables' undeclared columns to avoid collisions with intermediate columns."""

    def prefix_extra_columns(table: str) -> DataFrame:
        rows = data[table]
        declared = data.key(*DECLARED_COLUMNS[table])
        return rows.toDF(
            *(
                c if c.lower() in declared else _EXTRA_COLUMN_PREFIX + c
                for c in rows.columns
            )
        )

    return data.replace(
        **{
            table: partial(prefix_extra_columns, table)
            for table in data.keys() & DECLARED_COLUMNS
        }
    )


def reveal_other_columns(
    rows: DataFrame, only: Sequence[str] | None = None
) -> DataFrame:
    """Restore the column names prefixed by ``hide_other_columns``, limited to ``only`` if given."""
    original_names = {
        name: name.removeprefix(_EXTRA_COLUMN_PREFIX) for name in rows.columns
    }
    return rows.toDF(
        *(
            orig if only is None or orig in only else name
            for name, orig in original_names.items()
        )
    )


def order_report_columns(rows: DataFrame) -> DataFrame:
    """Put the columns of page-dish rows in report order, with ``dish_id`` first."""
    return rows.selectExpr("dish_id", "* EXCEPT (dish_id)")


def known_year(date_col: str = "date") -> Column:
    """Extract the year of a menu date, returning null if it is invalid or implausible."""
    year = F.year(parse_iso_date(date_col))
    return when(year.between(*PLAUSIBLE_YEARS), year)


def distinct_rows(data: Dataset, table: str, *columns: str | Column) -> DataFrame:
    """Select a table's id and the given columns, replace NaN with null, and deduplicate."""
    return replace_nan_with_null(
        data[table].select(*data.key("id"), *columns)
    ).distinct()


def with_referenced_parents(items: DataFrame, data: Dataset) -> Dataset:
    """Return a batch of items with only the pages, menus and dishes of ``data`` it references.

    A small batch's keys are broadcast, so the static parent tables are scanned but not shuffled.
    """

    @cache
    def get_referenced_pages() -> DataFrame:
        return salted.matching(data["menu_page"], items, {"id": "menu_page_id"})

    return data.replace(
        menu_item=items,
        menu_page=get_referenced_pages,
        menu=lambda: salted.matching(
            data["menu"], get_referenced_pages(), {"id": "menu_id"}
        ),
        dish=lambda: salted.matching(data["dish"], items, {"id": "dish_id"}),
    )


def menu_dates(data: Dataset) -> DataFrame:
    """Return the earliest and latest date (``MENU_DATES``) for each menu id."""
    menus = data["menu"].select(*data.key("id"), parse_iso_date("date").alias("day"))
    return merge_spans(as_span(menus, "day", MENU_DATES), data.key("id"), MENU_DATES)


def page_dates(data: Dataset) -> DataFrame:
    """Join distinct pages to their menu's ``MENU_DATES``, dropping pages with no matching menu."""
    pages = distinct_rows(data, "menu_page", "menu_id")
    return lookup(pages, menu_dates(data), data.link("menu_id"))


def item_observations(data: Dataset) -> DataFrame:
    """Return each item's page-dish key, ``MENU_DATES`` and ``ITEM_PRICES``.

    Items with no matching page or menu are dropped.
    """
    items = data["menu_item"].select(*data.key(*PAGE_DISH_KEY, "price"))
    items = salted.lookup(items, page_dates(data), data.link("menu_page_id"))
    return as_span(items, "price", ITEM_PRICES)


def aggregate_by_page_and_dish(data: Dataset, *flags: str) -> DataFrame:
    """Aggregate all items by page and dish into ``item_observations`` spans and item counts.

    The counts are ``items``, ``duplicates`` and ``pageless`` (items with no matching page). Each
    boolean item column in ``flags`` adds a count of its true values under the same name.
    """
    menus = menu_dates(data).withColumn("has_menu", lit(True))
    pages = data["menu_page"].select(*data.key("id", "menu_id"))
    pages = salted.lookup(pages, menus, data.link("menu_id"), "left").groupBy(
        *data.key("id")
    )
    pages = pages.agg(
        *span_aggregates(MENU_DATES), expr("count(has_menu) > 0 AS has_menu")
    )

    group_keys = data.key(*PAGE_DISH_KEY)
    items = replace_nan_with_null(
        data["menu_item"].select(*group_keys, "price", *flags), "price"
    )
    agg_exprs = [
        count("*").alias("items"),
        *(count_if(flag).alias(flag) for flag in flags),
    ]
    agg_exprs += [
        F.min("price").alias(ITEM_PRICES.low),
        F.max("price").alias(ITEM_PRICES.high),
    ]
    page_dish_stats = salted.aggregate_and_lookup(
        items, group_keys, agg_exprs, pages, data.link("menu_page_id"), "left"
    )
    return page_dish_stats.selectExpr(
        *group_keys,
        *MENU_DATES,
        *(f"if(has_menu, {bound}, NULL) AS {bound}" for bound in ITEM_PRICES),
        "items",
        "if(items > 1, items, 0) AS duplicates",
        "if(has_menu IS NULL, items, 0) AS pageless",
        *flags,
    )


def aggregate_by_dish(page_dish_stats: DataFrame, data: Dataset) -> DataFrame:
    """Roll up ``aggregate_by_page_and_dish`` by dish. Only rows with duplicates keep their page."""
    group_keys = data.key(*PAGE_DISH_KEY)
    spans = (MENU_DATES, ITEM_PRICES)
    count_columns = page_dish_stats.drop(*group_keys, *MENU_DATES, *ITEM_PRICES).columns
    rekeyed = page_dish_stats.withColumn(
        "menu_page_id", expr("if(duplicates > 0, menu_page_id, NULL)")
    )
    return rekeyed.groupBy(*group_keys).agg(
        *span_aggregates(*spans), *(F.sum(c).alias(c) for c in count_columns)
    )


def dishes_with_spans(
    data: Dataset, *spans: Span, evidence: DataFrame | None = None
) -> DataFrame:
    """Return every dish row with the given spans recomputed from ``item_observations``.

    Pass precomputed aggregates as ``evidence`` to use them instead.
    """
    dishes = data["dish"].drop(*(bound for span in spans for bound in span))
    evidence = item_observations(data) if evidence is None else evidence
    return attach_extent(dishes, evidence, data.link("id", "dish_id"), *spans)


def with_bounds(items: DataFrame, data: Dataset, how: str = "left") -> DataFrame:
    """Join ``items`` to their dish's ``BOUNDS``, deduplicating dishes first to avoid fan-out."""
    dishes = distinct_rows(data, "dish", *BOUNDS)
    return lookup(items.drop(*BOUNDS), dishes, data.link("dish_id"), how)


def with_menu(items: DataFrame, data: Dataset, how: str = "inner") -> DataFrame:
    """Join ``items`` to existing menus, adding ``menu_id`` and ``menu_date`` (null if invalid)."""
    menus = distinct_rows(data, "menu", parse_iso_date("date").alias("menu_date"))
    pages = lookup(
        distinct_rows(data, "menu_page", "menu_id"), menus, data.link("menu_id")
    )
    return lookup(items, pages, data.link("menu_page_id"), how)


def menu_dishes(data: Dataset) -> DataFrame:
    """Return the distinct ``(menu_id, dish_id)`` pairs of existing menus, with the menu's date."""
    items = (
        data["menu_item"].select(*PAGE_DISH_KEY).where("dish_id IS NOT NULL").distinct()
    )
    return with_menu(items, data).select("menu_id", "menu_date", "dish_id").distinct()


def count_items_by(data: Dataset, foreign_key: str) -> DataFrame:
    """Count the distinct ``items`` for each value of ``menu_page_id`` or ``dish_id``."""
    items = distinct_rows(data, "menu_item", foreign_key)
    return items.groupBy(*data.key(foreign_key)).agg(count("*").alias("items"))


def menu_sizes(data: Dataset) -> DataFrame:
    """Count the distinct ``pages`` and ``items`` for each ``menu_id`` referenced by a page."""
    pages = lookup(
        distinct_rows(data, "menu_page", "menu_id"),
        count_items_by(data, "menu_page_id"),
        data.link("id", "menu_page_id"),
        "left",
    )
    return pages.groupBy(*data.key("menu_id")).agg(
        count("*").alias("pages"), expr("coalesce(sum(items), 0) AS items")
    )
