"""Clean a full dataset in a single batch run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tablemend.dataset import Dataset
from tablemend.functions.dates import parse_iso_date
from tablemend.operators import salted, screened
from tablemend.operators.audit import compare_audits
from tablemend.operators.extents import merge_spans
from tablemend.operators.joins import (
    distinct_joined,
    lookup,
    find_missing_keys,
    find_duplicate_keys,
)
from tablemend.operators.record_times import require_wellformed_times
from tablemend.operators.repairs import fill_span, impute_and_clamp
from tablemend.plans.auditing.counts import audit_menus, audited_places
from tablemend.plans.auditing.reports import in_check_order
from tablemend.plans.cleaning import steps
from tablemend.plans.formats import standardize_datetime_formats
from tablemend.plans.menus import (
    BOUNDS,
    ITEM_PRICES,
    MENU_DATES,
    PAGE_DISH_KEY,
    YEARS,
    aggregate_by_dish,
    dishes_with_spans,
    distinct_rows,
    hide_other_columns,
    menu_dates,
    aggregate_by_page_and_dish,
    reveal_other_columns,
)
from tablemend.session import run_together
from tablemend.sources.folders import (
    load_dataset,
    write_csv_dataset,
    write_parquet_dataset,
)
from tablemend.sources.schemas import TIMESTAMP_COLUMNS, pick
from tablemend.sources.scratch import materialize, output_folder

_PARENT_COLUMNS = ("menu_id", *YEARS, *BOUNDS)


def clean(
    data: Dataset, ambiguous_ids: bool = False, totals: DataFrame | None = None
) -> Dataset:
    """Return the result of applying all ``steps.STEPS``, using fewer passes over the items.

    Both dish repairs share one aggregate of the items, and a single join to the repaired dishes
    adds price bounds and drops unmatched items. Items are deduplicated to the latest per
    (page, dish) key before the joins, so no duplicates reach them. That gives the same result if
    each id identifies one row; with ``ambiguous_ids``, deduplication runs last so that repaired
    prices can break ties. Pass a materialized ``aggregate_by_dish`` result as ``totals`` to reuse
    it as the shared aggregate.

    Dishes are computed eagerly; the other tables stay lazy. Raises ``MalformedTimeError`` if any
    item has a malformed timestamp, even an item that the repairs would drop.
    """
    return _restore_input_columns(
        _clean_with_parents(data, ambiguous_ids, totals=totals)
    )


def clean_items(data: Dataset) -> DataFrame:
    """Clean the items as ``clean`` does, assuming the dishes in ``data`` are already repaired."""
    items = _items_with_parents(hide_other_columns(data), ambiguous_ids=False)
    return reveal_other_columns(items.drop(*_PARENT_COLUMNS))


def clean_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sort_items: bool = False,
) -> DataFrame:
    """Apply the eight repairs and write the four cleaned tables as CSV, overwriting prior output.

    Returns the written items with their menu id and their dish's repaired years and bounds.
    ``sort_items`` writes the items in id order, at the cost of one more shuffle.
    """
    output_path = output_folder(spark, data_dir, output_dir)
    cleaned = _clean_with_parents(load_dataset(spark, data_dir), with_menu=True)
    items = materialize(cleaned["menu_item"], "items")
    order_by = {"menu_item": ["id"]} if sort_items else None
    write_csv_dataset(
        spark,
        _restore_input_columns(cleaned.replace(menu_item=items)),
        output_path,
        order_by,
    )

    columns = (
        "id",
        "menu_page_id",
        "menu_id",
        "dish_id",
        "price",
        *TIMESTAMP_COLUMNS,
        "xpos",
        "ypos",
    )
    return pick(
        reveal_other_columns(items, only=("xpos", "ypos")), *columns, *YEARS, *BOUNDS
    )


def audit_before_after(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a dataset, write it as CSV, and compare the audits of the input and the output."""
    output_path = output_folder(spark, data_dir, output_dir)
    return _clean_and_audit(spark, load_dataset(spark, data_dir), output_path)[1]


def clean_foreign_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Audit and clean an export whose dates and timestamps may also use the specified formats.

    A date format is ``iso``, ``slashes``, ``spelled``, ``year`` or, like a time format, a Spark
    pattern such as ``dd.MM.yyyy``. Menus are written with their original dates. Alongside the CSV
    files, the ``audit`` table has the violations before and after, and ``date_report`` counts the
    menus whose date cannot be parsed with any format. Returns the items with their menu's date
    and their dish's years.
    """
    output_path = output_folder(spark, data_dir, output_dir)
    data = load_dataset(spark, data_dir)
    written, report = _clean_and_audit(
        spark, data, output_path, date_formats, time_formats
    )
    dated_menus = distinct_rows(written, "menu", "date").where("trim(date) != ''")
    unparseable_count = count_if(parse_iso_date("date").isNull()).alias(
        "unusable_dates"
    )
    date_report = dated_menus.agg(count("*").alias("given_dates"), unparseable_count)
    write_parquet_dataset(
        spark, Dataset({"audit": report, "date_report": date_report}), output_path
    )

    menus = menu_dates(written).selectExpr("id", f"{MENU_DATES.low} AS menu_date")
    pages = lookup(_pages_with_menu(written), menus, written.link("menu_id"))
    items = written["menu_item"].select(
        "id", "menu_page_id", "dish_id", "price", *TIMESTAMP_COLUMNS
    )
    items = lookup(items, pages, written.link("menu_page_id"))
    items = lookup(
        items, distinct_rows(written, "dish", *YEARS), written.link("dish_id")
    )
    return items.select(
        "id",
        "menu_page_id",
        "menu_id",
        "dish_id",
        "menu_date",
        "price",
        *TIMESTAMP_COLUMNS,
        *YEARS,
    )


def _clean_and_audit(
    spark: SparkSession,
    data: Dataset,
    output_path: str,
    date_formats: Sequence[str] = (),
    time_formats: Sequence[str] = (),
) -> tuple[Dataset, DataFrame]:
    """Write the cleaned tables; return them with standardized dates, and the before/after audit."""
    standardized = standardize_datetime_formats(data, date_formats, time_formats)
    totals = materialize(
        aggregate_by_dish(audited_places(standardized), standardized), "totals"
    )

    def audit_input() -> DataFrame:
        return materialize(audit_menus(standardized, totals=totals), "audit")

    def write_cleaned() -> Dataset:
        cleaned = clean(standardized, totals=totals)
        written = write_csv_dataset(
            spark, cleaned.replace(menu=data["menu"]), output_path
        )
        return standardize_datetime_formats(written, date_formats)

    input_audit, written = run_together(spark, [audit_input, write_cleaned])
    return written, in_check_order(compare_audits(input_audit, audit_menus(written)))


def _clean_with_parents(
    input_data: Dataset,
    ambiguous_ids: bool = False,
    with_menu: bool = False,
    totals: DataFrame | None = None,
) -> Dataset:
    """Like ``clean``, but undeclared columns are hidden and items have the ``_PARENT_COLUMNS``.

    Adding ``menu_id`` shuffles all items, so it is only guaranteed when ``with_menu`` is set.
    """
    data = hide_other_columns(input_data)
    if totals is None and not ambiguous_ids:
        page_dish_totals = aggregate_by_page_and_dish(data).drop("items", "pageless")
        totals = materialize(aggregate_by_dish(page_dish_totals, data), "totals")

    def repair_dishes() -> DataFrame:
        dishes = dishes_with_spans(data, MENU_DATES, ITEM_PRICES, evidence=totals)
        dishes = fill_span(steps.years_from_menu_dates(dishes), BOUNDS, ITEM_PRICES)
        return materialize(distinct_joined(dishes, data.key("id")), "dishes")

    validate_timestamps = partial(
        require_wellformed_times, data["menu_item"], TIMESTAMP_COLUMNS
    )
    _, dishes = run_together(
        data["menu_item"].sparkSession, [validate_timestamps, repair_dishes]
    )
    return data.replace(
        menu_page=partial(steps.drop_pages_without_menu, data),
        menu_item=_items_with_parents(
            data.replace(dish=dishes), ambiguous_ids, with_menu, totals
        ),
        dish=dishes,
    )


def _items_with_parents(
    data: Dataset,
    ambiguous_ids: bool,
    with_menu: bool = False,
    totals: DataFrame | None = None,
) -> DataFrame:
    items = data["menu_item"]
    pages = _pages_with_menu(data)
    join_keys = data.link("menu_page_id")

    def repair_timestamps(df: DataFrame) -> DataFrame:
        return steps.repair_time_order(data.replace(menu_item=df)).drop("high_price")

    def deduplicate(df: DataFrame) -> DataFrame:
        return steps.dedup_keep_latest(data.replace(menu_item=repair_timestamps(df)))

    def deduplicate_and_drop_orphans(df: DataFrame) -> DataFrame:
        return lookup(deduplicate(df), pages, join_keys, "left_semi")

    if ambiguous_ids:
        dishes = distinct_rows(data, "dish", *YEARS, *BOUNDS)
        items = _join_and_repair_prices(
            lookup(repair_timestamps(items).distinct(), pages, join_keys), dishes, data
        )
        return steps.dedup_keep_latest(data.replace(menu_item=items))

    # The key columns alone identify the few items that may be duplicates or have no page.
    dedup_key = data.key(*PAGE_DISH_KEY)
    duplicate_keys = (
        find_duplicate_keys(items, dedup_key)
        if totals is None
        else totals.where("duplicates > 0")
    )
    duplicate_filter = duplicate_keys, dedup_key
    if with_menu:
        items = lookup(
            screened.transform_matching_rows(
                items, deduplicate, duplicate_filter, otherwise=repair_timestamps
            ),
            pages,
            join_keys,
        )
    else:
        orphan_filter = find_missing_keys(items, pages, join_keys), list(join_keys)
        items = screened.transform_matching_rows(
            items,
            deduplicate_and_drop_orphans,
            duplicate_filter,
            orphan_filter,
            otherwise=repair_timestamps,
        )
    # If a dish does have conflicting rows, merge them to the widest bounds to avoid join fan-out.
    dishes = merge_spans(data["dish"], data.key("id"), YEARS, BOUNDS)
    return _join_and_repair_prices(items, dishes, data)


def _restore_input_columns(cleaned: Dataset) -> Dataset:
    items = cleaned["menu_item"].drop(*_PARENT_COLUMNS)
    return cleaned.replace(menu_item=items).transform(reveal_other_columns)


def _pages_with_menu(data: Dataset) -> DataFrame:
    """Return each page id whose menu exists, with its ``menu_id`` (the lowest if several)."""
    pages = data["menu_page"].select(*data.key("id", "menu_id"))
    pages = salted.matching(pages, data["menu"], data.link("menu_id"))
    return pages.groupBy(*data.key("id")).agg(F.min("menu_id").alias("menu_id"))


def _join_and_repair_prices(
    items: DataFrame, dishes: DataFrame, data: Dataset
) -> DataFrame:
    """Inner join already deduplicated items to their dishes, then impute and clamp their prices."""
    return impute_and_clamp(
        lookup(items, dishes, data.link("dish_id")), "price", BOUNDS
    )
