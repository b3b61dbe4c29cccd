"""Repair a dataset to pass all seven checks while preserving as much of the input as possible.

The eight fixed repairs trust a dish's stored bounds, overwrite observed prices with them, cascade
deletes, and still leave violations. Here every conflict is resolved by its lowest-cost edit, and
deleting a row costs more than updating a cell. Finding the global minimum is NP-hard
(Bohannon et al., "A Cost-Based Model and Effective Heuristic for Repairing Constraints", 2005),
so this module uses local heuristics:

- A missing parent is inserted as a placeholder row, which fixes all its children in one edit.
- Among duplicate items, the one that needs the fewest edits is retained.
- A bound is widened, in one edit, instead of clamping the prices outside it.
- An implausible menu date is set to null instead of dropping the menu's dishes, and a date in
  another format is rewritten only if a dish would otherwise be dropped.
- Rows are deleted only if they cannot be repaired from the data, such as a dish that appears on
  no menu with a usable date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    create_map,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    struct,
    when,
    year,
)

from tablemend.dataset import Dataset
from tablemend.functions.bounds import clamp, get_violated_bound, imputed
from tablemend.functions.dates import floor_to_decade, parse_iso_date
from tablemend.functions.missing import is_not_true
from tablemend.functions.names import quoted
from tablemend.operators import screened
from tablemend.operators.copies import deduplicate_with_counts
from tablemend.operators.edits import changed_cells, remember_given
from tablemend.operators.joins import (
    lookup,
    flag_matches,
    find_duplicate_keys,
    union_all,
    unmatched,
)
from tablemend.operators.record_times import to_utc_instant
from tablemend.operators.repairs import keep_max_by, recency_order
from tablemend.plans.curation.menu_dates import parse_menu_date
from tablemend.plans.menus import (
    BOUNDS,
    ITEM_PRICES,
    PAGE_DISH_KEY,
    PLAUSIBLE_YEARS,
    YEARS,
    distinct_rows,
    known_year,
    with_bounds,
)
from tablemend.sources.folders import load_dataset, write_parquet_dataset
from tablemend.sources.literals import create_literal_df
from tablemend.sources.schemas import TIMESTAMP_COLUMNS
from tablemend.sources.scratch import materialize, materialize_all, output_folder

_LOG_COLUMNS = (
    "table_name",
    "id",
    "action",
    "column_name",
    "old_value",
    "new_value",
    "reason",
)

# The reason logged for an update to each column.
_UPDATE_REASONS = {
    "date": "date_validity",
    "menu_id": "page_menu_fk",
    "price": "price_bounds",
    **dict.fromkeys(TIMESTAMP_COLUMNS, "time_order"),
    **dict.fromkeys(YEARS, "date_validity"),
    **dict.fromkeys(BOUNDS, "price_bounds"),
}


def repair_with_least_change(data: Dataset) -> tuple[Dataset, DataFrame]:
    """Return the repaired, deduplicated tables and the log of edits that produced them."""
    items = materialize(_repair_items(data), "items")
    superseded_ids = materialize(_find_superseded_duplicates(items), "beaten")
    retained_items = screened.unmatched(
        _filter_retained_rows(items), superseded_ids, ["id"]
    ).select(*PAGE_DISH_KEY, "price")
    retained_items = lookup(
        retained_items,
        distinct_rows(data, "menu_page", "menu_id"),
        {"menu_page_id": "id"},
        "left",
    )
    retained_items = materialize(retained_items, "kept")
    menus = materialize(_repair_menu_dates(data, retained_items), "menus")
    dishes, pages = materialize_all(
        _repair_dish_summaries(data, menus, retained_items),
        _repair_pages(data, retained_items),
    )

    annotated_tables = {
        "menu": _add_placeholder_parents(menus, pages, "menu_id"),
        "menu_page": pages,
        "menu_item": _finalize_items(items, superseded_ids, dishes),
        "dish": dishes,
    }
    repaired = {
        table: _filter_retained_rows(df).select(*map(quoted, data[table].columns))
        for table, df in annotated_tables.items()
    }
    edit_log = union_all(
        _build_edit_log(df, table) for table, df in annotated_tables.items()
    )
    return Dataset(repaired), edit_log.select(*_LOG_COLUMNS)


def least_change_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve all violations of the seven checks with as few updates and deletes as possible.

    No known price is overwritten. Writes the four tables as Parquet, and returns the table
    ``edits``: one row per inserted row, deleted row or updated cell, with the reason.
    """
    output_path = output_folder(spark, data_dir, output_dir)
    repaired, edit_log = repair_with_least_change(load_dataset(spark, data_dir))
    return write_parquet_dataset(spark, repaired.replace(edits=edit_log), output_path)[
        "edits"
    ]


def _repair_items(data: Dataset) -> DataFrame:
    """Return the distinct items with repaired timestamps and the number of ``edits`` each needs.

    ``lost_to`` names the check that an unrepairable item fails, and is null otherwise.
    """
    input_items = data["menu_item"]
    items = screened.transform_matching_rows(
        input_items,
        lambda df: deduplicate_with_counts(df, "copies"),
        (find_duplicate_keys(input_items, ["id"]), ["id"]),
        otherwise=lambda df: df.withColumn("copies", lit(1)),
    )
    items = remember_given(
        with_bounds(items, data), ["price", *TIMESTAMP_COLUMNS]
    ).withColumns(
        {
            "created": to_utc_instant(input_items, "created_at"),
            "updated": to_utc_instant(input_items, "updated_at"),
        }
    )
    edit_conditions = (
        is_not_true(expr("created <= updated")),
        isnull("price"),
        get_violated_bound("price", *BOUNDS).isNotNull(),
    )
    delete_reason = (
        when(isnull("menu_page_id"), "item_page_fk")
        .when(isnull("dish_id"), "item_dish_fk")
        .when(coalesce("created", "updated").isNull(), "time_order")
    )
    repair_columns = {
        "edits": sum(condition.cast("int") for condition in edit_conditions),
        "lost_to": delete_reason,
        "created_at": expr("if(created IS NULL, updated_at, created_at)"),
        "updated_at": expr(
            "if(created IS NULL OR created <= updated, updated_at, created_at)"
        ),
    }
    return items.withColumns(repair_columns).drop("created", *BOUNDS)


def _find_superseded_duplicates(items: DataFrame) -> DataFrame:
    """Return the ids of the duplicate items to drop.

    Each (page, dish) key retains the item that needs the fewest edits, with ties broken by recency.
    """
    candidates = _filter_retained_rows(items).select(
        "id", *PAGE_DISH_KEY, "edits", "updated"
    )
    duplicates = materialize(
        screened.matching(
            candidates, find_duplicate_keys(candidates, PAGE_DISH_KEY), PAGE_DISH_KEY
        ),
        "rivals",
    )
    retained = keep_max_by(
        duplicates, PAGE_DISH_KEY, struct(-col("edits"), recency_order("updated", "id"))
    )
    return unmatched(duplicates, retained, ["id"]).select("id")


def _finalize_items(
    items: DataFrame, superseded_ids: DataFrame, dishes: DataFrame
) -> DataFrame:
    """Impute missing prices, and set ``lost_to`` on superseded items and items of deleted dishes."""
    dish_results = dishes.selectExpr("id", "lost_to AS dish_lost_to", "usual_price")
    final_columns = {
        "lost_to": expr(
            "coalesce(lost_to, if(beaten, 'duplicate_keys', dish_lost_to))"
        ),
        "price": coalesce("price", "usual_price"),
    }

    def finalize(df: DataFrame) -> DataFrame:
        df = flag_matches(df, superseded_ids, ["id"], "beaten")
        df = lookup(df, dish_results, {"dish_id": "id"}, "left").withColumns(
            final_columns
        )
        return df.drop("beaten", "dish_lost_to", "usual_price")

    delete_filters = (superseded_ids, ["id"]), (
        dish_results.where("dish_lost_to IS NOT NULL"),
        {"dish_id": "id"},
    )
    priced_items = screened.transform_matching_rows(
        items.where("price IS NOT NULL"), finalize, *delete_filters
    )
    return priced_items.unionByName(finalize(items.where("price IS NULL")))


def _repair_pages(data: Dataset, items: DataFrame) -> DataFrame:
    """Add the missing pages that ``items`` reference, and fill null menu ids with a placeholder."""
    pages = remember_given(data["menu_page"].distinct(), ["menu_id"])
    pages = _add_placeholder_parents(pages, items, "menu_page_id")
    return pages.withColumn("menu_id", coalesce("menu_id", lit(_unused_menu_id(data))))


def _repair_menu_dates(data: Dataset, items: DataFrame) -> DataFrame:
    """Null out implausible dates of menus with items, and standardize the dates dishes need."""
    date_columns = {"dated": known_year().isNotNull(), "recovered": parse_menu_date()}
    menus = remember_given(data["menu"].distinct(), ["date"]).withColumns(date_columns)
    menus = materialize(menus, "menus")
    item_dates = lookup(items, menus.select("id", *date_columns), {"menu_id": "id"})

    # For each dish without a dated menu, select the parseable date covering the most such dishes.
    recoverable = item_dates.where(
        ~col("dated") & year("recovered").between(*PLAUSIBLE_YEARS)
    )
    candidates = unmatched(recoverable, item_dates.where("dated"), ["dish_id"])
    candidates = materialize(
        candidates.select("dish_id", "menu_id").distinct(), "offers"
    )
    candidates = lookup(candidates, candidates.groupBy("menu_id").count(), ["menu_id"])
    selected = keep_max_by(candidates, ["dish_id"], struct("count", "menu_id"))

    menu_usage = union_all([items, selected.withColumn("needed", lit(True))]).groupBy(
        "menu_id"
    )
    menu_usage = menu_usage.agg(expr("count(needed) > 0 AS needed"))
    # A menu without items has no match in menu_usage, so its date is left unchanged.
    menus = lookup(menus, menu_usage, {"id": "menu_id"}, "left")
    repaired_date = (
        when(col("needed"), col("recovered").cast("string"))
        .when(
            expr("NOT needed AND NOT dated") & parse_iso_date("date").isNotNull(),
            lit(None),
        )
        .otherwise(col("date"))
    )
    return menus.withColumn("date", repaired_date)


def _repair_dish_summaries(
    data: Dataset, menus: DataFrame, items: DataFrame
) -> DataFrame:
    """Reconcile dish years and bounds with the items, and add ``usual_price`` for imputation."""
    years = menus.select("id", known_year().alias("year"))
    items_with_year = lookup(items, years, {"menu_id": "id"}, "left")
    dish_stats = items_with_year.groupBy("dish_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("price").alias(ITEM_PRICES.low),
        F.max("price").alias(ITEM_PRICES.high),
        _geometric_mean_price().alias("own_price"),
    )
    decade_prices = items_with_year.groupBy(
        floor_to_decade("year").alias("decade")
    ).agg(_geometric_mean_price().alias("level"))

    dishes = remember_given(data["dish"].distinct(), [*YEARS, *BOUNDS])
    dishes = lookup(
        _add_placeholder_parents(dishes, items, "dish_id"),
        dish_stats,
        {"id": "dish_id"},
        "left",
    )
    dishes = dishes.withColumn("decade", floor_to_decade("first_year"))
    dishes = lookup(dishes, decade_prices, ["decade"], "left")
    imputed_price = coalesce(
        clamp("own_price", *ITEM_PRICES),
        col(ITEM_PRICES.high),
        when(expr("lowest_price <= highest_price"), imputed(lit(None), *BOUNDS)),
        *BOUNDS,
        col("level"),
    )
    delete_reason = when(isnull("first_year"), "date_validity").when(
        isnull("usual_price"), "price_bounds"
    )
    return dishes.withColumn("usual_price", imputed_price).withColumns(
        {
            YEARS.low: col("first_year"),
            YEARS.high: col("last_year"),
            BOUNDS.low: least(BOUNDS.low, ITEM_PRICES.low, "usual_price"),
            BOUNDS.high: greatest(BOUNDS.high, ITEM_PRICES.high, "usual_price"),
            "lost_to": delete_reason,
        }
    )


def _geometric_mean_price() -> Column:
    """Return the geometric mean of the positive prices, rounded to cents.

    It is barely affected by an outlier such as a price that is off by a factor of 100.
    """
    return F.round(exp(avg(log("price"))), 2)


def _add_placeholder_parents(
    parents: DataFrame, children: DataFrame, foreign_key: str
) -> DataFrame:
    """Add a placeholder row, flagged ``restored``, for each missing parent a child references."""
    referenced_ids = children.select(col(foreign_key).alias("id")).distinct()
    placeholders = unmatched(referenced_ids, parents, ["id"]).withColumn(
        "restored", lit(True)
    )
    return union_all([parents, placeholders])


def _unused_menu_id(data: Dataset) -> int:
    """Return the highest unused negative id, for the placeholder menu of pages with no menu id."""
    used_ids = (
        data["menu"]
        .select("id")
        .union(data["menu_page"].select("menu_id"))
        .where("id < 0")
    )
    used_ids_with_zero = used_ids.union(
        create_literal_df(used_ids.sparkSession, [(0,)], "id bigint")
    )
    unused_ids = unmatched(
        used_ids_with_zero.selectExpr("try_subtract(id, 1) AS id"), used_ids, ["id"]
    )
    return unused_ids.agg(F.max("id")).first()[0]


def _filter_retained_rows(df: DataFrame) -> DataFrame:
    return df.where("lost_to IS NULL") if "lost_to" in df.columns else df


def _build_edit_log(df: DataFrame, table: str) -> DataFrame:
    def build_row_edits(
        affected_df: DataFrame, action: str, reason: Column
    ) -> DataFrame:
        log_columns = {
            "table_name": lit(table),
            "action": lit(action),
            "reason": reason,
        }
        return affected_df.withColumns(log_columns).select("id", *log_columns)

    reason_map = create_map(
        *(lit(part) for entry in _UPDATE_REASONS.items() for part in entry)
    )
    update_columns = {"action": lit("update"), "reason": reason_map[col("column_name")]}
    edits = [
        changed_cells(_filter_retained_rows(df), table).withColumns(update_columns)
    ]
    if "restored" in df.columns:
        edits.append(
            build_row_edits(
                _filter_retained_rows(df).where("restored"),
                "insert",
                lit("missing_parent"),
            )
        )
        df = df.where("restored IS NULL")
    if "lost_to" in df.columns:
        edits.append(
            build_row_edits(df.where("lost_to IS NOT NULL"), "delete", col("lost_to"))
        )
    if "copies" in df.columns:
        duplicates = _filter_retained_rows(df).where("copies > 1")
        edits.append(
            build_row_edits(duplicates, "delete_copies", lit("duplicate_keys"))
        )
    return union_all(edits)
