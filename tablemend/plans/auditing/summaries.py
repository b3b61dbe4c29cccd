"""Audits of the denormalized item aggregates stored on menus and dishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
    year,
)

from tablemend.dataset import Dataset
from tablemend.functions.bounds import clamp, get_violated_bound
from tablemend.functions.dates import floor_to_decade
from tablemend.functions.missing import is_distinct_from, null_to_zero
from tablemend.operators.joins import lookup, union_all
from tablemend.plans.menus import (
    BOUNDS,
    ITEM_PRICES,
    PAGE_DISH_KEY,
    distinct_rows,
    menu_sizes,
    with_bounds,
    with_menu,
)
from tablemend.sources.folders import load_dataset, open_dataset
from tablemend.sources.schemas import pick

STORED_COUNTS = {
    "menu": ("page_count", "item_count"),
    "dish": ("times_appeared", "menus_appeared"),
}

_BOUNDS_STATUS_SQL = """
    CASE
        WHEN lowest_price IS NULL AND highest_price IS NULL THEN 'no_bounds'
        WHEN lowest_price IS NULL OR highest_price IS NULL THEN 'one_sided'
        WHEN lowest_price > highest_price THEN 'inverted'
        WHEN observed_low IS NULL THEN 'unobserved'
        WHEN observed_low < lowest_price OR observed_high > highest_price THEN 'too_narrow'
        WHEN observed_low > lowest_price OR observed_high < highest_price THEN 'too_wide'
        ELSE 'exact'
    END
"""


def check_dish_price_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dish's stored bounds against its observed prices, before any are clamped."""
    data = open_dataset(spark, data_dir)
    items = distinct_rows(data, "menu_item", "dish_id", "price").where(
        "price IS NOT NULL"
    )
    price_stats = items.groupBy("dish_id").agg(
        count("*").alias("priced_items"),
        F.min("price").alias(ITEM_PRICES.low),
        F.max("price").alias(ITEM_PRICES.high),
    )
    return lookup(
        distinct_rows(data, "dish", *BOUNDS), price_stats, {"id": "dish_id"}, "left"
    ).select(
        "id",
        *BOUNDS,
        null_to_zero("priced_items").alias("priced_items"),
        *ITEM_PRICES,
        expr(_BOUNDS_STATUS_SQL).alias("verdict"),
    )


def worst_dishes_per_decade(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List the top ``places`` dishes per menu decade by number of out-of-bounds prices."""
    data = load_dataset(spark, data_dir)
    items = distinct_rows(data, "menu_item", *PAGE_DISH_KEY, "price").where(
        "price IS NOT NULL"
    )
    items = with_bounds(
        with_menu(items, data).where("menu_date IS NOT NULL"), data, "inner"
    )
    is_out_of_bounds = get_violated_bound("price", *BOUNDS).isNotNull()
    gap = when(is_out_of_bounds, F.abs(col("price") - clamp("price", *BOUNDS)))
    dish_stats = items.groupBy(
        floor_to_decade(year("menu_date")).alias("decade"), "dish_id"
    ).agg(
        count("*").alias("priced_items"),
        count(gap).alias("outside_items"),
        F.max(gap).alias("largest_gap"),
    )
    # Spark also applies the window limit before the shuffle, so no task receives a whole decade.
    rank_window = Window.partitionBy("decade").orderBy(desc("outside_items"), "dish_id")
    top_dishes = (
        dish_stats.where("outside_items > 0")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
    )
    with_names = lookup(
        top_dishes, pick(data["dish"], "id", "name").distinct(), {"dish_id": "id"}
    )
    return with_names.select(
        "decade",
        "place",
        "dish_id",
        "name",
        "priced_items",
        "outside_items",
        "largest_gap",
    )


def compute_actual_counts(data: Dataset) -> dict[str, DataFrame]:
    """Compute a struct of ``actual`` counts for each ``menu`` and ``dish`` id that has children.

    The struct's field names match the columns in ``STORED_COUNTS``.
    """
    items = with_menu(distinct_rows(data, "menu_item", *PAGE_DISH_KEY), data, "left")
    dish_counts_sql = (
        "struct(count(*) AS times_appeared, count(DISTINCT menu_id) AS menus_appeared)"
    )
    menu_counts_sql = "struct(pages AS page_count, items AS item_count)"
    return {
        "menu": menu_sizes(data).selectExpr(
            "menu_id AS id", f"{menu_counts_sql} AS actual"
        ),
        "dish": items.groupBy(col("dish_id").alias("id")).agg(
            expr(f"{dish_counts_sql} AS actual")
        ),
    }


def check_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the menus and dishes whose stored page, item or menu counts are stale."""
    data = load_dataset(spark, data_dir)
    return union_all(
        _find_stale_counts(data[table], counts, table)
        for table, counts in compute_actual_counts(data).items()
    )


def _find_stale_counts(
    df: DataFrame, actual_counts: DataFrame, table: str
) -> DataFrame:
    df = lookup(
        pick(df, "id", *STORED_COUNTS[table]).distinct(), actual_counts, ["id"], "left"
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("bigint").alias("stored_count"),
            null_to_zero(col("actual")[name]).alias("actual_count"),
        )
        for name in STORED_COUNTS[table]
    ]
    unpivoted = df.select(
        lit(table).alias("table_name"), "id", inline(array(*comparisons))
    )
    return unpivoted.where(is_distinct_from("stored_count", "actual_count"))
