"""Reports on cleaned data: residual violations, price repair impact and price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    try_divide,
    when,
    year,
)

from tablemend.functions.dates import floor_to_decade
from tablemend.functions.missing import null_to_zero
from tablemend.operators.joins import lookup, union_all
from tablemend.operators.order_statistics import exact_median
from tablemend.plans.auditing.checks import year_range
from tablemend.plans.cleaning.full_run import clean
from tablemend.plans.menus import (
    PAGE_DISH_KEY,
    PLAUSIBLE_YEARS,
    distinct_rows,
    with_menu,
)
from tablemend.sources.folders import load_dataset
from tablemend.sources.scratch import materialize

# Why no price can satisfy a cleaned dish's bounds; null if the bounds are valid.
_PRICE_CAUSE = """
    CASE
        WHEN lowest_price <= highest_price THEN NULL
        WHEN lowest_price IS NULL OR highest_price IS NULL THEN 'one_sided'
        WHEN both_given THEN 'stored_inverted'
        ELSE 'fill_inverted'
    END
"""


def residual_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the violations that remain after cleaning, with their causes, for manual correction."""
    data = load_dataset(spark, data_dir)
    has_both_bounds = expr("lowest_price IS NOT NULL AND highest_price IS NOT NULL")
    cleaned = clean(
        data.replace(dish=data["dish"].withColumn("both_given", has_both_bounds))
    )

    first_year, last_year = PLAUSIBLE_YEARS
    dishes = year_range().offenders(cleaned)
    dish_violations = dishes.selectExpr(
        "'date_validity' AS check_name",
        "id",
        "id AS dish_id",
        f"if(first_appeared < {first_year}, 'before_{first_year}', 'after_{last_year}') AS cause",
    )
    invalid_bounds = (
        cleaned["dish"].selectExpr("id", f"{_PRICE_CAUSE} AS price_cause").dropna()
    )
    # Cleaning ends with a join on dish. Without materializing, a second join on that key
    # could not split skewed partitions.
    items = materialize(
        cleaned["menu_item"].select("id", "dish_id", "created_at"), "items"
    )
    item_checks = lookup(items, invalid_bounds, {"dish_id": "id"}, "left").selectExpr(
        "id",
        "dish_id",
        """stack(
            2,
            'time_order', if(created_at IS NULL, 'no_created_at', NULL),
            'price_bounds', price_cause
        ) AS (check_name, cause)""",
    )
    return dish_violations.unionByName(item_checks.where("cause IS NOT NULL"))


def price_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare item counts and prices before and after cleaning, by menu decade."""
    data = load_dataset(spark, data_dir)
    items_with_original_price = data["menu_item"].withColumn(
        "given_price", col("price")
    )
    cleaned_items = clean(data.replace(menu_item=items_with_original_price))[
        "menu_item"
    ]
    stages = {
        "before": distinct_rows(data, "menu_item", "menu_page_id", "price"),
        "after": cleaned_items.select("menu_page_id", "price", "given_price"),
    }
    items = union_all(
        df.withColumn("stage", lit(stage)) for stage, df in stages.items()
    )
    items = with_menu(items, data).withColumn(
        "decade", floor_to_decade(year("menu_date"))
    )
    price_counts = items.groupBy("decade", "stage", "price").agg(
        count("*").alias("items"),
        expr("count_if(given_price IS NULL) AS imputed"),
        expr("count_if(price > given_price) AS raised"),
        expr("count_if(price < given_price) AS lowered"),
    )
    price_counts = materialize(price_counts, "prices")

    group_cols = ["decade", "stage"]
    totals = price_counts.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in ("items", "imputed", "raised", "lowered")
        ),
        expr(
            "sum(price * items) / sum(items) FILTER (WHERE price IS NOT NULL) AS mean"
        ),
    )
    medians = exact_median(price_counts, group_cols, "price", "median", weight="items")

    def get_stage_metric(stage: str, metric: str) -> Column:
        return F.max(when(col("stage") == stage, col(metric)))

    return (
        lookup(totals, medians, group_cols, "left")
        .groupBy("decade")
        .agg(
            *(
                null_to_zero(get_stage_metric(stage, "items")).alias(f"items_{stage}")
                for stage in stages
            ),
            *(
                null_to_zero(get_stage_metric("after", name)).alias(name)
                for name in ("imputed", "raised", "lowered")
            ),
            *(
                get_stage_metric(stage, "mean").alias(f"mean_{stage}")
                for stage in stages
            ),
            *(
                get_stage_metric(stage, "median").alias(f"median_{stage}")
                for stage in stages
            ),
        )
    )


def dish_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned items into item counts, menu counts and price statistics per dish and year."""
    data = load_dataset(spark, data_dir)
    items = with_menu(clean(data)["menu_item"].select(*PAGE_DISH_KEY, "price"), data)
    items = items.where("menu_date IS NOT NULL").select(
        "dish_id", year("menu_date").alias("menu_year"), "menu_id", "price"
    )
    items = materialize(items, "dated_items")

    group_cols = ["dish_id", "menu_year"]
    yearly_stats = items.groupBy(*group_cols).agg(
        count("*").alias("items"),
        count_distinct("menu_id").alias("menus"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    # Valid dates span fewer than 600 years, which bounds the size of each window partition.
    dish_window = Window.partitionBy("dish_id").orderBy("menu_year")
    return lookup(
        yearly_stats,
        exact_median(items, group_cols, "price", "median_price"),
        group_cols,
    ).select(
        *group_cols,
        "items",
        "menus",
        "min_price",
        "median_price",
        "max_price",
        lag("menu_year").over(dish_window).alias("previous_year"),
        try_divide("median_price", lag("median_price").over(dish_window)).alias(
            "price_ratio"
        ),
    )
