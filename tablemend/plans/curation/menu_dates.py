"""Recover or impute missing and invalid menu dates, so that fewer dishes are dropped as undated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnull,
    trim,
    try_divide,
    var_pop,
    when,
)

from tablemend.dataset import Dataset
from tablemend.functions.dates import (
    DATE_FORMATS,
    date_form,
    parse_date_any_format,
    is_supported_date,
)
from tablemend.functions.missing import null_to_zero
from tablemend.operators.joins import lookup, matching
from tablemend.plans.menus import (
    PLAUSIBLE_YEARS,
    distinct_rows,
    known_year,
    menu_dishes,
    menu_sizes,
)
from tablemend.sources.folders import open_dataset
from tablemend.sources.scratch import materialize

# Query planning slows down as iterations accumulate, so truncate the lineage at this interval.
_PASSES_PER_PLAN = 2

# Variance, in years squared, of the year estimate from a dish that appears on only one menu.
_DISH_YEAR_VARIANCE = 400

# Corrections further than this from the dish-based estimate are too unreliable to suggest.
_MAX_YEARS_FROM_DISHES = 25

_NEAREST_CORRECTION = f"""
    array_min(transform(
        filter(
            sequence({PLAUSIBLE_YEARS[0]}, {PLAUSIBLE_YEARS[1]}),
            meant -> abs(meant - dishes_year) <= {_MAX_YEARS_FROM_DISHES} AND (
                meant % 100 = typed_year % 100 OR levenshtein(string(meant), string(typed_year)) = 1
            )
        ),
        meant -> struct(abs(meant - dishes_year) AS distance, meant AS year)
    )).year
"""


def parse_menu_date(col_name: str = "date") -> Column:
    """Trim and parse a menu date in any known format, returning null if invalid or out of range."""
    parsed_date = parse_date_any_format(trim(col_name))
    return when(is_supported_date(parsed_date), parsed_date)


def recover_menu_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse menu dates using additional formats and report why the rest are unusable."""
    data = open_dataset(spark, data_dir)
    trimmed_date = trim("date")
    menus = distinct_rows(data, "menu", "date").withColumns(
        {
            "date_form": date_form(trimmed_date),
            "day": parse_date_any_format(trimmed_date),
        }
    )
    status = (
        when(trimmed_date.isNull() | (trimmed_date == ""), "missing")
        .when(isnull("date_form"), "unreadable")
        .when(isnull("day"), "impossible")
        .when(~is_supported_date("day"), "out_of_range")
        .when((col("date_form") == "iso") & (trimmed_date == col("date")), "usable")
        .otherwise("recovered")
    )
    return lookup(menus, menu_sizes(data), {"id": "menu_id"}, "left").select(
        "id",
        "date_form",
        status.alias("status"),
        when(is_supported_date("day"), col("day")).alias("menu_date"),
        null_to_zero("items").alias("items"),
    )


def propagate_menu_years(
    spark: SparkSession, data_dir: str, passes: int = 10
) -> DataFrame:
    """Estimate the years of undated menus by propagating years across the menu-dish graph.

    Each pass assigns every dish the mean year of its menus, then every undated menu the mean year
    of its dishes. Dated menus never change, so they are aggregated once, outside the loop.
    """
    data = open_dataset(spark, data_dir)
    edges = _menu_dish_years(data)
    known_year_totals = edges.groupBy("dish_id").agg(
        null_to_zero(F.sum("known_year")).alias("known_sum"),
        count("known_year").alias("known_count"),
    )
    undated_edges = edges.where("known_year IS NULL").drop("known_year")
    undated_edges = materialize(
        lookup(undated_edges, known_year_totals, ["dish_id"]), "links"
    )

    estimates = undated_edges.limit(0).selectExpr(
        "menu_id", "0D AS estimated_year", "0 AS first_round", "0L AS dishes"
    )
    for iteration in range(1, passes + 1):
        estimates = _update_year_estimates(undated_edges, estimates)
        if iteration % _PASSES_PER_PLAN == 0 and iteration < passes:
            estimates = materialize(estimates, "estimates")

    menus = (
        data["menu"].where(known_year().isNull()).selectExpr("id AS menu_id").distinct()
    )
    return lookup(menus, estimates, ["menu_id"], "left").withColumn(
        "dishes", null_to_zero("dishes")
    )


def correct_mistyped_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a year for each menu whose date is well formed but implausible, such as 2928-03-26.

    Candidates are plausible years that differ from the typed year by one edit or only in the
    century. The one closest to ``dishes_year`` is suggested, if it is within tolerance.
    ``dishes_year`` is the mean year in which the menu's dishes appear on other menus, weighted by
    inverse variance so that short-lived dishes count most.
    """
    data = open_dataset(spark, data_dir)
    typed_year = when(
        col("date").rlike(DATE_FORMATS["iso"]), expr("int(left(date, 4))")
    )
    outlier_menus = distinct_rows(data, "menu", "date", typed_year.alias("typed_year"))
    outlier_menus = outlier_menus.where(~col("typed_year").between(*PLAUSIBLE_YEARS))

    edges = _menu_dish_years(data)
    dish_year_stats = edges.dropna().groupBy("dish_id")
    dish_year_stats = dish_year_stats.agg(
        avg("known_year").alias("year"),
        (1 / (var_pop("known_year") + _DISH_YEAR_VARIANCE / count("*"))).alias(
            "weight"
        ),
    )
    estimates = (
        lookup(
            matching(edges, outlier_menus, {"menu_id": "id"}),
            dish_year_stats,
            ["dish_id"],
        )
        .groupBy("menu_id")
        .agg(expr("round(sum(weight * year) / sum(weight), 3) AS dishes_year"))
    )
    return lookup(outlier_menus, estimates, {"id": "menu_id"}, "left").selectExpr(
        "id AS menu_id",
        "date",
        "typed_year",
        "dishes_year",
        f"{_NEAREST_CORRECTION} AS suggested_year",
    )


def _menu_dish_years(data: Dataset) -> DataFrame:
    """Return the menu-dish pairs with the menu's ``known_year``, null if missing or implausible."""
    year = F.year("menu_date")
    plausible_year = when(year.between(*PLAUSIBLE_YEARS), year).alias("known_year")
    return menu_dishes(data).select("menu_id", "dish_id", plausible_year)


def _update_year_estimates(edges: DataFrame, estimates: DataFrame) -> DataFrame:
    dish_estimates = (
        lookup(edges, estimates, ["menu_id"], "left")
        .groupBy("dish_id", "known_sum", "known_count")
        .agg(
            try_divide(
                col("known_sum") + null_to_zero(F.sum("estimated_year")),
                col("known_count") + count("estimated_year"),
            ).alias("year"),
            expr("if(known_count > 0, 1, min(first_round) + 1) AS reached_in"),
        )
        .select("dish_id", "year", "reached_in")
    )
    return (
        lookup(edges, dish_estimates, ["dish_id"])
        .groupBy("menu_id")
        .agg(
            avg("year").alias("estimated_year"),
            F.min("reached_in").alias("first_round"),
            count("*").alias("dishes"),
        )
    )
