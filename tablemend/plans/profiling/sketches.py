"""Approximate item statistics computed from sketches whose size does not grow with the data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from tablemend.functions.times import format_year
from tablemend.operators.frequent_values import find_frequent_values
from tablemend.operators.joins import union_all
from tablemend.operators.record_times import to_utc_instant
from tablemend.plans.menus import PAGE_DISH_KEY, distinct_rows
from tablemend.session import run_together
from tablemend.sources.folders import open_dataset, read_table, write_parquet
from tablemend.sources.scratch import output_folder

# 2**14 buckets take 16 KB at most and have a standard error below 1%.
HLL_LOG_BUCKETS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

FOREIGN_KEY_COLUMNS = {"menu_item": PAGE_DISH_KEY, "menu_page": ("menu_id",)}

# The input expression for each sketch. xxhash64 skips nulls, so the pair hash includes a flag to
# distinguish which column was null.
_CARDINALITY_EXPRS = {
    "dishes": "dish_id",
    "pages": "menu_page_id",
    "pairs": "xxhash64(isnull(dish_id), dish_id, menu_page_id)",
}


def approx_key_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of dishes, pages and page-dish pairs, by creation year and overall.

    Yearly HyperLogLog sketches are written to ``key_sketches`` and merged to compute the totals.
    """
    folder = output_folder(spark, data_dir, output_dir)
    items = read_table(spark, data_dir, "menu_item")
    year = trunc(to_utc_instant(items, "created_at").cast("date"), "year")
    yearly_sketches = items.groupBy(year.alias("period")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(F.expr(expr), HLL_LOG_BUCKETS).alias(name)
            for name, expr in _CARDINALITY_EXPRS.items()
        ),
    )
    yearly_sketches = yearly_sketches.withColumn(
        "period", coalesce(format_year("period"), lit("unknown"))
    )
    stored_sketches = write_parquet(yearly_sketches, folder, "key_sketches")
    return (
        stored_sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _CARDINALITY_EXPRS
            ),
        )
    )


def approx_dish_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per dish, as bounds that are robust to typos."""
    items = distinct_rows(
        open_dataset(spark, data_dir), "menu_item", "dish_id", "price"
    )
    dishes = (
        items.where("dish_id IS NOT NULL AND price IS NOT NULL")
        .groupBy("dish_id")
        .agg(
            count("*").alias("priced_items"),
            percentile_approx(
                "price", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    quantiles = (
        col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return dishes.select("dish_id", "priced_items", *quantiles)


def hot_foreign_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find foreign key values with an unusually large share of rows, such as catch-all dishes."""
    data = open_dataset(spark, data_dir)

    def find_hot_keys(table: str) -> DataFrame:
        return find_frequent_values(
            data[table], FOREIGN_KEY_COLUMNS[table], min_share
        ).selectExpr(
            f"'{table}.' || column_name AS column_name",
            "value AS key_value",
            "value_rows AS estimated_rows",
            "table_rows",
        )

    return union_all(
        run_together(
            spark, [partial(find_hot_keys, table) for table in FOREIGN_KEY_COLUMNS]
        )
    )
