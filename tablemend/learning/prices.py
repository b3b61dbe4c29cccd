"""Predict menu item prices from period, menu and dish.

Inflation, restaurant price level and dish price level are multiplicative effects, so the model is
additive in log price.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
)

from tablemend.dataset import Dataset
from tablemend.functions.bounds import clamp
from tablemend.functions.missing import holds
from tablemend.functions.sampling import is_sampled
from tablemend.learning import HOLDOUT_FRACTION
from tablemend.learning.additive import AdditiveModel, Stage
from tablemend.operators.joins import lookup, union_all
from tablemend.operators.order_statistics import rank_descending
from tablemend.plans.auditing.checks import PRICE_BOUNDS
from tablemend.plans.menus import PAGE_DISH_KEY, distinct_rows, known_year, with_bounds
from tablemend.sources.files import child
from tablemend.sources.folders import load_dataset, open_dataset
from tablemend.sources.scratch import materialize, output_folder

PERIOD_YEARS = 5

# Cap each price's influence so that a typo cannot skew its menu or dish effect. Menus are fitted
# twice, because the menu effect is easier to estimate after controlling for dishes.
PRICE_STAGES = (
    Stage("period"),
    Stage("menu_id", 2.5),
    Stage("dish_id", 1.25),
    Stage("menu_id", 1.0),
)

# Log predictions are clamped to this magnitude to keep prices positive and finite.
_MAX_LOG_PRICE = 700.0

# Ratio of standard deviation to median absolute deviation (MAD) for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_MIN_DEVIATION = 0.05

# Beyond this many other prices for a dish or menu, prediction accuracy barely improves.
_MIN_PEERS = 4

_ERROR_TYPE_SQL = """
    CASE
        WHEN price < 0 THEN 'negative'
        WHEN price = 0 THEN 'zero'
        WHEN shift != 0 AND abs(log10(price / expected_price) - shift) < 0.3 THEN 'decimal_point'
        WHEN price > expected_price THEN 'too_high'
        ELSE 'too_low'
    END
"""
_SUGGESTED_PRICE_SQL = """
    CASE likely_slip
        WHEN 'negative' THEN -price
        WHEN 'decimal_point' THEN round(price / power(10, shift), 6)
        ELSE round(expected_price, 2)
    END
"""


def learn_item_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a price model on period, menu and dish, and impute missing prices."""
    model_dir = child(output_folder(spark, data_dir, output_dir), "price_model")
    is_labelled = isnotnull("log_price")
    items = _build_item_features(open_dataset(spark, data_dir)).withColumns(
        {
            "labelled": is_labelled,
            "held_out": is_labelled & is_sampled(HOLDOUT_FRACTION, "id", seed=seed),
        }
    )
    AdditiveModel.train(
        items.where("labelled AND NOT held_out"), "log_price", PRICE_STAGES, model_dir
    )
    predictions = AdditiveModel.load(spark, model_dir).predict(items, "estimate")
    return predictions.select(
        "id",
        "price",
        "labelled",
        "held_out",
        _estimated_price().alias("predicted_price"),
    ).withColumn("filled_price", coalesce("price", "predicted_price"))


def learn_price_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = 4.0,
    min_factor: float = 4.0,
) -> DataFrame:
    """Rank prices that are likely data entry errors, including those within the stored bounds.

    Each price is compared with a leave-one-out prediction from its period, menu and dish.
    ``anomaly_score`` is the absolute residual in standard deviations, estimated from predictions
    with the same capped peer counts. An item is flagged if it scores at least ``min_score`` and is
    off by at least ``min_factor``. Non-positive and non-finite prices are scored as if they were
    off by a factor of ten.
    """
    model_dir = child(output_folder(spark, data_dir, output_dir), "anomaly_model")
    dataset = load_dataset(spark, data_dir)
    items = _build_item_features(dataset)
    valid_items = items.where("log_price IS NOT NULL")
    AdditiveModel.train(valid_items, "log_price", PRICE_STAGES, model_dir)
    model = AdditiveModel.load(spark, model_dir)

    invalid_items = items.where("price IS NOT NULL AND log_price IS NULL")
    predictions = union_all(
        [
            model.predict_from_others(valid_items, "log_price", "estimate"),
            model.predict(invalid_items, "estimate"),
        ]
    )
    anomalies = _add_anomaly_scores(predictions).where(
        (col("anomaly_score") >= min_score) & (col("gap") >= math.log(min_factor))
        | isnull("log_price")
    )
    report = (
        with_bounds(anomalies, dataset)
        .withColumn("expected_price", _estimated_price())
        .withColumn("shift", expr("rint(log10(price / expected_price))"))
        .withColumn("likely_slip", expr(_ERROR_TYPE_SQL))
        .select(
            "id",
            "dish_id",
            "menu_id",
            "menu_year",
            "price",
            "expected_price",
            "anomaly_score",
            "likely_slip",
            expr(_SUGGESTED_PRICE_SQL).alias("suggested_price"),
            holds(expr(PRICE_BOUNDS.holds)).alias("within_stored_bounds"),
        )
    )
    return rank_descending(
        materialize(report, "suspects"), "anomaly_score", "review_rank"
    )


def _build_item_features(dataset: Dataset) -> DataFrame:
    """Return distinct items with their features, and ``log_price`` for positive, finite prices."""
    menus = distinct_rows(dataset, "menu", known_year().alias("menu_year"))
    pages = lookup(
        distinct_rows(dataset, "menu_page", "menu_id"), menus, {"menu_id": "id"}, "left"
    )
    items = distinct_rows(dataset, "menu_item", *PAGE_DISH_KEY, "price")
    items = lookup(items, pages, {"menu_page_id": "id"}, "left").selectExpr(
        "id",
        "dish_id",
        "menu_id",
        "menu_year",
        "price",
        f"menu_year DIV {PERIOD_YEARS} AS period",
        "if(price < double('infinity'), ln(price), NULL) AS log_price",
    )
    return materialize(items, "items")


def _estimated_price() -> Column:
    return exp(clamp("estimate", lit(-_MAX_LOG_PRICE), lit(_MAX_LOG_PRICE)))


def _add_anomaly_scores(predictions: DataFrame) -> DataFrame:
    """Add ``gap`` (the absolute log residual) and ``anomaly_score`` for each price."""
    peer_counts = {
        f"{feature}_peers": expr(
            f"if({feature} IS NULL, 0, least({feature}_peers, {_MIN_PEERS}))"
        )
        for feature in ("dish_id", "menu_id")
    }
    abs_residual = coalesce(
        F.abs(col("log_price") - col("estimate")), lit(math.log(10))
    )
    residuals = materialize(
        predictions.withColumns({**peer_counts, "gap": abs_residual}), "gaps"
    )
    median_residual = percentile_approx("gap", 0.5, 1000)
    deviations = (
        residuals.where("log_price IS NOT NULL")
        .groupBy(*peer_counts)
        .agg((median_residual * _MAD_SCALE_FACTOR).alias("deviation"))
    )
    # Small enough to broadcast: one row per pair of capped peer counts.
    joined = lookup(residuals, broadcast(deviations), list(peer_counts), "left")
    deviation = greatest("deviation", lit(_MIN_DEVIATION))
    return joined.withColumn("anomaly_score", col("gap") / deviation)
