"""Predict a menu's year from its contents.

Dishes, establishments and prices all change over time. Year statistics for each dish, sponsor and
venue type are stored in a table, which scales to any cardinality. A small linear regression
combines the resulting target encodings with the menu's price level.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from tablemend.dataset import Dataset
from tablemend.functions.bounds import clamp
from tablemend.functions.missing import null_to_zero
from tablemend.functions.sampling import is_sampled
from tablemend.functions.text import word_set_key
from tablemend.learning import HOLDOUT_FRACTION
from tablemend.operators.joins import lookup
from tablemend.plans.menus import (
    PAGE_DISH_KEY,
    PLAUSIBLE_YEARS,
    distinct_rows,
    known_year,
)
from tablemend.sources.files import child, replacing
from tablemend.sources.folders import open_dataset, write_parquet
from tablemend.sources.schemas import pick
from tablemend.sources.scratch import materialize, output_folder

FEATURE_KINDS = ("dish", "sponsor", "venue")

# Prior variance, in years squared, for a feature value with fewer than two observations.
_PRIOR_VARIANCE = 400.0

_MIDDLE_YEAR = sum(PLAUSIBLE_YEARS) // 2


def learn_menu_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a model on menu contents to predict missing years and detect mistyped ones."""
    model_dir = child(output_folder(spark, data_dir, output_dir), "year_model")
    dataset = open_dataset(spark, data_dir)
    menus = _split_menus(dataset, seed)
    menu_features = materialize(_extract_menu_features(dataset, menus), "clues")

    year_stats = menu_features.where("label IS NOT NULL").groupBy("kind", "clue")
    year_stats = year_stats.agg(
        count("*").alias("seen"),
        F.sum("label").alias("total"),
        F.sum(col("label") * col("label")).alias("squares"),
    )
    encodings = _target_encode(
        menu_features, write_parquet(year_stats, model_dir, "clue_years")
    )
    df = lookup(menus, encodings, ["menu_id"], "left").select(
        "menu_id",
        "known_year",
        "held_out",
        "label",
        _build_features().alias("features"),
    )
    df = materialize(df, "menus").withColumn("features", array_to_vector("features"))

    train_df = df.where("label IS NOT NULL")
    if train_df.isEmpty():
        year = lit(None).cast("double")
    else:
        model_path = child(model_dir, "regression")
        model = LinearRegression(solver="normal", regParam=0.01).fit(train_df)
        with replacing(spark, model_path) as save_path:
            model.save(save_path)
        df = LinearRegressionModel.load(model_path).transform(df)
        min_year, max_year = (lit(float(bound)) for bound in PLAUSIBLE_YEARS)
        year = F.round(clamp(col("prediction") + _MIDDLE_YEAR, min_year, max_year), 2)
    return df.select("menu_id", "known_year", "held_out", year.alias("predicted_year"))


def _split_menus(dataset: Dataset, seed: int) -> DataFrame:
    """Deduplicate menus and flag the holdout set.

    Only training rows have a non-null ``label``, which is the centred year.
    """
    menus = pick(dataset["menu"], "id", "date", "sponsor", "venue").distinct()
    year = known_year()
    is_holdout = year.isNotNull() & is_sampled(HOLDOUT_FRACTION, "id", seed=seed)
    return menus.select(
        col("id").alias("menu_id"),
        year.alias("known_year"),
        is_holdout.alias("held_out"),
        when(~is_holdout, (year - _MIDDLE_YEAR).cast("double")).alias("label"),
        word_set_key("sponsor").alias("sponsor"),
        word_set_key("venue").alias("venue"),
    )


def _extract_menu_features(dataset: Dataset, menus: DataFrame) -> DataFrame:
    """Return one row per dish, sponsor and venue of each menu. Dish rows include the log price."""
    items = dataset["menu_item"].select(*PAGE_DISH_KEY, "price").distinct()
    pages = distinct_rows(dataset, "menu_page", "menu_id")
    pages = lookup(pages, menus.select("menu_id", "label"), ["menu_id"])
    dish_features = (
        lookup(items, pages, {"menu_page_id": "id"})
        .groupBy("menu_id", "label", "dish_id")
        .agg(expr("min(if(price < double('infinity'), ln(price), NULL)) AS log_price"))
        .selectExpr(
            "menu_id", "label", "'dish' AS kind", "string(dish_id) AS clue", "log_price"
        )
    )
    name_features = menus.unpivot(
        ["menu_id", "label"], ["sponsor", "venue"], "kind", "clue"
    )
    return dish_features.unionByName(name_features, allowMissingColumns=True)


def _target_encode(menu_features: DataFrame, year_stats: DataFrame) -> DataFrame:
    """Aggregate inverse-variance-weighted year encodings per menu and feature kind.

    Encodings exclude the menu's own year (leave-one-out) to avoid target leakage, so training
    menus are encoded the same way as unseen ones.
    """
    own_label = null_to_zero("label")
    peer_count = nullif(col("seen") - isnotnull("label").cast("int"), lit(0))
    mean = (col("total") - own_label) / peer_count
    sum_sq_deviations = (
        col("squares") - own_label * own_label - peer_count * mean * mean
    )
    variance = (sum_sq_deviations + _PRIOR_VARIANCE) / peer_count * (1 + 1 / peer_count)
    weighted_df = lookup(menu_features, year_stats, ["kind", "clue"], "left").select(
        "menu_id",
        "kind",
        "log_price",
        mean.alias("year"),
        (1 / variance).alias("weight"),
    )
    sum_exprs = (
        expr(f"sum({value}) FILTER (WHERE kind = '{kind}') AS {kind}_{name}")
        for kind in FEATURE_KINDS
        for name, value in (("weight", "weight"), ("years", "weight * year"))
    )
    return weighted_df.groupBy("menu_id").agg(
        avg("log_price").alias("price_level"), *sum_exprs
    )


def _build_features() -> Column:
    """Build the feature array from the dish-based year estimate and auxiliary features.

    Interaction terms let price, sponsor and venue count for more when that estimate is uncertain.
    """

    def estimate(kind: str) -> tuple[Column, Column]:
        weight = null_to_zero(f"{kind}_weight") + 1 / _PRIOR_VARIANCE
        return null_to_zero(f"{kind}_years") / weight, 1 / _PRIOR_VARIANCE / weight

    dish_year, uncertainty = estimate("dish")
    log_price = null_to_zero("price_level")
    is_unpriced = isnull("price_level").cast("double")
    aux = [
        log_price,
        log_price * log_price,
        is_unpriced,
        estimate("sponsor")[0],
        estimate("venue")[0],
    ]
    return array(
        dish_year,
        uncertainty,
        uncertainty * dish_year,
        *aux,
        *(uncertainty * x for x in aux),
    )
