"""Entity matching for dish records, trained on pairs labelled by curators."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    log,
    log1p,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    when,
)

from tablemend.functions.missing import null_to_zero
from tablemend.functions.sampling import is_sampled
from tablemend.functions.text import sorted_distinct_words, words
from tablemend.learning import HOLDOUT_FRACTION
from tablemend.operators.joins import lookup
from tablemend.plans.menus import BOUNDS, PLAUSIBLE_YEARS, YEARS
from tablemend.sources.files import child, replacing
from tablemend.sources.folders import read_table
from tablemend.sources.schemas import pick
from tablemend.sources.scratch import materialize, output_folder


def learn_dish_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a match classifier on labelled dish pairs and score every pair."""
    model_path = child(output_folder(spark, data_dir, output_dir), "match_model")
    dishes = _build_dish_features(read_table(spark, data_dir, "dish"))
    pairs = read_table(spark, data_dir, "dish_pair_review")
    for side in ("a", "b"):
        pairs = lookup(
            pairs, dishes.withColumnRenamed("dish", side), {f"dish_id_{side}": "id"}
        )

    id_cols = ("dish_id_a", "dish_id_b")
    is_holdout = is_sampled(
        HOLDOUT_FRACTION, least(*id_cols), greatest(*id_cols), seed=seed
    )
    pairs = pairs.select(
        "pair_id",
        "same_dish",
        (isnotnull("same_dish") & is_holdout).alias("held_out"),
        pair_features(col("a"), col("b")).alias("features"),
    )
    pairs = materialize(pairs, "pairs").withColumn(
        "features", array_to_vector("features")
    )

    train_df = pairs.where("same_dish IS NOT NULL AND NOT held_out")
    train_df = train_df.withColumn("label", col("same_dish").cast("double"))
    if train_df.select("label").distinct().count() < 2:
        probability = lit(None).cast("double")
    else:
        model = LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4).fit(train_df)
        with replacing(spark, model_path) as save_path:
            model.save(save_path)
        pairs = LogisticRegressionModel.load(model_path).transform(pairs)
        probability = F.round(vector_to_array("probability")[1], 6)
    return pairs.select(
        "pair_id", "same_dish", "held_out", probability.alias("match_probability")
    )


def _build_dish_features(dishes: DataFrame) -> DataFrame:
    name = coalesce("name", lit(""))
    year = col(YEARS.low)
    price = coalesce(*BOUNDS)
    features = struct(
        array_join(words(name), " ").alias("text"),
        sorted_distinct_words(name).alias("words"),
        regexp_extract_all(name, lit(r"\d+"), 0).alias("numbers"),
        when(year.between(*PLAUSIBLE_YEARS), year).alias("year"),
        when(price < float("inf"), log(price)).alias("log_price"),
    )
    distinct_dishes = pick(dishes, "id", "name", YEARS.low, *BOUNDS).distinct()
    return materialize(distinct_dishes.select("id", features.alias("dish")), "dishes")


def pair_features(left: Column, right: Column) -> Column:
    """Build an array of symmetric distance features for a pair of dishes."""
    left_only = array_except(left.words, right.words)
    right_only = array_except(right.words, left.words)
    edit_distance = levenshtein(left.text, right.text)
    unordered_distance = least(
        edit_distance,
        levenshtein(array_join(left_only, ""), array_join(right_only, "")),
    )
    union_size = size(array_union(left.words, right.words))
    features = [
        log1p(edit_distance),
        log1p(unordered_distance),
        least(unordered_distance, lit(4)),
        try_divide(unordered_distance, greatest(length(left.text), length(right.text))),
        try_divide(size(left_only) + size(right_only), union_size),
        log1p(F.abs(length(left.text) - length(right.text))),
        union_size == 0,
        left.numbers != right.numbers,
        log1p(F.abs(left.year - right.year)),
        (left.year - right.year).isNull(),
        log1p(F.abs(left.log_price - right.log_price)),
        (left.log_price - right.log_price).isNull(),
    ]
    return array(*(null_to_zero(feature.cast("double")) for feature in features))
