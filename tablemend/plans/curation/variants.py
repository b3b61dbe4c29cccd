"""Entity resolution for dishes with variant spellings and menus duplicated under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from tablemend.dataset import Dataset
from tablemend.functions.missing import null_to_zero
from tablemend.functions.text import normalized_text_key, word_set_key
from tablemend.operators import salted
from tablemend.operators.components import connected_components
from tablemend.operators.joins import lookup
from tablemend.operators.one_edit import find_single_edit_edges
from tablemend.operators.similar_sets import cluster_similar_sets, similar_sets
from tablemend.plans.menus import count_items_by, menu_dishes
from tablemend.sources.folders import open_dataset, write_parquet_dataset
from tablemend.sources.schemas import pick
from tablemend.sources.scratch import materialize, output_folder


def merge_dish_name_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge dishes whose names have the same set of words, and remap their items.

    Each group is merged into its lowest id. Writes the ``dish`` and ``menu_item`` tables, and
    returns the id mapping with each dish's item counts before and after the merge.
    """
    folder = output_folder(spark, data_dir, output_dir)
    data = open_dataset(spark, data_dir)
    # Word keys never contain "#", so the fallback key for a name without words cannot collide.
    match_key = coalesce(
        word_set_key("name"), concat(lit("#"), col("id").cast("string"))
    )
    dishes = lookup(
        _dishes_with_match_key(data, match_key),
        count_items_by(data, "dish_id"),
        {"id": "dish_id"},
        "left",
    )
    dishes = materialize(dishes.withColumn("items", null_to_zero("items")), "dishes")
    groups = dishes.groupBy("key").agg(
        F.min("id").alias("kept_id"),
        count("*").alias("variants"),
        F.sum("items").alias("total"),
    )
    merge_report = lookup(dishes, groups, ["key"]).selectExpr(
        "id",
        "kept_id",
        "variants",
        "items AS items_before",
        "if(id = kept_id, total, 0) AS items_after",
    )
    merge_report = materialize(merge_report, "fates")

    id_mapping = merge_report.where("id != kept_id").selectExpr(
        "id", "kept_id AS _kept_id"
    )
    items = salted.lookup(data["menu_item"], id_mapping, {"dish_id": "id"}, "left")
    items = items.withColumn("dish_id", coalesce("_kept_id", "dish_id"))
    tables = {
        "dish": salted.unmatched(data["dish"], id_mapping, ["id"]).distinct(),
        "menu_item": items.drop("_kept_id"),
    }
    write_parquet_dataset(spark, Dataset(tables), folder)
    return merge_report


def dish_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dishes into connected components of names that are one character edit apart."""
    dishes = _dishes_with_match_key(
        open_dataset(spark, data_dir), normalized_text_key("name")
    )
    spellings = dishes.where("key IS NOT NULL").groupBy("key")
    spellings = spellings.agg(F.min("id").alias("first_id"), count("*").alias("dishes"))
    spellings = materialize(spellings, "spellings")

    edges = find_single_edit_edges(spellings, node="first_id", text="key")
    components = connected_components(edges, "node", "partner")
    grouped = lookup(spellings, components, {"first_id": "node"}, "left").selectExpr(
        "key", "dishes", "coalesce(component, first_id) AS group_id"
    )
    group_sizes = grouped.groupBy("group_id").agg(F.sum("dishes").alias("group_size"))
    return lookup(
        dishes, lookup(grouped, group_sizes, ["group_id"]), ["key"], "left"
    ).selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def similar_menus(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_dishes: int = 5
) -> DataFrame:
    """Find all pairs of likely duplicate menus by the Jaccard similarity of their dish sets."""
    menu_dish_pairs = menu_dishes(open_dataset(spark, data_dir))
    similar_pairs = similar_sets(
        menu_dish_pairs, "menu_id", "dish_id", threshold, min_dishes
    )
    return similar_pairs.toDF("menu_id_a", "menu_id_b", "shared_dishes", "similarity")


def similar_menu_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_dishes: int = 5
) -> DataFrame:
    """Cluster menus transitively by dish set similarity to find candidates for deduplication.

    Returns one row per menu that has a near-duplicate, so the result stays small where
    ``similar_menus`` would list every pair of a menu's many copies. ``group_id`` is the lowest menu
    id in the cluster, and ``same_dishes_as`` is the lowest with an identical dish set.
    """
    menu_dish_pairs = menu_dishes(open_dataset(spark, data_dir))
    menus = cluster_similar_sets(
        menu_dish_pairs, "menu_id", "dish_id", threshold, min_dishes
    )
    menus = menus.toDF("menu_id", "dishes", "same_dishes_as", "group_id")
    group_sizes = menus.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup(menus, group_sizes.where("group_size > 1"), ["group_id"])


def _dishes_with_match_key(data: Dataset, match_key: Column) -> DataFrame:
    return (
        pick(data["dish"], "id", "name").select("id", match_key.alias("key")).distinct()
    )
