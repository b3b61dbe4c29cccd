"""Delete withdrawn menus and cascade the deletes to their dependent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, isnotnull, lit

from tablemend.dataset import Dataset
from tablemend.operators import salted
from tablemend.operators.change_feeds import SETS_ROW, latest_changes
from tablemend.operators.joins import lookup, matching, union_all
from tablemend.plans.changes.feeds import read_feed
from tablemend.plans.menus import PAGE_DISH_KEY, distinct_rows
from tablemend.sources.folders import load_dataset, write_parquet_dataset
from tablemend.sources.scratch import materialize, output_folder


def find_cascading_deletes(data: Dataset, withdrawn: DataFrame) -> DataFrame:
    """Return the ``table_name`` and ``id`` of each row to delete for the menus in ``withdrawn``.

    ``menu_id`` is the withdrawn menu that triggers the delete; for a dish, the lowest such id.
    """
    menus = matching(distinct_rows(data, "menu"), withdrawn, ["id"])
    pages = matching(
        distinct_rows(data, "menu_page", "menu_id"), withdrawn, {"menu_id": "id"}
    )
    items = lookup(
        distinct_rows(data, "menu_item", *PAGE_DISH_KEY),
        pages,
        {"menu_page_id": "id"},
        "left",
    )
    dishes = items.groupBy(col("dish_id").alias("id")).agg(
        F.min("menu_id").alias("menu_id"),
        bool_and(isnotnull("menu_id")).alias("emptied"),
    )
    deletes_by_table = {
        "menu": menus.selectExpr("id", "id AS menu_id"),
        "menu_page": pages,
        "menu_item": items.where("menu_id IS NOT NULL"),
        "dish": matching(dishes.where("emptied"), data["dish"], ["id"]),
    }
    return union_all(
        df.select(lit(table).alias("table_name"), "id", "menu_id")
        for table, df in deletes_by_table.items()
    )


def cascade_menu_withdrawals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete withdrawn menus with their pages, their items and the dishes left without an item.

    A menu is withdrawn if its latest change is a delete. The remaining rows of all four tables
    are written as Parquet. Returns the keys of the deleted rows.
    """
    output_path = output_folder(spark, data_dir, output_dir)
    data = load_dataset(spark, data_dir)
    changes = read_feed(spark, data_dir, "menu").select("id", "change_id", "op")
    withdrawn = latest_changes(changes).where(~expr(SETS_ROW))
    deleted = materialize(find_cascading_deletes(data, withdrawn), "deleted")
    remaining = {
        table: salted.unmatched(df, deleted.where(col("table_name") == table), ["id"])
        for table, df in data.items()
    }
    write_parquet_dataset(spark, Dataset(remaining), output_path)
    return deleted
