"""Jobs that build the current item table and its version history from the item change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.times import epoch_seconds
from tablemend.operators.change_feeds import Replica, version_history
from tablemend.plans.changes.feeds import read_feed
from tablemend.sources.files import child
from tablemend.sources.folders import read_table, write_parquet
from tablemend.sources.scratch import output_folder
from tablemend.sources.stored_table import StoredTable

TRACKED_COLUMNS = ("menu_page_id", "dish_id", "price")


def merge_item_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the item change feed into a stored item table, and return the table.

    The feed is split into ``batches`` equal intervals of arrival time. The merge is idempotent,
    and the result does not depend on the batch boundaries.
    """
    folder = output_folder(spark, data_dir, output_dir)
    replica = Replica(
        StoredTable(spark, child(folder, "menu_item"), keys=["id"], sorted_by="id")
    )
    replica.start_from(read_table(spark, data_dir, "menu_item"))

    changes = read_feed(spark, data_dir, "menu_item")
    arrival_time = epoch_seconds("received_at")
    min_arrival, max_arrival = changes.agg(
        F.min(arrival_time), F.max(arrival_time)
    ).first()
    if min_arrival is not None:
        batch_seconds = (max_arrival - min_arrival) // batches + 1
        for start in range(
            min_arrival, min_arrival + batches * batch_seconds, batch_seconds
        ):
            replica.merge(
                changes.where(arrival_time.between(start, start + batch_seconds - 1))
            )
    return replica.read()


def item_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every item's page, dish and price, with validity periods."""
    folder = output_folder(spark, data_dir, output_dir)
    items = read_table(spark, data_dir, "menu_item")
    history = version_history(
        items, read_feed(spark, data_dir, "menu_item"), TRACKED_COLUMNS
    )
    return write_parquet(history, folder, "item_history")
