"""Per-dish item aggregates, stored as counts so that they can be updated incrementally.

A dish's minimum price cannot be updated incrementally when its cheapest item is deleted, but the
item count per price can. The same applies to years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.dataset import Dataset
from tablemend.operators.extents import Span, as_span, merge_spans
from tablemend.operators.joins import union_all
from tablemend.plans.changes.feeds import Impact
from tablemend.plans.menus import ITEM_PRICES, MENU_DATES, item_observations
from tablemend.sources.files import child
from tablemend.sources.stored_table import StoredTable

MENU_YEARS = Span("earliest_year", "latest_year")


class DishAggregateStore:
    """Stores base item counts per dish and ``year`` or ``price`` in the ``dish_evidence`` table."""

    def __init__(self, spark: SparkSession, base_data: Dataset, folder: str):
        self.table = StoredTable(
            spark, child(folder, "dish_evidence"), sorted_by="dish_id"
        )
        if not self.table.exists():
            self.table.replace(_sum_item_counts(_extract_observations(base_data, 1)))

    def given_extents(self) -> DataFrame:
        """Return the ``MENU_YEARS`` and ``ITEM_PRICES`` ranges per dish in the base tables."""
        return _aggregate_dish_ranges(self.table.read())

    def changed_extents(self, impact: Impact) -> DataFrame:
        """Return the year and price ranges of the affected dishes after applying the feeds.

        Unaffected items are not read.
        """
        base_counts = self.table.read(only=impact.dishes)
        counts = _sum_item_counts(
            union_all(
                [
                    base_counts,
                    _extract_observations(impact.before, -1),
                    _extract_observations(impact.after, 1),
                ]
            )
        )
        return _aggregate_dish_ranges(counts.where("items > 0"))


def _extract_observations(data: Dataset, weight: int) -> DataFrame:
    stack_sql = f"stack(2, year({MENU_DATES.low}), NULL, NULL, {ITEM_PRICES.low}) AS (year, price)"
    observations = item_observations(data).selectExpr(
        "dish_id", stack_sql, f"{weight}L AS items"
    )
    return observations.where(
        "dish_id IS NOT NULL AND (year IS NOT NULL OR price IS NOT NULL)"
    )


def _sum_item_counts(observations: DataFrame) -> DataFrame:
    return observations.groupBy("dish_id", "year", "price").agg(
        F.sum("items").alias("items")
    )


def _aggregate_dish_ranges(counts: DataFrame) -> DataFrame:
    spans = as_span(as_span(counts, "year", MENU_YEARS), "price", ITEM_PRICES)
    return merge_spans(spans, ["dish_id"], MENU_YEARS, ITEM_PRICES)
