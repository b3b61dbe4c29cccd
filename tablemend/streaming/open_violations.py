"""Incrementally maintain the full audit as menus, dishes and items change."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from tablemend.dataset import Dataset
from tablemend.operators import salted
from tablemend.operators.change_feeds import Replica
from tablemend.operators.extents import as_span, attach_extent
from tablemend.operators.joins import union_all, unmatched
from tablemend.operators.record_times import require_wellformed_times
from tablemend.plans.auditing.checks import date_validity, build_menu_checks
from tablemend.plans.changes.feeds import FED_TABLES, set_aside_malformed
from tablemend.plans.menus import (
    BOUNDS,
    MENU_DATES,
    PAGE_DISH_KEY,
    YEARS,
    item_observations,
)
from tablemend.session import run_together
from tablemend.sources.files import child
from tablemend.sources.folders import load_dataset
from tablemend.sources.schemas import TIMESTAMP_COLUMNS
from tablemend.sources.scratch import materialize, materialize_all, output_folder
from tablemend.sources.stored_table import StoredTable
from tablemend.streaming.runner import (
    process_available_batches,
    count_feed_files,
    upsert_aggregates,
    read_feeds_stream,
)

# Columns the checks read from each table that has a change feed.
_AUDITED_COLUMNS = {
    "menu": ("id", "date"),
    "menu_item": ("id", *PAGE_DISH_KEY, "price", *TIMESTAMP_COLUMNS),
    "dish": ("id", *YEARS, *BOUNDS),
}


class OpenViolationTracker:
    """Tracks in ``violations`` every id that fails one of the seven checks. ``pages`` is static.

    Each batch revalidates only the changed rows and their dependents. To find these without a
    full scan, items are also indexed by page and by dish, and each dish's year range is derived
    from stored per-year item counts.
    """

    def __init__(self, spark: SparkSession, pages: DataFrame, folder: str):
        def open_table(name: str, *keys: str) -> StoredTable:
            return StoredTable(spark, child(folder, name), keys, sorted_by=keys[0])

        self.spark = spark
        self.pages = pages.select("id", "menu_id")
        self.replicas = {
            table: Replica(open_table(table, "id")) for table in FED_TABLES
        }
        self.by_page = open_table("items_by_page", *PAGE_DISH_KEY, "id")
        self.by_dish = open_table("items_by_dish", "dish_id", "id")
        self.year_counts = open_table("year_counts", "dish_id", "new_year")
        self.violations = open_table("violations", "id", "table_name", "check_no")
        self.quarantine = StoredTable(spark, child(folder, "quarantine"))

    def start_from(self, data: Dataset) -> None:
        """Store the initial snapshot and its violations, unless already initialized."""
        if self.violations.exists():
            return
        require_wellformed_times(data["menu_item"], TIMESTAMP_COLUMNS)
        snapshots = {
            table: data[table].select(*columns)
            for table, columns in _AUDITED_COLUMNS.items()
        }
        run_together(
            self.spark,
            [partial(self.replicas[t].start_from, snapshots[t]) for t in snapshots],
        )
        data = Dataset(
            {table: replica.read for table, replica in self.replicas.items()}
        )
        data = data.replace(menu_page=self.pages)
        derived = dict.fromkeys([self.by_page, self.by_dish], data["menu_item"])
        derived[self.year_counts] = _sum_year_counts(_years(data, 1))
        run_together(
            self.spark, [partial(t.replace, df, 0) for t, df in derived.items()]
        )
        self.violations.replace(
            _find_violations(data, data, data["dish"], self.year_counts.read()), 0
        )

    def process(self, changes: DataFrame, version: int) -> None:
        """Process one batch from ``read_feeds_stream``."""
        changes, version = materialize(changes, "batch"), version + 1
        feeds = {
            table: changes.where(col("table_name") == table) for table in FED_TABLES
        }
        feeds, malformed = set_aside_malformed(feeds)
        merge_tasks = [
            partial(self.replicas[table].merge, feeds[table], version)
            for table in feeds
        ]
        run_together(
            self.spark,
            [*merge_tasks, partial(self.quarantine.append, malformed, version)],
        )

        changed_ids = {table: feed.select("id") for table, feed in feeds.items()}
        old_items, new_items, pages = materialize_all(
            self.replicas["menu_item"].read(
                before=version, only=changed_ids["menu_item"]
            ),
            self.replicas["menu_item"].read(only=changed_ids["menu_item"]),
            salted.matching(self.pages, changed_ids["menu"], {"menu_id": "id"}),
        )
        indexes = (self.by_page, self.by_dish)
        index_tasks = [
            partial(
                i.upsert, new_items, unmatched(old_items, new_items, i.keys), version
            )
            for i in indexes
        ]
        run_together(self.spark, index_tasks)
        recounted_dish_ids = self._recount_years(old_items, new_items, pages, version)

        # Read complete (page, dish) groups so that each item's duplicates are included.
        page_dish_items = self.by_page.read(
            only=old_items.union(new_items).select(*PAGE_DISH_KEY)
        )
        changed_dish_items = self.by_dish.read(only=changed_ids["dish"].toDF("dish_id"))
        items = materialize(
            page_dish_items.union(changed_dish_items).distinct(), "items"
        )
        affected_ids = {
            "menu_page": pages.select("id"),
            "menu_item": items.select("id").union(changed_ids["menu_item"]),
            "dish": changed_ids["dish"].union(recounted_dish_ids),
        }
        violations = _find_violations(
            self._with_parents(items),
            self._with_menus(pages),
            materialize(
                self.replicas["dish"].read(only=affected_ids["dish"]), "dishes"
            ),
            self.year_counts.read(only=affected_ids["dish"].toDF("dish_id")),
        )
        self._store(materialize(violations, "found"), affected_ids, version)

    def _recount_years(
        self, old_items: DataFrame, new_items: DataFrame, pages: DataFrame, version: int
    ) -> DataFrame:
        """Update year counts for changed items and those on ``pages``; return affected dish ids."""
        page_items = self.by_page.read(only=pages.selectExpr("id AS menu_page_id"))
        old_items, new_items, page_items = (
            df.select("id", *PAGE_DISH_KEY, "price")
            for df in (old_items, new_items, page_items)
        )
        unchanged = materialize(unmatched(page_items, new_items, ["id"]), "items")
        retractions = _years(
            self._with_parents(old_items.union(unchanged), before=version), -1
        )
        deltas = _sum_year_counts(
            retractions.union(_years(self._with_parents(new_items.union(unchanged)), 1))
        )
        deltas = materialize(deltas.where("items != 0"), "moves")
        upsert_aggregates(self.year_counts, deltas, _sum_year_counts, version)
        return deltas.select("dish_id")

    def _store(
        self, violations: DataFrame, affected_ids: dict[str, DataFrame], version: int
    ) -> None:
        affected_keys = union_all(
            ids.withColumn("table_name", lit(name))
            for name, ids in affected_ids.items()
        )
        existing = self.violations.read(before=version, only=affected_keys)
        self.violations.upsert(
            violations, unmatched(existing, violations, self.violations.keys), version
        )

    def _with_parents(self, items: DataFrame, before: int | None = None) -> Dataset:
        pages = materialize(
            salted.matching(self.pages, items, {"id": "menu_page_id"}), "pages"
        )
        read_dishes = partial(
            self.replicas["dish"].read, before, items.selectExpr("dish_id AS id")
        )
        return self._with_menus(pages, before).replace(
            menu_item=items, dish=read_dishes
        )

    def _with_menus(self, pages: DataFrame, before: int | None = None) -> Dataset:
        read_menus = partial(
            self.replicas["menu"].read, before, pages.selectExpr("menu_id AS id")
        )
        return Dataset({"menu": read_menus, "menu_page": pages})


def stream_open_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the violations of all seven checks from the three change feeds.

    A change also opens and resolves violations on dependent rows. Duplicate rows are counted
    once, and item changes with a malformed timestamp go to ``quarantine``.

    Changes spread across the key range make a batch scan most of the stored tables.
    ``files_per_batch`` therefore defaults to half of all files, so that the number of these scans
    does not grow with the backlog.
    """
    folder = output_folder(spark, data_dir, output_dir)
    data = load_dataset(spark, data_dir)
    tracker = OpenViolationTracker(spark, data["menu_page"], folder)
    tracker.start_from(data)
    if files_per_batch is None:
        files_per_batch = (count_feed_files(spark, data_dir, FED_TABLES) + 1) // 2
    process_available_batches(
        read_feeds_stream(spark, data_dir, FED_TABLES, files_per_batch),
        tracker.process,
        folder,
    )
    return tracker.violations.read()


def _find_violations(
    item_data: Dataset, page_data: Dataset, dishes: DataFrame, year_counts: DataFrame
) -> DataFrame:
    """Return violations for the given items, pages and dishes. Datasets must include parents."""
    years = as_span(year_counts.where("items > 0"), "new_year", MENU_DATES)
    dish_data = Dataset(
        {"dish": attach_extent(dishes, years, {"id": "dish_id"}, MENU_DATES)}
    )
    data_by_table = {"menu_item": item_data, "menu_page": page_data, "dish": dish_data}

    violations = []
    for check_no, check in enumerate(build_menu_checks(), start=1):
        if check == date_validity():
            check = replace(check, rows=None, once_per=())
        labels = {
            "check_no": check_no,
            "check_name": check.name,
            "table_name": check.table,
        }
        failed_rows = check.offenders(data_by_table[check.table])
        violations.append(
            failed_rows.withColumns(
                {name: lit(label) for name, label in labels.items()}
            )
        )
    return union_all(violations).select(*labels, "id", "last_change_id").distinct()


def _years(data: Dataset, weight: int) -> DataFrame:
    """Return each dated item's dish id, menu date truncated to the year, and ``weight``."""
    year_start = trunc(MENU_DATES.low, "year").alias("new_year")
    return (
        item_observations(data)
        .select("dish_id", year_start, lit(weight).alias("items"))
        .dropna()
    )


def _sum_year_counts(years: DataFrame) -> DataFrame:
    return years.groupBy("dish_id", "new_year").agg(F.sum("items").alias("items"))
