"""Tests for the stored output and idempotency of the change feed jobs."""

import shutil

import pytest
from tablemend.plans.auditing.checks import FOREIGN_KEYS
from tablemend.plans.changes import incremental
from tablemend.plans.changes.incremental import clean_incrementally, refresh_dish_years
from tablemend.plans.changes.sql import MERGE_ITEM_CHANGES_SQL
from tablemend.plans.changes.withdrawals import cascade_menu_withdrawals
from tablemend.plans.cleaning.full_run import clean
from tablemend.sources.folders import open_dataset, read_table
from tablemend.sources.schemas import TABLES
from tablemend.sources.stored_table import StoredTable
from tests.support.tables import (
    ids,
    collect_sorted_tuples,
    write_tables,
)


def test_withdrawals_create_no_orphans_and_are_idempotent(spark, odd_dir, tmp_path):
    deleted = collect_sorted_tuples(
        cascade_menu_withdrawals(spark, odd_dir, tmp_path), "table_name", "id"
    )
    assert {table for table, _ in deleted} == set(TABLES)
    before = open_dataset(spark, odd_dir)
    after = open_dataset(spark, tmp_path)
    for table in TABLES:
        assert ids(after[table]) == [
            key for key in ids(before[table]) if (table, key) not in deleted
        ]
    for check in FOREIGN_KEYS:
        assert set(ids(check.offenders(after))) <= set(ids(check.offenders(before)))

    shutil.copy(f"{odd_dir}/menu_change.parquet", tmp_path)
    assert cascade_menu_withdrawals(spark, tmp_path).isEmpty()


def test_refresh_upserts_only_changed_rows_and_is_idempotent(
    spark, small_dir, tmp_path
):
    changed_count = refresh_dish_years(spark, small_dir, tmp_path).count()
    (upsert_path,) = tmp_path.glob("dish_years/*-upsert-*")
    assert spark.read.parquet(str(upsert_path)).count() == changed_count > 0
    assert refresh_dish_years(spark, small_dir, tmp_path).isEmpty()
    assert StoredTable(spark, str(tmp_path / "dish_years")).version == 1


@pytest.fixture
def one_dish_on_every_page():
    tables = {table: [] for table in ("menu_change", "menu_item_change", "dish_change")}
    return tables | {
        "menu": [dict(id=1, date="1900-01-01")],
        "menu_page": [dict(id=page_id, menu_id=1) for page_id in range(100)],
        "menu_item": [
            dict(id=n, menu_page_id=n, dish_id=1, price=n) for n in range(100)
        ],
        "dish": [dict(id=1, lowest_price=0)],
    }


def test_item_change_does_not_reprocess_other_items_of_same_dish(
    spark, one_dish_on_every_page, tmp_path, monkeypatch
):
    change = dict(change_id=1, op="update", id=7, menu_page_id=7, dish_id=1, price=8)
    data_dir = write_tables(
        tmp_path, one_dish_on_every_page | {"menu_item_change": [change]}
    )
    captured_inputs = []
    clean_items = incremental.clean_items
    monkeypatch.setattr(
        incremental,
        "clean_items",
        lambda data: captured_inputs.append(data) or clean_items(data),
    )
    assert collect_sorted_tuples(
        clean_incrementally(spark, data_dir), "id", "price"
    ) == [(7, 8)]
    assert ids(captured_inputs[0]["menu_item"]) == [7]


def test_retry_applies_new_price_bounds_after_failure_between_dish_and_item_writes(
    spark, one_dish_on_every_page, tmp_path
):
    change = dict(change_id=1, op="update", id=1, lowest_price=3)
    data_dir = write_tables(
        tmp_path / "input", one_dish_on_every_page | {"dish_change": [change]}
    )

    def fail_on_item_sync(table, *args, original=incremental.synchronize):
        if table.path.endswith("menu_item"):
            raise OSError("stopped by the test")
        return original(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(incremental, "synchronize", fail_on_item_sync)
        clean_incrementally(spark, data_dir, tmp_path)
    updates_df = clean_incrementally(spark, data_dir, tmp_path)
    assert collect_sorted_tuples(updates_df, "id", "price") == [(0, 3), (1, 3), (2, 3)]
