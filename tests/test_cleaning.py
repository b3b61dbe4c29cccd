"""Tests for the cleaning rules on the example dataset and for the cleaning jobs' output."""

import csv
import re
from datetime import datetime, timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tablemend.errors import MalformedTimeError
from tablemend.plans.cleaning.convergence import clean_until_stable
from tablemend.plans.cleaning.full_run import (
    audit_before_after,
    clean,
    clean_dataset,
    clean_foreign_export,
)
from tablemend.plans.cleaning.least_change import least_change_repair
from tablemend.plans.cleaning.publishing import gated_publish
from tablemend.plans.cleaning.resumable import ResumableCleaning, fingerprint
from tablemend.plans.cleaning.steps import STEPS
from tablemend.sources import files
from tablemend.sources.folders import open_dataset, read_parquet, write_parquet_dataset
from tablemend.sources.schemas import CSV_NAMES, TABLES
from tablemend.sources.stored_table import StoredTable
from tests.support import plain_rules
from tests.support.tables import (
    assert_same_rows,
    ids,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)
from tests.support.worked_example import DISH_COLUMNS, build_example_tables

JAN, FEB, MAR = (datetime(2011, month, 1) for month in (1, 2, 3))
ISO_DATE = r"(\d{4})-(\d\d)-(\d\d)"


def read_csv_records(folder, table):
    records = []
    for part_path in sorted((folder / CSV_NAMES[table]).glob("*.csv")):
        with part_path.open(newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def assert_same_tables(actual, expected):
    for table in TABLES:
        assert actual[table].columns == expected[table].columns
        assert_same_rows(
            collect_sorted_tuples(actual[table]), collect_sorted_tuples(expected[table])
        )


def test_cleaned_example_matches_hand_computed_result(spark, example_dir):
    cleaned = clean(open_dataset(spark, example_dir))
    assert cleaned["menu"].count() == 8
    assert ids(cleaned["menu_page"]) == [10, 11, 20, 30, 40, 50, 60, 90, 91]
    assert collect_sorted_tuples(cleaned["dish"], *DISH_COLUMNS) == [
        (1, 1900, 1950, 1, 3),
        (2, 1900, 1900, 4, 8),
        (3, 1900, 1950, 5, 3),
        (4, 1900, 1900, 2, None),
        (7, 1750, 1750, 1, 2),
        (9, 1900, 1900, 5, 3),
        (10, 1900, 1900, None, 4),
        (11, 1800, 2024, 0, 0),
    ]
    prices = {102: 1, 103: 3, 104: 2, 106: 4, 107: 5, 108: 3, 109: 3}
    prices |= {110: 2, 115: 1.5, 116: 5, 117: 4, 123: 0, 125: 0}
    updated_at = dict.fromkeys(prices, JAN) | {102: MAR, 103: FEB, 106: None}
    expected = [(item_id, prices[item_id], updated_at[item_id]) for item_id in prices]
    assert (
        collect_sorted_tuples(cleaned["menu_item"], "id", "price", "updated_at")
        == expected
    )


def test_cleaning_leaves_some_violations(spark, example_dir):
    report = audit_before_after(spark, example_dir).collect()
    assert [row.violations_before for row in report] == [8, 3, 2, 2, 3, 5, 13]
    assert [row.violations_after for row in report] == [0, 1, 0, 0, 0, 1, 6]


@pytest.mark.parametrize("ambiguous_ids", [False, True])
def test_clean_matches_applying_steps_sequentially(spark, odd_dir, ambiguous_ids):
    data = open_dataset(spark, odd_dir)
    stepwise = reduce(lambda state, step: step.apply(state), STEPS, data)
    assert_same_tables(clean(data, ambiguous_ids), stepwise)


def test_extra_columns_pass_through_regardless_of_name(spark, example_dir, tmp_path):
    names = "a.b c,earliest_date,observed_low,lowest_price,menu_id,price,_row,_updated,other:x"

    def add_extra_columns(df):
        return df.withColumns(
            {n: lit(n) for n in names.split(",") if n not in df.columns}
        )

    base_data = open_dataset(spark, example_dir)
    data = write_parquet_dataset(
        spark, base_data.transform(add_extra_columns), tmp_path
    )
    stepwise = reduce(lambda state, step: step.apply(state), STEPS, data)
    for cleaned in (clean(data), stepwise):
        assert_same_tables(cleaned, clean(base_data).transform(add_extra_columns))
    for job in (clean_dataset, audit_before_after):
        assert collect_sorted_tuples(job(spark, tmp_path)) == collect_sorted_tuples(
            job(spark, example_dir)
        )


def test_export_with_declared_formats_matches_standard_format_result(
    spark, odd_dir, tmp_path
):
    tables = {table: read_rows(odd_dir, table) for table in TABLES}
    for menu in tables["menu"]:
        date_template = (r"\2/\3/\1", r"\3.\2.\1")[menu["id"] % 2]
        is_iso = re.fullmatch(ISO_DATE, menu["date"] or "", re.ASCII)
        menu["date"] = (
            re.sub(ISO_DATE, date_template, menu["date"]) if is_iso else "undated"
        )
    for item in tables["menu_item"]:
        if item["updated_at"]:
            local_time = datetime.fromisoformat(item["updated_at"][:19]) - timedelta(
                hours=5
            )
            item["updated_at"] = f"{local_time}-05:00"
        if item["created_at"]:
            item["created_at"] = re.sub(r"\D", "", item["created_at"][:19])
    export_dir = write_tables(tmp_path / "export", tables)
    output_dir = tmp_path / "clean"

    with pytest.raises(Exception, match="malformed record time"):
        clean_foreign_export(
            spark, export_dir, output_dir, ["slashes"], ["yyyyMMddHHmmss"]
        )
    assert not output_dir.exists()

    formats = ["slashes", "dd.MM.yyyy"], ["yyyyMMddHHmmss", "yyyy-MM-dd HH:mm:ssXXX"]
    items_df = clean_foreign_export(spark, export_dir, output_dir, *formats).drop(
        "menu_date"
    )
    assert_same_rows(
        collect_sorted_tuples(items_df),
        collect_sorted_tuples(clean_dataset(spark, odd_dir), *items_df.columns),
    )
    assert collect_sorted_tuples(
        read_parquet(spark, output_dir, "audit")
    ) == collect_sorted_tuples(audit_before_after(spark, odd_dir))
    assert {row["date"] for row in read_csv_records(output_dir, "menu")} == {
        m["date"] for m in tables["menu"]
    }
    assert read_rows(output_dir, "date_report")[0]["unusable_dates"] > 0


@pytest.mark.usefixtures("many_partitions")
def test_rerun_overwrites_output_and_can_sort_items(
    spark, odd_dir, example_dir, tmp_path
):
    clean_dataset(spark, odd_dir, tmp_path)
    result_df = clean_dataset(spark, example_dir, tmp_path, sort_items=True)
    items = read_csv_records(tmp_path, "menu_item")
    assert [int(item["id"]) for item in items] == ids(result_df)
    assert (
        items[0]["updated_at"] == "2011-03-01 00:00:00" and "high_price" not in items[0]
    )
    assert [len(read_csv_records(tmp_path, table)) for table in TABLES] == [8, 9, 13, 8]


def test_malformed_timestamp_in_dropped_row_fails_before_writing(
    spark, malformed_dir, tmp_path
):
    with pytest.raises(MalformedTimeError, match="junk"):
        clean_dataset(spark, malformed_dir, tmp_path)
    assert not list(tmp_path.iterdir())


def test_rejects_output_dir_equal_to_input_dir(spark, example_dir):
    with pytest.raises(ValueError, match="must differ"):
        clean_dataset(spark, example_dir, f"file:{example_dir}/")


@pytest.mark.parametrize("stop", [1, 6])
def test_restart_computes_only_missing_steps(spark, odd_dir, tmp_path, stop):
    data = open_dataset(spark, odd_dir)
    ResumableCleaning(spark, data, str(tmp_path)).run(last_step=stop)
    restarted = ResumableCleaning(spark, data, str(tmp_path))
    # Simulate an interrupted write: data files without a commit marker.
    data["menu"].write.parquet(
        f"{restarted.results[STEPS[stop]].path}/000000000001-full-cut"
    )

    assert_same_tables(restarted.run(), clean(data))
    assert collect_sorted_tuples(restarted.progress(), "step_no", "run_no") == [
        (step_no, 1 if step_no <= stop else 2) for step_no in range(1, 9)
    ]


def test_fingerprint_depends_on_content_but_not_row_order(spark, example_dir):
    data = open_dataset(spark, example_dir)
    dishes_df = data["dish"]
    swapped_df = dishes_df.withColumns(
        {"description": dishes_df.name, "name": dishes_df.id.cast("string")}
    )
    variants = [dishes_df, dishes_df.union(dishes_df.limit(1)), swapped_df]
    assert len({fingerprint(data.replace(dish=df)) for df in variants}) == 3
    assert fingerprint(data.replace(dish=dishes_df.repartition(3))) == fingerprint(data)


def read_release(spark, folder):
    listing = StoredTable(spark, str(folder / "listing"))
    return listing.read(), listing.companion("held_items")


def test_publish_failure_at_any_write_leaves_both_tables_unchanged(
    spark, example_dir, tmp_path
):
    tables = build_example_tables()
    output_dir = tmp_path / "output"
    next(item for item in tables["menu_item"] if item["id"] == 115)["created_at"] = None
    blocked_item_dir = write_tables(tmp_path / "input", tables)
    gated_publish(spark, example_dir, output_dir)
    ids_before = [*map(ids, read_release(spark, output_dir))]

    writes = [(DataFrameWriter, "parquet", name) for name in ("listing", "held_items")]
    for owner, attr_name, target in [*writes, (files, "publish_text", "listing")]:

        def fail_on_target_write(
            obj, path, *args, original=getattr(owner, attr_name), **kwargs
        ):
            if target in path:
                raise OSError("stopped by the test")
            original(obj, path, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="stopped"
        ):
            patch.setattr(owner, attr_name, fail_on_target_write)
            gated_publish(spark, blocked_item_dir, output_dir)
        assert [*map(ids, read_release(spark, output_dir))] == ids_before

    gated_publish(spark, blocked_item_dir, output_dir)
    assert [115 in ids(df) for df in read_release(spark, output_dir)] == [False, True]


def test_items_are_published_or_held_and_failed_run_leaves_output_unchanged(
    spark, odd_dir, example_dir, malformed_dir, tmp_path
):
    gated_publish(spark, odd_dir, tmp_path)
    gated_publish(spark, example_dir, tmp_path)
    with pytest.raises(MalformedTimeError):
        gated_publish(spark, malformed_dir, tmp_path)
    listing_df, held_df = read_release(spark, tmp_path)
    assert collect_sorted_tuples(listing_df, "id", "decade") == [
        (115, 1750),
        (123, 1800),
        (125, 2020),
    ]
    assert {"menu_date", "page_number", "dish_name"} <= set(listing_df.columns)
    assert ids(held_df) == [102, 103, 104, 106, 107, 108, 109, 110, 116, 117]


@pytest.mark.parametrize("source", ["small_dir", "odd_dir", "empty_dir"])
def test_clean_until_stable_matches_iterated_reference_cleaning(
    spark, request, source, tmp_path
):
    data_dir = request.getfixturevalue(source)
    tables = dict(
        zip(
            plain_rules.FILE_TO_TABLE.values(),
            (read_rows(data_dir, name) for name in TABLES),
        )
    )

    def get_state(tables):
        prices = {row["id"]: row["price"] for row in tables["item"]}
        return prices, {
            row["id"]: [row[name] for name in DISH_COLUMNS] for row in tables["dish"]
        }

    states = [get_state(tables)]
    expected = []
    status = "changing"
    while status == "changing":
        tables = plain_rules.clean(**tables)
        current, iteration = get_state(tables), len(states)
        if iteration >= 2 and current == states[-1]:
            status = "stable"
        elif iteration >= 3 and current == states[-2]:
            status = "cycling"
        change_counts = [
            sum(new[key] != old[key] for key in new)
            for new, old in zip(current, states[-1])
        ]
        expected.append((iteration, status, *map(len, current), *change_counts))
        states.append(current)

    assert (
        collect_sorted_tuples(clean_until_stable(spark, data_dir, tmp_path)) == expected
    )
    written_prices = {
        int(row["id"]): float(row["price"])
        for row in read_csv_records(tmp_path, "menu_item")
    }
    assert written_prices == states[-1][0]


def test_least_change_repair_widens_price_bound_and_recovers_required_date(
    spark, tmp_path
):
    tables = build_example_tables()
    tables["menu"][3]["date"] = "7 March 1911"
    edits_df = least_change_repair(spark, write_tables(tmp_path, tables))
    updates = collect_sorted_tuples(
        edits_df.where("action = 'update'"),
        "table_name",
        "id",
        "column_name",
        "new_value",
    )
    assert ("dish", 1, "highest_price", "4.0") in updates
    assert [row for row in updates if row[0] == "menu"] == [
        ("menu", 4, "date", "1911-03-07"),
        ("menu", 6, "date", None),
    ]
