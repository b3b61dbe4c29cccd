"""Tests that the CSV delivery jobs match a pure-Python reference built on the csv module."""

from pathlib import Path

import pytest
from tablemend.plans.deliveries.per_folder import audit_csv_folders, clean_csv_folders
from tablemend.sources.schemas import TABLES
from tablemend.streaming.csv_ingest import CsvIngest, stream_csv_ingest
from tests.support import plain_rules
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_sorted_tuples,
    write_rows,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_menu_files(folder):
    return [
        file
        for file in read_rows(folder, "csv_file")
        if file["file_name"] in plain_rules.FILE_TO_TABLE
    ]


def get_record_error(header, record):
    raw_values = plain_rules.record_to_dict(header, record)
    errors = {
        "field_count": len(record) != len(header),
        "bad_number": any(
            plain_rules.parse_value(*field) is None for field in raw_values.items()
        ),
        "missing_id": "id" not in raw_values,
        "bad_time": plain_rules.has_bad_time(raw_values),
    }
    return next((error for error, applies in errors.items() if applies), None)


def test_each_folder_is_audited_independently(spark, data_dir):
    expected = []
    folders = plain_rules.load_folders(read_rows(data_dir, "csv_file"))
    for folder, (status, tables) in folders.items():
        counts = plain_rules.audit(**tables) if status == "ok" else [None] * 7
        expected += [
            (folder, check_no, status, count)
            for check_no, count in enumerate(counts, 1)
        ]
    assert_same_rows(
        collect_sorted_tuples(audit_csv_folders(spark, data_dir).drop("check_name")),
        expected,
    )


def test_each_folder_is_cleaned_independently(spark, data_dir, tmp_path):
    folders = plain_rules.load_folders(read_rows(data_dir, "csv_file"))
    result_df = clean_csv_folders(spark, data_dir, tmp_path)
    expected = [
        (folder, *(row[name] for name in result_df.columns[1:]))
        for folder, (status, tables) in folders.items()
        if status == "ok"
        for row in plain_rules.clean(**tables)["item"]
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)
    rejected = {
        row["folder"]: row["status"] for row in read_rows(tmp_path, "set_aside")
    }
    assert rejected == {
        name: status for name, (status, _) in folders.items() if status != "ok"
    }


def test_cleaning_folders_preserves_extra_columns(spark, small_dir, tmp_path):
    clean_csv_folders(spark, small_dir, tmp_path)

    def read_header(file_name):
        return set(spark.read.csv(str(tmp_path / file_name), header=True).columns)

    assert read_header("Menu.csv") == {"folder", "id", "date", "sponsor", "notes"}
    assert "high_price" not in read_header("MenuItem.csv")


def make_delivery(folder, **extra_columns):
    """Yield four valid synthetic CSV files with one record each and "x" in any extra columns."""
    records = {
        "Menu": dict(id=1, date="1900-01-01", notes="kept"),
        "MenuPage": dict(id=1, menu_id=1),
        "MenuItem": dict(id=1, menu_page_id=1, dish_id=1, price=5),
        "Dish": dict(id=1, name="Tea", lowest_price=1, highest_price=2),
    }
    for name, record in records.items():
        record |= dict.fromkeys(extra_columns.get(name, ()), "x")
        lines = (
            ",".join(map(str, reversed(fields))) for fields in (record, record.values())
        )
        yield dict(folder=folder, file_name=f"{name}.csv", content="\n".join(lines))


@pytest.fixture
def clashing_dir(tmp_path):
    conflicting_columns = dict(
        Menu=["Notes", "folder"],
        MenuItem=["lowest_price"],
        Dish=["Name", "earliest_date"],
    )
    incomplete_wide_delivery = [
        *make_delivery("c", Menu=[f"c{i}" for i in range(5000)])
    ][:1]
    files = [
        *make_delivery("a"),
        *make_delivery("b", **conflicting_columns),
        *incomplete_wide_delivery,
    ]
    write_rows(tmp_path / "in" / "csv_file.parquet", "csv_file", files)
    return str(tmp_path / "in")


def test_ingest_loads_each_file_exactly_once_across_restarts(spark, data_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    files = read_rows(data_dir, "csv_file")
    for batch in range(2):
        write_rows(
            Path(input_dir, "csv_file.parquet", f"{batch}.parquet"),
            "csv_file",
            files[batch::2],
        )
        result_df = stream_csv_ingest(spark, input_dir, output_dir)

    expected = []
    for folder, (_, tables) in plain_rules.load_folders(
        read_menu_files(data_dir)
    ).items():
        loaded_count = sum(rows is not None for rows in tables.values())
        arrival_times = [
            file["received_at"]
            for file in read_menu_files(data_dir)
            if file["folder"] == folder
        ]
        row_counts = [
            len(tables.get(table) or []) for table in plain_rules.FILE_TO_TABLE.values()
        ]
        completed_at = max(arrival_times) if loaded_count == 4 else None
        expected.append(
            (
                folder,
                loaded_count,
                len(tables) - loaded_count,
                *row_counts,
                completed_at,
            )
        )
    assert_same_rows(collect_sorted_tuples(result_df), expected)

    stored_tables = CsvIngest(spark, output_dir).tables
    stored_counts = [
        stored_tables[table].read().count() for table in ("quarantine", *TABLES)
    ]
    assert stored_counts == [
        sum(row[col_index] for row in expected) for col_index in range(2, 7)
    ]
