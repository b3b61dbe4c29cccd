"""Tests for reading and writing CSV tables. The malformed files are synthetic test data."""

import csv
import io
import itertools
import random
from datetime import datetime

import pytest

from tablemend.errors import MalformedCsvError
from tablemend.sources.csv_files import read_csv, write_csv
from tablemend.sources.literals import create_literal_df
from tests.support import plain_rules
from tests.support.odd_tables import TEXTS
from tests.support.tables import sort_rows, collect_sorted_tuples

DECLARED_COLUMNS = {"id": "bigint", "price": "double"}


def write_file(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_columns_are_resolved_by_name_and_text_is_preserved(spark, tmp_path):
    text = '\ufeff,my.note,id\r\n0," a ""b"",\r\nc\\",12.0\r\n\r\n1,N/A, 9007199254740993 \n2,x'
    df = read_csv(spark, write_file(tmp_path / "t.csv", text), DECLARED_COLUMNS)
    assert df.dtypes == [("my.note", "string"), ("id", "bigint"), ("price", "double")]
    assert collect_sorted_tuples(df) == [
        (None, 2**53 + 1, None),
        (' a "b",\r\nc\\', 12, None),
        ("x", None, None),
    ]


def test_each_part_file_is_read_with_its_own_header(spark, tmp_path):
    part_files = {
        "a.csv": "id,price\n1,2.5\n",
        "b.csv": "price,ID,id\n3.5,x,2\n",
        "c.csv": "",
        "_SUCCESS": "x",
    }
    for name, text in part_files.items():
        write_file(tmp_path / "t.csv" / name, text)
    df = read_csv(spark, str(tmp_path / "t.csv"), DECLARED_COLUMNS)
    assert collect_sorted_tuples(df, "id", "price", "ID_") == [
        (1, 2.5, None),
        (2, 3.5, "x"),
    ]


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("", "empty_file"),
        ("\ufeff\r\n\n", "empty_file"),
        ("id,price\n1,2\n1,2,\n", "too_many_fields"),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, text, reason):
    with pytest.raises(MalformedCsvError, match=reason):
        read_csv(spark, write_file(tmp_path / "t.csv", text), DECLARED_COLUMNS)


def test_header_only_file_is_read_as_empty_table(spark, tmp_path):
    assert read_csv(
        spark, write_file(tmp_path / "t.csv", "id,price\n"), DECLARED_COLUMNS
    ).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_multiline_records_are_not_split_across_partitions(spark, configure, tmp_path):
    notes = [*TEXTS, "line\n\n" * 400, 'a\n"b"\n""\nc'] * 8
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "notes"), *enumerate(notes)])
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    df = read_csv(
        spark, write_file(tmp_path / "t.csv", buffer.getvalue()), DECLARED_COLUMNS
    )
    expected = [
        (row["id"], row["notes"]) for row in plain_rules.load(buffer.getvalue())
    ]
    assert collect_sorted_tuples(df, "id", "notes") == expected


@pytest.mark.usefixtures("many_partitions")
def test_quote_in_unquoted_field_is_read_literally(spark, configure, tmp_path):
    fields = [
        '9" pie',
        'a""',
        "plain",
        '"one\n"',
        '"\n,""\n"',
        '",\nb,"',
        '""',
        '"""\n"""',
    ]
    pairs = random.Random(4).choices(list(itertools.product(fields, fields)), k=300)
    text = "id,notes,name\n" + "".join(
        f"{n},{a},{b}\n" for n, (a, b) in enumerate(pairs)
    )
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    df = read_csv(spark, write_file(tmp_path / "t.csv", text), DECLARED_COLUMNS)
    expected = [
        (row["id"], row["notes"], row["name"]) for row in plain_rules.load(text)
    ]
    assert collect_sorted_tuples(df, "id", "notes", "name") == expected


@pytest.mark.parametrize("records", [30, 36_000])
@pytest.mark.parametrize("broken", ['2,"oops', '"2,oops'])
def test_rejects_unclosed_quote_regardless_of_file_size(
    spark, tmp_path, broken, records
):
    text = f"id,notes\n1,fine\n{broken}\n" + f"3,{'x' * 1000}\n" * records
    with pytest.raises(MalformedCsvError, match="broken_quote"):
        read_csv(spark, write_file(tmp_path / "t.csv", text), DECLARED_COLUMNS)


def test_random_text_is_preserved_with_mixed_line_endings(spark, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    buffer.write("id,notes,name\n")
    for row_id in range(60_000):
        fields = (
            "".join(rng.choices('a ,"\r\n\\#\té', k=rng.randrange(30))) for _ in "ab"
        )
        row_buffer = io.StringIO()
        csv.writer(row_buffer).writerow([row_id, *fields])
        buffer.write(
            row_buffer.getvalue()[:-2] + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        )
    df = read_csv(
        spark, write_file(tmp_path / "t.csv", buffer.getvalue()), DECLARED_COLUMNS
    )
    expected = {
        (row["id"], row["notes"], row["name"])
        for row in plain_rules.load(buffer.getvalue())
    }
    assert (
        sort_rows(set(collect_sorted_tuples(df, "id", "notes", "name")) ^ expected)[:6]
        == []
    )


def test_very_large_field_is_not_truncated(spark, tmp_path):
    path = write_file(
        tmp_path / "t.csv", 'id,notes\n1,"' + 'a,""\n' * 1_000_000 + '"\n'
    )
    assert read_csv(spark, path, DECLARED_COLUMNS).first().notes == 'a,"\n' * 1_000_000


def test_extreme_values_round_trip(spark, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2, datetime(2012, 3, 11, 2, 30)),
        (-(2**63), 5e-324, datetime(1, 1, 1)),
        (0, float("-inf"), datetime(9999, 12, 31, 23, 59, 59, 999999)),
        (None, None, None),
    ]
    path = str(tmp_path / "t.csv")
    written_df = write_csv(
        create_literal_df(spark, rows, "id bigint, price double, at timestamp_ntz"),
        path,
    )
    assert collect_sorted_tuples(written_df) == sort_rows(rows)
    assert collect_sorted_tuples(
        read_csv(spark, path, DECLARED_COLUMNS), "id", "price"
    ) == sort_rows(r[:2] for r in rows)
