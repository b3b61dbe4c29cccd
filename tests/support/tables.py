"""Helpers for writing small tables, querying them with SQL and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
REAL = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")

MENU_SCHEMAS = {
    "menu": dict(
        id=LONG,
        date=TEXT,
        sponsor=TEXT,
        venue=TEXT,
        notes=TEXT,
        page_count=INT,
        item_count=INT,
    ),
    "menu_page": dict(
        id=LONG, menu_id=LONG, page_number=INT, scan_height=INT, scan_width=INT
    ),
    "menu_item": dict(
        id=LONG,
        menu_page_id=LONG,
        dish_id=LONG,
        price=REAL,
        high_price=REAL,
        created_at=TEXT,
        updated_at=TEXT,
        xpos=REAL,
        ypos=REAL,
    ),
    "dish": dict(
        id=LONG,
        name=TEXT,
        description=TEXT,
        menus_appeared=INT,
        times_appeared=INT,
        first_appeared=INT,
        last_appeared=INT,
        lowest_price=REAL,
        highest_price=REAL,
    ),
}
CHANGE_SCHEMA = dict(change_id=LONG, op=TEXT, changed_at=TIME, received_at=TIME)
SCHEMAS = {
    **MENU_SCHEMAS,
    **{
        f"{name}_change": CHANGE_SCHEMA | MENU_SCHEMAS[name]
        for name in ("menu", "menu_item", "dish")
    },
    "csv_file": dict(folder=TEXT, file_name=TEXT, received_at=TIME, content=TEXT),
    "dish_pair_review": dict(
        pair_id=LONG, dish_id_a=LONG, dish_id_b=LONG, same_dish=pa.bool_()
    ),
    "events": dict(
        event_id=LONG, ts=TIME, user_id=LONG, event_type=TEXT, value=REAL, props=TEXT
    ),
    "customer": dict(c_custkey=LONG),
    "part": dict(p_partkey=LONG, p_retailprice=REAL),
    "orders": dict(
        o_orderkey=LONG, o_custkey=LONG, o_totalprice=REAL, o_orderdate=TIME
    ),
    "lineitem": dict(
        l_orderkey=LONG,
        l_partkey=LONG,
        l_linenumber=INT,
        l_extendedprice=REAL,
        l_shipdate=TIME,
    ),
}


def write_rows(path, table, rows):
    """Write dicts to one Parquet file using the schema of ``table``; missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_tables(data_dir, tables):
    for table, rows in tables.items():
        write_rows(Path(data_dir) / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_rows(data_dir, table):
    """Read a Parquet table as a list of dicts, converting NaN to None."""
    rows = pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
    return [
        {name: None if value != value else value for name, value in row.items()}
        for row in rows
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return pa.table(connection.sql(sql))


def collect_sorted_tuples(frame, *columns):
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def ids(frame):
    return sorted(row.id for row in frame.select("id").collect())


def sort_rows(rows):
    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that two multisets of tuples are equal within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame, data_dir, sql):
    """Assert that a DataFrame has the same columns, types and rows as the SQL result."""
    assert_same_table(frame.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
