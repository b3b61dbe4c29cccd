"""The menu tables and their declared column types.

menu 1--* menu_page 1--* menu_item *--1 dish
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tablemend.functions.numbers import parse_as_type

# The name of each table's CSV file.
CSV_NAMES = {
    "menu": "Menu.csv",
    "menu_page": "MenuPage.csv",
    "menu_item": "MenuItem.csv",
    "dish": "Dish.csv",
}
TABLES = tuple(CSV_NAMES)

# Columns used by the checks and repairs. CSV readers cast these to their types, fill them with
# null if a file lacks them, and pass all other columns through as strings.
DECLARED_COLUMNS = {
    "menu": {"id": "bigint", "date": "string"},
    "menu_page": {"id": "bigint", "menu_id": "bigint"},
    "menu_item": {
        "id": "bigint",
        "menu_page_id": "bigint",
        "dish_id": "bigint",
        "price": "double",
        "high_price": "double",
        "created_at": "string",
        "updated_at": "string",
    },
    "dish": {
        "id": "bigint",
        "first_appeared": "int",
        "last_appeared": "int",
        "lowest_price": "double",
        "highest_price": "double",
    },
}

# Additional columns that some reports read if present.
OPTIONAL_COLUMNS = {
    "sponsor": "string",
    "venue": "string",
    "notes": "string",
    "page_count": "int",
    "item_count": "int",
    "page_number": "int",
    "xpos": "double",
    "ypos": "double",
    "name": "string",
    "description": "string",
    "menus_appeared": "int",
    "times_appeared": "int",
}

COLUMN_TYPES = {
    name: dtype
    for columns in (*DECLARED_COLUMNS.values(), OPTIONAL_COLUMNS)
    for name, dtype in columns.items()
}

# The leading metadata columns of every change feed. The source table's columns follow.
CHANGE_COLUMNS = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def optional_column(df: DataFrame, name: str) -> Column:
    """Return a column of ``df`` parsed or cast to its expected type, or null if it is absent."""
    expected_type = COLUMN_TYPES[name]
    actual_type = dict(df.dtypes).get(name)
    if actual_type == expected_type:
        return col(name)
    if actual_type == "string":
        return parse_as_type(name, expected_type).alias(name)
    return (col(name) if actual_type else lit(None)).try_cast(expected_type).alias(name)


def cast_optional_columns(df: DataFrame) -> DataFrame:
    """Cast any ``OPTIONAL_COLUMNS`` present in ``df`` to their expected types."""
    present_columns = [name for name in df.columns if name in OPTIONAL_COLUMNS]
    return df.withColumns({name: optional_column(df, name) for name in present_columns})


def pick(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns by name, resolving those in ``OPTIONAL_COLUMNS`` with ``optional_column``."""
    return df.select(
        *(
            optional_column(df, name) if name in OPTIONAL_COLUMNS else name
            for name in columns
        )
    )
