"""DuckDB reference queries that give the expected results of the profiling jobs in tests."""

from itertools import combinations

from tablemend.plans.sql import INPUT_CTES

_TABLES = {
    "menu": "given_menu",
    "menu_page": "given_page",
    "menu_item": "given_item",
    "dish": "given_dish",
}
_INTEGER_COLUMNS = {
    "menu": ("page_count", "item_count"),
    "menu_page": ("menu_id", "page_number", "scan_height", "scan_width"),
    "menu_item": ("menu_page_id", "dish_id"),
    "dish": ("menus_appeared", "times_appeared", "first_appeared", "last_appeared"),
}
_FLOAT_COLUMNS = {
    "menu_item": ("price", "high_price", "xpos", "ypos"),
    "dish": ("lowest_price", "highest_price"),
}
_STRING_COLUMNS = {
    "menu": ("date", "sponsor", "venue", "notes"),
    "menu_item": ("created_at", "updated_at"),
    "dish": ("name", "description"),
}
_ITEM_COLUMNS = ("created_at", "dish_id", "menu_page_id", "price", "updated_at")


def _column_profile_sql(table: str, col_name: str) -> str:
    is_string = col_name in _STRING_COLUMNS.get(table, ())
    numeric_expr, string_expr = ("NULL", col_name) if is_string else (col_name, "NULL")
    return f"""
SELECT
    '{table}' AS table_name, '{col_name}' AS column_name, count(*) AS row_count,
    count(*) - count({col_name}) AS missing, count(DISTINCT {col_name}) AS distinct_values,
    (
        SELECT coalesce(max(n), 0)
        FROM (SELECT count({col_name}) AS n FROM {_TABLES[table]} GROUP BY {col_name})
    ) AS top_count,
    min({numeric_expr}::DOUBLE) AS min_number, max({numeric_expr}::DOUBLE) AS max_number,
    max(length({string_expr}::TEXT))::INT AS max_length
FROM {_TABLES[table]}"""


COLUMN_PROFILE_SQL = f"WITH {INPUT_CTES}" + " UNION ALL ".join(
    _column_profile_sql(table, col_name)
    for table in _TABLES
    for col_name in (
        "id",
        *_INTEGER_COLUMNS[table],
        *_FLOAT_COLUMNS.get(table, ()),
        *_STRING_COLUMNS.get(table, ()),
    )
)

DISCOVER_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT
    '{child}' AS child_table, '{col_name}' AS child_column, '{parent}' AS parent_table,
    child_values, contained_values,
    contained_values / nullif(child_values, 0) AS containment,
    contained_values / (SELECT nullif(count(DISTINCT id), 0) FROM {parent}) AS coverage
FROM (
    SELECT count(DISTINCT c.{col_name}) AS child_values, count(DISTINCT p.id) AS contained_values
    FROM {child} c LEFT JOIN {parent} p ON p.id = c.{col_name}
)"""
    for child, columns in _INTEGER_COLUMNS.items()
    for col_name in columns
    for parent in _TABLES
)

DISCOVER_DEPENDENCIES_SQL = f"WITH {INPUT_CTES}" + " UNION ALL ".join(
    f"""
SELECT
    '{",".join(determinant)}' AS determinant, '{dependent}' AS dependent, count(*) AS value_groups,
    count(*) FILTER (kinds > 1) AS broken_groups,
    coalesce(sum(size - commonest), 0)::BIGINT AS items_to_remove
FROM (
    SELECT count(*) AS kinds, sum(n) AS size, max(n) AS commonest
    FROM (SELECT {", ".join(determinant)}, {dependent}, count(*) AS n FROM each_item GROUP BY ALL)
    GROUP BY {", ".join(determinant)}
)"""
    for size in (1, 2)
    for determinant in combinations(_ITEM_COLUMNS, size)
    for dependent in _ITEM_COLUMNS
    if dependent not in determinant
)
