"""DuckDB reference queries that compute the cleaning jobs' expected results for the tests."""

from tablemend.plans.sql import (
    CHECKS_CTE,
    INPUT_CTES,
    PARSED_TIMES,
    fill_bounds_sql,
    build_cleaning_ctes,
    latest_items,
    impute_prices_sql,
    repair_prices_sql,
    parse_time_sql,
    repair_times_sql,
    violations,
    recompute_years_sql,
)

_CLEANING_CTES = f"""WITH {INPUT_CTES}, {build_cleaning_ctes("given", "clean")},
timed_item AS (SELECT * REPLACE ({PARSED_TIMES}) FROM given_item)"""

_DISH_SUMMARIES = ("first_appeared", "last_appeared", "lowest_price", "highest_price")
_REPAIRED_COLUMNS = {
    "menu_item": ("price", "updated_at"),
    "menu_page": ("id",),
    "dish": _DISH_SUMMARIES,
}

# Each entry is (step number, name, table, upstream steps, input CTE).
_STEPS = (
    (1, "repair_time_order", "menu_item", "NULL", "timed_item"),
    (2, "drop_pages_without_menu", "menu_page", "NULL", "given_page"),
    (3, "drop_items_without_page", "menu_item", "'1,2'", "clean_1"),
    (4, "recompute_dish_years", "dish", "'2,3'", "given_dish"),
    (5, "fill_dish_price_bounds", "dish", "'3,4'", "clean_4"),
    (6, "repair_item_prices", "menu_item", "'3,5'", "clean_3"),
    (7, "dedup_keep_latest", "menu_item", "'6'", "clean_6"),
    (8, "drop_items_without_dish", "menu_item", "'5,7'", "clean_7"),
)


def _is_changed(table: str) -> str:
    return " OR ".join(
        f"a.{name} IS DISTINCT FROM b.{name}" for name in _REPAIRED_COLUMNS[table]
    )


REPAIR_TIME_ORDER_SQL = f"WITH {INPUT_CTES} {repair_times_sql('given_item')}"

DROP_PAGES_WITHOUT_MENU_SQL = "FROM menu_page WHERE menu_id IN (SELECT id FROM menu)"

DROP_ITEMS_WITHOUT_PAGE_SQL = f"""WITH {INPUT_CTES}
FROM given_item WHERE menu_page_id IN (SELECT menu_page_id FROM page_menu)"""

RECOMPUTE_DISH_YEARS_SQL = f"""WITH {INPUT_CTES}
{recompute_years_sql("menu", "menu_page", "menu_item", "given_dish")}"""

FILL_DISH_PRICE_BOUNDS_SQL = (
    f"WITH {INPUT_CTES} {fill_bounds_sql('given_item', 'given_dish')}"
)

REPAIR_ITEM_PRICES_SQL = (
    f"WITH {INPUT_CTES} {repair_prices_sql('given_item', 'given_dish')}"
)

IMPUTE_ITEM_PRICES_SQL = f"""WITH {INPUT_CTES}
SELECT
    id, dish_id, low AS low_bound, high AS high_bound, filled AS price, i.price IS NULL AS imputed
FROM ({impute_prices_sql("given_item", "given_dish")}) i"""

CLAMP_ITEM_PRICES_SQL = f"""WITH {INPUT_CTES}
SELECT
    i.id, dish_id,
    CASE
        WHEN i.price > highest_price THEN highest_price
        WHEN i.price < lowest_price THEN lowest_price
        ELSE i.price
    END AS price,
    CASE
        WHEN i.price > highest_price THEN 'highest' WHEN i.price < lowest_price THEN 'lowest'
    END AS moved_to
FROM each_item i LEFT JOIN each_dish d ON d.id = i.dish_id"""

DEDUP_KEEP_LATEST_SQL = (
    f"WITH {INPUT_CTES} {latest_items('given_item', parse_time_sql('updated_at'))}"
)

DROP_ITEMS_WITHOUT_DISH_SQL = (
    f"WITH {INPUT_CTES} FROM given_item WHERE dish_id IN (SELECT id FROM dish)"
)

KEEP_LATEST_EVENTS_SQL = """
SELECT user_id, event_type, event_id, ts, value, props FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type ORDER BY ts DESC NULLS FIRST, event_id DESC
) = 1"""

CLEAN_DATASET_SQL = f"""{_CLEANING_CTES}
SELECT
    i.id, menu_page_id, menu_id, dish_id, price, created_at, updated_at, xpos, ypos,
    first_appeared, last_appeared, lowest_price, highest_price
FROM clean_item i JOIN page_menu USING (menu_page_id) JOIN clean_dish d ON d.id = i.dish_id"""

AUDIT_BEFORE_AFTER_SQL = f"""{_CLEANING_CTES}, {CHECKS_CTE}, {violations("given")}, {violations("clean")}
SELECT
    *,
    (SELECT count(*) FROM given_violation WHERE check_no = c.check_no) AS violations_before,
    (SELECT count(*) FROM clean_violation WHERE check_no = c.check_no) AS violations_after
FROM checks c"""

RESUME_CLEANING_SQL = _CLEANING_CTES + " UNION ALL ".join(f"""
SELECT
    {number} AS step_no, '{name}' AS step_name, {1 if number <= 4 else 2} AS run_no,
    count(*) AS rows_out, min(id) AS min_id, max(id) AS max_id
FROM clean_{number}""" for number, name, *_ in _STEPS)

CLEAN_RESUMABLY_SQL = f"SELECT * REPLACE (1 AS run_no) FROM ({RESUME_CLEANING_SQL})"

STEP_LEDGER_SQL = _CLEANING_CTES + " UNION ALL ".join(f"""
SELECT
    {number} AS step_no, '{name}' AS step_name, '{table}' AS table_name,
    {depends_on} AS depends_on, rows_in, rows_out, rows_in - rows_out AS rows_dropped,
    (
        SELECT count(DISTINCT id) FROM {source} a JOIN clean_{number} b USING (id)
        WHERE {_is_changed(table)}
    ) AS rows_changed
FROM (
    SELECT
        (SELECT count(*) FROM {source}) AS rows_in,
        (SELECT count(*) FROM clean_{number}) AS rows_out
)""" for number, name, table, depends_on, source in _STEPS)

ROW_PROVENANCE_SQL = _CLEANING_CTES + " UNION ALL ".join(
    f"""
SELECT DISTINCT
    {number} AS step_no, '{name}' AS step_name, '{table}' AS table_name, a.id,
    if(b.id IS NULL, 'dropped', 'changed') AS action
FROM {source} a LEFT JOIN clean_{number} b ON b.id = a.id
WHERE b.id IS NULL OR {_is_changed(table)}"""
    for number, name, table, _, source in _STEPS
)

CELL_CHANGE_LOG_SQL = f"""{_CLEANING_CTES}
SELECT
    'menu_item' AS table_name, id, 'price' AS column_name, a.price AS old_number,
    b.price AS new_number, NULL::TIMESTAMP AS old_time, NULL::TIMESTAMP AS new_time
FROM timed_item a JOIN clean_item b USING (id) WHERE a.price IS DISTINCT FROM b.price
UNION
SELECT 'menu_item', id, 'updated_at', NULL, NULL, a.updated_at, b.updated_at
FROM timed_item a JOIN clean_item b USING (id) WHERE a.updated_at IS DISTINCT FROM b.updated_at
""" + "".join(
    f"""UNION
SELECT 'dish', id, '{name}', a.{name}, b.{name}, NULL, NULL
FROM given_dish a JOIN clean_dish b USING (id) WHERE a.{name} IS DISTINCT FROM b.{name}
""" for name in _DISH_SUMMARIES
)

RESIDUAL_VIOLATIONS_SQL = f"""{_CLEANING_CTES}, {violations("clean")}
SELECT 'time_order' AS check_name, id, dish_id, 'no_created_at' AS cause
FROM clean_violation JOIN clean_item USING (id) WHERE check_no = 2
UNION ALL
SELECT 'date_validity', id, id, if(first_appeared < 1800, 'before_1800', 'after_2024')
FROM clean_violation JOIN clean_dish USING (id) WHERE check_no = 6
UNION ALL
SELECT 'price_bounds', i.id, dish_id, CASE
    WHEN c.lowest_price IS NULL OR c.highest_price IS NULL THEN 'one_sided'
    WHEN g.lowest_price IS NULL OR g.highest_price IS NULL THEN 'fill_inverted'
    ELSE 'stored_inverted'
END
FROM clean_violation v JOIN clean_item i ON i.id = v.id
JOIN clean_dish c ON c.id = dish_id JOIN each_dish g ON g.id = dish_id
WHERE check_no = 7"""

PRICE_REPAIR_IMPACT_SQL = f"""{_CLEANING_CTES}
SELECT
    decade,
    count(*) AS items_before,
    count(b.id) AS items_after,
    count(b.id) FILTER (a.price IS NULL) AS imputed,
    count(*) FILTER (b.price > a.price) AS raised,
    count(*) FILTER (b.price < a.price) AS lowered,
    avg(a.price) AS mean_before, avg(b.price) AS mean_after,
    median(a.price) AS median_before, median(b.price) AS median_after
FROM each_item a JOIN page_menu USING (menu_page_id) LEFT JOIN clean_item b ON b.id = a.id
GROUP BY decade"""

GATED_PUBLISH_SQL = f"""{_CLEANING_CTES}
SELECT
    menu_id, decade, count(*) AS items,
    count(*) FILTER (
        created_at IS NULL OR (price BETWEEN lowest_price AND highest_price) IS NOT TRUE
    ) AS blocking_items,
    blocking_items = 0 AS published,
    if(published, items, 0) AS rows_published
FROM clean_item i JOIN page_menu USING (menu_page_id) JOIN clean_dish d ON d.id = i.dish_id
GROUP BY menu_id, decade"""

DISH_PRICE_HISTORY_SQL = f"""{_CLEANING_CTES},
yearly AS (
    SELECT
        dish_id, year(menu_date)::INT AS menu_year, count(*) AS items,
        count(DISTINCT menu_id) AS menus,
        min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
    FROM clean_item JOIN page_menu USING (menu_page_id) WHERE menu_date IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    lag(menu_year) OVER in_time AS previous_year,
    median_price / nullif(lag(median_price) OVER in_time, 0) AS price_ratio
FROM yearly WINDOW in_time AS (PARTITION BY dish_id ORDER BY menu_year)"""

CLEAN_AND_RECOUNT_SQL = f"""{_CLEANING_CTES},
placed AS (FROM clean_item JOIN page_menu USING (menu_page_id)),
counts(table_name, id, column_name, old_value, new_value) AS (
    SELECT 'menu', id, 'page_count', page_count,
        (SELECT count(DISTINCT id) FROM clean_page WHERE menu_id = m.id) FROM each_menu m
    UNION ALL SELECT 'menu', id, 'item_count', item_count,
        (SELECT count(*) FROM placed WHERE menu_id = m.id) FROM each_menu m
    UNION ALL SELECT 'dish', id, 'times_appeared', times_appeared,
        (SELECT count(*) FROM placed WHERE dish_id = d.id) FROM clean_dish d
    UNION ALL SELECT 'dish', id, 'menus_appeared', menus_appeared,
        (SELECT count(DISTINCT menu_id) FROM placed WHERE dish_id = d.id) FROM clean_dish d
)
SELECT * REPLACE (old_value::TEXT AS old_value, new_value::TEXT AS new_value)
FROM counts c WHERE c.old_value IS DISTINCT FROM c.new_value"""
