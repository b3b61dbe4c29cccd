"""DuckDB reference queries that tests use to verify the results of the change feed jobs."""

from tablemend.plans.sql import (
    CHANGE_CTES,
    CHECKS_CTE,
    INPUT_CTES,
    HAS_MALFORMED_TIME,
    build_cleaning_ctes,
    dish_dates_sql,
    violations,
)


def latest_changes_sql(changes: str) -> str:
    """Build a subquery that selects the latest change for each id."""
    return f"(FROM {changes} QUALIFY change_id = max(change_id) OVER (PARTITION BY id))"


def apply_changes_sql(table: str, changes: str) -> str:
    """Build a subquery that selects the distinct rows of ``table`` after applying ``changes``."""
    return f"""(
    SELECT DISTINCT * FROM {table} ANTI JOIN {changes} USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at, received_at)
    FROM {latest_changes_sql(changes)} WHERE op != 'delete'
)"""


_CHANGE_FEED_CTES = f"WITH {INPUT_CTES}, {CHANGE_CTES}"

# The tables after applying all three feeds, excluding item changes with a malformed timestamp.
CHANGED_TABLE_CTES = f"""{_CHANGE_FEED_CTES},
sound_item_change AS (FROM each_item_change WHERE op = 'delete' OR NOT {HAS_MALFORMED_TIME}),
changed_menu AS {apply_changes_sql("given_menu", "each_menu_change")},
changed_page AS (FROM each_page),
changed_item AS {apply_changes_sql("given_item", "sound_item_change")},
changed_dish AS {apply_changes_sql("given_dish", "each_dish_change")}"""

MERGE_ITEM_CHANGES_SQL = f"""{_CHANGE_FEED_CTES}
SELECT *, (SELECT max(change_id) FROM each_item_change WHERE id = i.id) AS last_change_id
FROM {apply_changes_sql("given_item", "each_item_change")} i"""

ITEM_VERSION_HISTORY_SQL = f"""{_CHANGE_FEED_CTES},
states AS (
    SELECT id, change_id, changed_at, op != 'delete' AS live, menu_page_id, dish_id, price
    FROM each_item_change
    UNION ALL SELECT id, NULL, NULL, true, menu_page_id, dish_id, price FROM each_item
),
turns AS (
    FROM states WINDOW w AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
    QUALIFY live != lag(live, 1, false) OVER w OR live AND (
        menu_page_id IS DISTINCT FROM lag(menu_page_id) OVER w
        OR dish_id IS DISTINCT FROM lag(dish_id) OVER w
        OR price IS DISTINCT FROM lag(price) OVER w
    )
)
SELECT
    id, (sum(live::INT) OVER w)::INT AS version_no, menu_page_id, dish_id, price,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY id ORDER BY change_id NULLS FIRST) QUALIFY live"""

CASCADE_MENU_WITHDRAWALS_SQL = f"""{_CHANGE_FEED_CTES},
withdrawn AS (SELECT id FROM {latest_changes_sql("each_menu_change")} WHERE op = 'delete'),
gone_page AS (FROM each_page WHERE menu_id IN (FROM withdrawn)),
gone_item AS (SELECT i.*, menu_id FROM each_item i JOIN gone_page p ON p.id = i.menu_page_id),
left_item AS (FROM each_item ANTI JOIN gone_item USING (id))
SELECT 'menu' AS table_name, id, id AS menu_id FROM each_menu WHERE id IN (FROM withdrawn)
UNION ALL SELECT 'menu_page', id, menu_id FROM gone_page
UNION ALL SELECT 'menu_item', id, menu_id FROM gone_item
UNION ALL
SELECT 'dish', dish_id, min(menu_id) FROM gone_item ANTI JOIN left_item USING (dish_id)
WHERE dish_id IN (SELECT id FROM dish) GROUP BY dish_id"""

REFRESH_DISH_YEARS_SQL = f"""{_CHANGE_FEED_CTES},
changed_menu AS {apply_changes_sql("given_menu", "each_menu_change")},
changed_item AS {apply_changes_sql("given_item", "each_item_change")}
SELECT
    dish_id,
    year(a.earliest_date)::INT AS old_first, year(a.latest_date)::INT AS old_last,
    year(b.earliest_date)::INT AS new_first, year(b.latest_date)::INT AS new_last
FROM {dish_dates_sql("menu", "menu_page", "menu_item")} a
FULL JOIN {dish_dates_sql("changed_menu", "menu_page", "changed_item")} b USING (dish_id)
WHERE dish_id IS NOT NULL
    AND (old_first IS DISTINCT FROM new_first OR old_last IS DISTINCT FROM new_last)"""

CLEAN_INCREMENTALLY_SQL = f"""{CHANGED_TABLE_CTES}, {build_cleaning_ctes("given", "old")}, {build_cleaning_ctes("changed", "new")},
a AS (SELECT * EXCLUDE (xpos, ypos) FROM old_item),
b AS (SELECT * EXCLUDE (xpos, ypos) FROM new_item)
SELECT id, if(id IN (SELECT id FROM a), 'update', 'insert') AS action, * EXCLUDE (id)
FROM (FROM b EXCEPT FROM a)
UNION ALL SELECT id, 'delete', * EXCLUDE (id) FROM a ANTI JOIN b USING (id)"""

AUDIT_DELTA_SQL = f"""{CHANGED_TABLE_CTES}, {CHECKS_CTE}, {violations("each")}, {violations("changed")},
paired AS (
    SELECT check_no, a.id AS earlier, b.id AS later
    FROM (SELECT DISTINCT * FROM each_violation) a
    FULL JOIN (SELECT DISTINCT * FROM changed_violation) b USING (check_no, id)
)
SELECT
    check_no, check_name, count(earlier) AS ids_before, count(later) AS ids_after,
    count(earlier) FILTER (later IS NULL) AS resolved,
    count(later) FILTER (earlier IS NULL) AS introduced,
    count(*) FILTER (earlier = later) AS persisting
FROM checks LEFT JOIN paired USING (check_no) GROUP BY check_no, check_name"""

CHECK_PRICE_BOUNDS_AS_OF_SQL = f"""{_CHANGE_FEED_CTES},
states AS (
    SELECT id, change_id, changed_at, op != 'delete' AS live, lowest_price, highest_price
    FROM each_dish_change
    UNION ALL SELECT id, NULL, '-infinity'::TIMESTAMP, true, lowest_price, highest_price
    FROM each_dish
)
SELECT
    e.change_id, e.id, dish_id, price, s.change_id AS dish_change_id,
    if(live, s.lowest_price, NULL) AS lowest_price,
    if(live, s.highest_price, NULL) AS highest_price,
    CASE
        WHEN live IS NOT TRUE THEN 'no_dish'
        WHEN price BETWEEN s.lowest_price AND s.highest_price THEN 'ok'
        ELSE 'violation'
    END AS verdict
FROM each_item_change e LEFT JOIN states s ON s.id = e.dish_id AND s.changed_at <= e.changed_at
WHERE op != 'delete'
QUALIFY row_number() OVER (
    PARTITION BY e.change_id ORDER BY s.changed_at DESC, s.change_id DESC
) = 1"""

CHECK_CHANGE_SEQUENCE_SQL = _CHANGE_FEED_CTES + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, change_id, id, CASE
    WHEN op = 'insert' THEN if(was_live, 'insert_of_live', NULL)
    WHEN op = 'update' THEN if(was_live, NULL, 'update_of_absent')
    WHEN op = 'delete' THEN if(was_live, NULL, 'delete_of_absent')
    ELSE 'unknown_op'
END AS problem, previous_change_id
FROM (
    SELECT
        *,
        lag(change_id) OVER w AS previous_change_id,
        coalesce(lag(op) OVER w != 'delete', id IN (SELECT id FROM {table})) AS was_live
    FROM {changes} WINDOW w AS (PARTITION BY id ORDER BY change_id)
)
WHERE problem IS NOT NULL"""
    for table, changes in (
        ("menu", "each_menu_change"),
        ("menu_item", "each_item_change"),
        ("dish", "each_dish_change"),
    )
)
