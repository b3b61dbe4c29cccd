"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from tablemend.plans.changes.sql import CHANGED_TABLE_CTES
from tablemend.plans.sql import (
    CHANGE_CTES,
    CHECKS_CTE,
    INPUT_CTES,
    HAS_MALFORMED_TIME,
    latest_items,
    repair_prices_sql,
    parse_time_sql,
    repair_times_sql,
    violations,
)

_EDITS_CTE = f"""WITH {INPUT_CTES}, {CHANGE_CTES},
edits AS (
    SELECT e.*, p.id IS NULL AS no_page, d.id IS NULL AS no_dish, lowest_price, highest_price
    FROM each_item_change e
    LEFT JOIN each_page p ON p.id = e.menu_page_id
    LEFT JOIN each_dish d ON d.id = e.dish_id
    WHERE op != 'delete'
)"""

STREAM_VALIDATE_ITEMS_SQL = f"""{_EDITS_CTE}
SELECT change_id, id, CASE
    WHEN {HAS_MALFORMED_TIME} THEN 'bad_time'
    WHEN ({parse_time_sql("created_at")} <= {parse_time_sql("updated_at")}) IS NOT TRUE THEN 'time_order'
    WHEN no_page THEN 'item_page_fk'
    WHEN no_dish THEN 'item_dish_fk'
    WHEN (price BETWEEN lowest_price AND highest_price) IS NOT TRUE THEN 'price_bounds'
    ELSE 'ok'
END AS verdict
FROM edits"""

STREAM_REPAIR_ITEMS_SQL = f"""WITH {INPUT_CTES},
sound AS (
    FROM each_item
    WHERE NOT {HAS_MALFORMED_TIME}
        AND menu_page_id IN (SELECT menu_page_id FROM page_menu)
        AND dish_id IN (SELECT id FROM dish)
),
timed AS ({repair_times_sql("sound")})
{repair_prices_sql("timed", "each_dish")}"""

STREAM_KEEP_LATEST_SQL = f"""WITH {INPUT_CTES},
counted AS (
    SELECT
        dish_id, menu_page_id, id, price, {parse_time_sql("i.updated_at")} AS updated_at,
        count(*) OVER (PARTITION BY dish_id, menu_page_id) AS rows_seen
    FROM given_item i WHERE i.updated_at IS NULL OR {parse_time_sql("i.updated_at")} IS NOT NULL
)
{latest_items("counted")}"""

STREAM_DISH_EXTENTS_SQL = f"""WITH {INPUT_CTES}
SELECT
    dish_id, year(min(menu_date))::INT AS first_year, year(max(menu_date))::INT AS last_year,
    min(price) AS min_price, max(price) AS max_price
FROM given_item JOIN page_menu USING (menu_page_id) WHERE dish_id IS NOT NULL GROUP BY dish_id"""

STREAM_ORPHAN_RATES_SQL = f"""{_EDITS_CTE}
SELECT
    window_start,
    window_start + INTERVAL 6 HOUR AS window_end,
    count(*) AS changes,
    count(*) FILTER (no_page) AS page_orphans,
    count(*) FILTER (no_dish) AS dish_orphans,
    count(*) FILTER (no_page OR no_dish) / count(*) AS orphan_share,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM (
    SELECT *, date_trunc('hour', changed_at) - to_hours(unnest(range(6))) AS window_start FROM edits
)
GROUP BY window_start"""

STREAM_LATE_PARENTS_SQL = f"""{_EDITS_CTE},
waits AS (
    SELECT change_id, id, dish_id, changed_at, (
        SELECT min(d.changed_at) FROM dish_change d
        WHERE d.op = 'insert' AND d.id = e.dish_id
            AND d.changed_at <= e.changed_at + INTERVAL 1 HOUR
    ) AS dish_inserted_at
    FROM edits e WHERE op = 'insert' AND dish_id IS NOT NULL AND no_dish
)
SELECT *, CASE
    WHEN dish_inserted_at <= changed_at THEN 'parent_first'
    WHEN dish_inserted_at > changed_at THEN 'parent_late'
    ELSE 'orphan'
END AS status
FROM waits"""

STREAM_DOUBLE_ENTRIES_SQL = f"""WITH {INPUT_CTES},
entries AS (
    SELECT id, dish_id, menu_page_id, {parse_time_sql("created_at")} AS entered FROM each_item
    WHERE dish_id IS NOT NULL AND menu_page_id IS NOT NULL AND entered IS NOT NULL
),
marked AS (
    SELECT *, (entered <= lag(entered) OVER w + INTERVAL 5 MINUTE) IS NOT TRUE AS starts
    FROM entries WINDOW w AS (PARTITION BY dish_id, menu_page_id ORDER BY entered, id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER w AS burst
    FROM marked WINDOW w AS (PARTITION BY dish_id, menu_page_id ORDER BY entered, id)
)
SELECT
    dish_id, menu_page_id, min(entered) AS started_at, max(entered) AS ended_at,
    count(*) AS items, min(id) AS first_id
FROM numbered GROUP BY dish_id, menu_page_id, burst HAVING items > 1"""

STREAM_OPEN_VIOLATIONS_SQL = f"""{CHANGED_TABLE_CTES}, {CHECKS_CTE}, {violations("changed")},
applied AS (
    SELECT 'menu_item' AS table_name, id, change_id FROM sound_item_change
    UNION ALL SELECT 'dish', id, change_id FROM each_dish_change
)
SELECT check_no, check_name, table_name, id, max(change_id) AS last_change_id
FROM changed_violation JOIN checks USING (check_no) LEFT JOIN applied USING (table_name, id)
GROUP BY ALL"""
