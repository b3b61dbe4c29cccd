"""DuckDB reference queries that the tests use to verify the output of the auditing jobs."""

from tablemend.plans.sql import (
    CHECKS_CTE,
    INPUT_CTES,
    dish_dates_sql,
    latest_items,
    parse_time_sql,
    violations,
)

_AUDIT_CTES = f"WITH {INPUT_CTES}, {CHECKS_CTE}, {violations('given')}"
_DISH_DATES = dish_dates_sql("menu", "menu_page", "menu_item")

_FLAGGED_ITEM_CTES = f"""{_AUDIT_CTES},
flagged AS (
    SELECT
        *,
        id IN (SELECT id FROM given_violation WHERE check_no = 1) AS duplicate_keys,
        id IN (SELECT id FROM given_violation WHERE check_no = 2) AS time_order,
        id IN (SELECT id FROM given_violation WHERE check_no = 4) AS item_page_fk,
        id IN (SELECT id FROM given_violation WHERE check_no = 5) AS item_dish_fk,
        id IN (SELECT id FROM given_violation WHERE check_no = 7) AS price_bounds
    FROM each_item
)"""

CHECK_DUPLICATE_KEYS_SQL = (
    f"{_AUDIT_CTES} SELECT id FROM given_violation WHERE check_no = 1"
)
CHECK_TIME_ORDER_SQL = (
    f"{_AUDIT_CTES} SELECT id FROM given_violation WHERE check_no = 2"
)
CHECK_PAGE_MENU_FK_SQL = (
    f"{_AUDIT_CTES} SELECT id FROM given_violation WHERE check_no = 3"
)
CHECK_ITEM_PAGE_FK_SQL = (
    f"{_AUDIT_CTES} SELECT id FROM given_violation WHERE check_no = 4"
)
CHECK_ITEM_DISH_FK_SQL = (
    f"{_AUDIT_CTES} SELECT id FROM given_violation WHERE check_no = 5"
)
CHECK_DATE_VALIDITY_SQL = (
    f"{_AUDIT_CTES} SELECT id FROM given_violation WHERE check_no = 6"
)
CHECK_PRICE_BOUNDS_SQL = (
    f"{_AUDIT_CTES} SELECT id FROM given_violation WHERE check_no = 7"
)

CHECK_YEAR_RANGE_SQL = """
SELECT id FROM dish
WHERE (
    first_appeared BETWEEN 1800 AND 2024 AND last_appeared BETWEEN 1800 AND 2024
    AND first_appeared <= last_appeared
) IS NOT TRUE"""

CHECK_YEAR_CONSISTENCY_SQL = f"""
SELECT id FROM dish LEFT JOIN {_DISH_DATES} ON dish_id = id
WHERE (first_appeared = year(earliest_date) AND last_appeared = year(latest_date)) IS NOT TRUE"""

DISH_DATE_EXTENT_SQL = f"""WITH {INPUT_CTES}
SELECT * EXCLUDE (dish_id) FROM given_dish LEFT JOIN {_DISH_DATES} ON dish_id = id"""

AUDIT_REPORT_SQL = f"""{_AUDIT_CTES}
SELECT check_no, check_name, table_name, count(id) AS violations
FROM checks LEFT JOIN given_violation USING (check_no) GROUP BY ALL"""

VIOLATION_REGISTER_SQL = f"""{_AUDIT_CTES}
SELECT check_no, check_name, table_name, id, count(*) AS occurrences
FROM checks JOIN given_violation USING (check_no) GROUP BY ALL"""

VIOLATION_OVERLAP_SQL = f"""{_FLAGGED_ITEM_CTES}
SELECT
    duplicate_keys, time_order, item_page_fk, item_dish_fk, price_bounds,
    count(*) AS items, count(*) / (SELECT count(*) FROM each_item) AS share
FROM flagged GROUP BY 1, 2, 3, 4, 5"""

MENU_SCORECARD_SQL = f"""{_FLAGGED_ITEM_CTES}
SELECT
    m.id AS menu_id,
    count(DISTINCT p.id) AS pages,
    count(f.id) AS items,
    count(*) FILTER (duplicate_keys) AS duplicate_items,
    count(*) FILTER (time_order) AS time_items,
    count(*) FILTER (item_dish_fk) AS dish_items,
    count(*) FILTER (price_bounds) AS price_items,
    count(*) FILTER (duplicate_keys OR time_order OR item_dish_fk OR price_bounds) AS faulty_items,
    faulty_items / nullif(items, 0) AS faulty_share,
    rank() OVER (ORDER BY faulty_items DESC) AS review_rank
FROM each_menu m
LEFT JOIN each_page p ON p.menu_id = m.id
LEFT JOIN flagged f ON f.menu_page_id = p.id
GROUP BY m.id"""

VIOLATION_TREND_SQL = f"""{_FLAGGED_ITEM_CTES}
SELECT
    period,
    count(*) AS items,
    count(*) FILTER (duplicate_keys) AS duplicate_items,
    count(*) FILTER (time_order) AS time_items,
    count(*) FILTER (item_page_fk) AS page_items,
    count(*) FILTER (item_dish_fk) AS dish_items,
    count(*) FILTER (price_bounds) AS price_items,
    count(*) FILTER (duplicate_keys OR time_order OR item_page_fk OR item_dish_fk OR price_bounds)
        / count(*) AS faulty_share
FROM (
    SELECT *, unnest(
        if(created_at IS NULL, ['unknown', 'all'], [created_at[:7], created_at[:4], 'all'])
    ) AS period
    FROM flagged
)
GROUP BY period"""

WORST_DISHES_PER_DECADE_SQL = f"""WITH {INPUT_CTES},
gaps AS (
    SELECT decade, dish_id, name, CASE
        WHEN price > highest_price THEN price - highest_price
        WHEN price < lowest_price THEN lowest_price - price
    END AS gap
    FROM each_item i JOIN page_menu USING (menu_page_id) JOIN each_dish d ON d.id = i.dish_id
    WHERE price IS NOT NULL AND decade IS NOT NULL
)
SELECT
    decade,
    row_number() OVER (PARTITION BY decade ORDER BY count(gap) DESC, dish_id)::INT AS place,
    dish_id, name, count(*) AS priced_items, count(gap) AS outside_items, max(gap) AS largest_gap
FROM gaps GROUP BY decade, dish_id, name HAVING count(gap) > 0 QUALIFY place <= 10"""

MISSING_PARENT_KEYS_SQL = f"""WITH {INPUT_CTES}
SELECT
    'page_menu_fk' AS check_name, menu_id AS missing_key, count(DISTINCT p.id) AS children,
    min(p.id) AS first_child_id, count(i.id) AS items_lost
FROM each_page p
ANTI JOIN menu m ON m.id = p.menu_id
LEFT JOIN each_item i ON i.menu_page_id = p.id
GROUP BY menu_id
UNION ALL
SELECT 'item_page_fk', menu_page_id, count(*), min(i.id), count(*)
FROM each_item i ANTI JOIN menu_page p ON p.id = i.menu_page_id GROUP BY menu_page_id
UNION ALL
SELECT 'item_dish_fk', dish_id, count(*), min(i.id), count(*)
FROM each_item i ANTI JOIN dish d ON d.id = i.dish_id GROUP BY dish_id"""

CHILDLESS_PARENTS_SQL = """
SELECT 'menu' AS table_name, m.id, if(count(p.id) = 0, 'no_pages', 'no_items') AS reason
FROM menu m LEFT JOIN menu_page p ON p.menu_id = m.id LEFT JOIN menu_item i ON i.menu_page_id = p.id
GROUP BY m.id HAVING count(i.id) = 0
UNION
SELECT 'menu_page', p.id, 'no_items' FROM menu_page p ANTI JOIN menu_item i ON i.menu_page_id = p.id
UNION
SELECT 'dish', d.id, 'no_items' FROM dish d ANTI JOIN menu_item i ON i.dish_id = d.id"""

DUPLICATE_CONFLICTS_SQL = f"""WITH {INPUT_CTES},
kept AS ({latest_items("each_item", parse_time_sql("updated_at"))})
SELECT
    k.dish_id, k.menu_page_id, count(*) AS items, count(DISTINCT i.price) AS distinct_prices,
    min(i.price) AS min_price, max(i.price) AS max_price, k.id AS kept_id, k.price AS kept_price,
    bool_or(i.price IS NOT NULL AND i.price IS DISTINCT FROM k.price) AS loses_price
FROM kept k JOIN each_item i
    ON i.dish_id IS NOT DISTINCT FROM k.dish_id
    AND i.menu_page_id IS NOT DISTINCT FROM k.menu_page_id
GROUP BY k.dish_id, k.menu_page_id, k.id, k.price HAVING count(*) > 1"""

CHECK_DISH_PRICE_SUMMARIES_SQL = f"""WITH {INPUT_CTES}
SELECT
    d.id, lowest_price, highest_price, count(price) AS priced_items,
    min(price) AS observed_low, max(price) AS observed_high,
    CASE
        WHEN coalesce(lowest_price, highest_price) IS NULL THEN 'no_bounds'
        WHEN lowest_price IS NULL OR highest_price IS NULL THEN 'one_sided'
        WHEN lowest_price > highest_price THEN 'inverted'
        WHEN priced_items = 0 THEN 'unobserved'
        WHEN bool_or(price NOT BETWEEN lowest_price AND highest_price) THEN 'too_narrow'
        WHEN lowest_price != observed_low OR highest_price != observed_high THEN 'too_wide'
        ELSE 'exact'
    END AS verdict
FROM each_dish d LEFT JOIN each_item i ON i.dish_id = d.id
GROUP BY d.id, lowest_price, highest_price"""

CHECK_STORED_COUNTS_SQL = f"""WITH {INPUT_CTES},
placed AS (FROM each_item JOIN page_menu USING (menu_page_id)),
counts(table_name, id, column_name, stored_count, actual_count) AS (
    SELECT 'menu', id, 'page_count', page_count::BIGINT,
        (SELECT count(*) FROM each_page WHERE menu_id = m.id) FROM each_menu m
    UNION ALL SELECT 'menu', id, 'item_count', item_count,
        (SELECT count(*) FROM placed WHERE menu_id = m.id) FROM each_menu m
    UNION ALL SELECT 'dish', id, 'times_appeared', times_appeared,
        (SELECT count(*) FROM each_item WHERE dish_id = d.id) FROM each_dish d
    UNION ALL SELECT 'dish', id, 'menus_appeared', menus_appeared,
        (SELECT count(DISTINCT menu_id) FROM placed WHERE dish_id = d.id) FROM each_dish d
)
FROM counts WHERE stored_count IS DISTINCT FROM actual_count"""

CHECK_REPEATED_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, id, count(*) AS copies FROM {table} "
    "GROUP BY id HAVING copies > 1"
    for table in ("menu", "menu_page", "menu_item", "dish")
)

CHECK_PAGE_NUMBERING_SQL = """
WITH each_page AS (SELECT DISTINCT * FROM menu_page WHERE menu_id IS NOT NULL),
used AS (
    SELECT
        menu_id, page_number, count(*) AS pages,
        lag(page_number, 1, 0) OVER (PARTITION BY menu_id ORDER BY page_number) AS previous
    FROM each_page WHERE page_number >= 1 GROUP BY menu_id, page_number
)
SELECT menu_id, 'gap' AS problem, previous + 1 AS from_number, page_number - 1 AS to_number,
    0::BIGINT AS pages
FROM used WHERE page_number - previous > 1
UNION ALL
SELECT menu_id, 'repeat', page_number, page_number, pages FROM used WHERE pages > 1
UNION ALL
SELECT menu_id, 'unnumbered', NULL, NULL, count(*)
FROM each_page WHERE (page_number >= 1) IS NOT TRUE GROUP BY menu_id"""

AUDIT_ORDER_TABLES_SQL = """
SELECT 1 AS check_no, 'duplicate_keys' AS check_name, 'lineitem' AS table_name,
    count(*) AS violations
FROM (FROM lineitem QUALIFY count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1)
UNION ALL SELECT 2, 'time_order', 'lineitem', count(*)
FROM lineitem JOIN orders ON o_orderkey = l_orderkey WHERE (o_orderdate <= l_shipdate) IS NOT TRUE
UNION ALL SELECT 3, 'order_customer_fk', 'orders', count(*)
FROM orders ANTI JOIN customer ON c_custkey = o_custkey
UNION ALL SELECT 4, 'line_order_fk', 'lineitem', count(*)
FROM lineitem ANTI JOIN orders ON o_orderkey = l_orderkey
UNION ALL SELECT 5, 'line_part_fk', 'lineitem', count(*)
FROM lineitem ANTI JOIN part ON p_partkey = l_partkey
UNION ALL SELECT 6, 'year_range', 'orders', count(*)
FROM orders WHERE (year(o_orderdate) BETWEEN 1800 AND 2024) IS NOT TRUE
UNION ALL SELECT 7, 'price_bounds', 'lineitem', count(*)
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
WHERE (
    l_extendedprice BETWEEN p_retailprice AND o_totalprice AND NOT isnan(o_totalprice)
) IS NOT TRUE"""

AUDIT_DECLARED_CHECKS_SQL = f"""WITH {INPUT_CTES}
SELECT 1 AS check_no, 'item_id_once' AS check_name, 'menu_item' AS table_name,
    count(*) AS violations
FROM (FROM menu_item QUALIFY count(*) OVER (PARTITION BY id) > 1)
UNION ALL SELECT 2, 'page_number_once', 'menu_page', count(*)
FROM (FROM menu_page QUALIFY count(*) OVER (PARTITION BY menu_id, page_number) > 1)
UNION ALL SELECT 3, 'price_not_negative', 'menu_item', count(*) FROM given_item WHERE price < 0
UNION ALL SELECT 4, 'larger_portion_costs_more', 'menu_item', count(*)
FROM given_item WHERE price > high_price
UNION ALL SELECT 5, 'bounds_in_order', 'dish', count(*)
FROM given_dish WHERE lowest_price > highest_price
UNION ALL SELECT 6, 'page_within_count', 'menu_page', count(*)
FROM menu_page p JOIN each_menu m ON m.id = p.menu_id WHERE page_number > page_count
UNION ALL SELECT 7, 'lowest_price_is_observed', 'dish', count(*)
FROM given_dish d WHERE lowest_price != (SELECT min(price) FROM given_item WHERE dish_id = d.id)
UNION ALL SELECT 8, 'highest_price_is_observed', 'dish', count(*)
FROM given_dish d WHERE highest_price != (SELECT max(price) FROM given_item WHERE dish_id = d.id)"""
