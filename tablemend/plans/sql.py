"""Common table expressions for the ``sql`` modules, which state jobs' results in DuckDB's SQL.

Those statements are written for plainness, one rule after another, and share no code with the
jobs. The tests compare the two. Nothing in the library runs them.
"""


def parse_time_sql(text: str) -> str:
    """The instant of a record time; null if it is malformed."""
    shape = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d( UTC|Z|\+00:00)?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{shape}') AND {text} NOT LIKE '0000%' "
        f"THEN try_cast({text}[:19] AS TIMESTAMP) END"
    )


def nan_to_null_sql(*names: str) -> str:
    """The named columns with NaN as null."""
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in names)


USABLE_DATE = r"""
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d')
        AND try_cast(date AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
    THEN try_cast(date AS DATE) END"""

PARSED_TIMES = f"{parse_time_sql('created_at')} AS created_at, {parse_time_sql('updated_at')} AS updated_at"

HAS_MALFORMED_TIME = f"""(
    created_at IS NOT NULL AND {parse_time_sql("created_at")} IS NULL
    OR updated_at IS NOT NULL AND {parse_time_sql("updated_at")} IS NULL
)"""

_ITEM_NUMBERS = nan_to_null_sql("price", "high_price", "xpos", "ypos")
_DISH_NUMBERS = nan_to_null_sql("lowest_price", "highest_price")

# The given tables with NaN as null; the same with each row once; and items with their menu.
INPUT_CTES = f"""
given_menu AS (FROM menu),
given_page AS (FROM menu_page),
given_item AS (SELECT * REPLACE ({_ITEM_NUMBERS}) FROM menu_item),
given_dish AS (SELECT * REPLACE ({_DISH_NUMBERS}) FROM dish),
each_menu AS (SELECT DISTINCT *, {USABLE_DATE} AS menu_date FROM menu),
each_page AS (SELECT DISTINCT * FROM menu_page),
each_item AS (SELECT DISTINCT * FROM given_item),
each_dish AS (SELECT DISTINCT * FROM given_dish),
page_menu AS (
    SELECT p.id AS menu_page_id, menu_id, menu_date, (year(menu_date) // 10 * 10)::INT AS decade
    FROM each_page p JOIN each_menu m ON m.id = p.menu_id
)"""

# The change feeds with NaN as null and each change once.
CHANGE_CTES = f"""
each_menu_change AS (SELECT DISTINCT * FROM menu_change),
each_item_change AS (SELECT DISTINCT * REPLACE ({_ITEM_NUMBERS}) FROM menu_item_change),
each_dish_change AS (SELECT DISTINCT * REPLACE ({_DISH_NUMBERS}) FROM dish_change)"""

CHECKS_CTE = """
checks(check_no, check_name, table_name) AS (VALUES
    (1, 'duplicate_keys', 'menu_item'), (2, 'time_order', 'menu_item'),
    (3, 'page_menu_fk', 'menu_page'), (4, 'item_page_fk', 'menu_item'),
    (5, 'item_dish_fk', 'menu_item'), (6, 'date_validity', 'dish'),
    (7, 'price_bounds', 'menu_item')
)"""


def dish_dates_sql(menu: str, page: str, item: str) -> str:
    """Each ``dish_id`` with the earliest and latest usable date of its menus."""
    return f"""(
    SELECT dish_id, min({USABLE_DATE}) AS earliest_date, max({USABLE_DATE}) AS latest_date
    FROM {item} i JOIN {page} p ON p.id = i.menu_page_id JOIN {menu} m ON m.id = p.menu_id
    GROUP BY dish_id
)"""


def violations(state: str) -> str:
    """``<state>_violation``: a ``check_no`` and ``id`` per violation in ``<state>_*``."""
    menu, page, item, dish = (
        f"{state}_{table}" for table in ("menu", "page", "item", "dish")
    )
    return f"""
{state}_violation AS (
    (SELECT 1 AS check_no, id FROM {item}
     QUALIFY count(*) OVER (PARTITION BY dish_id, menu_page_id) > 1)
    UNION ALL
    SELECT 2, id FROM {item}
    WHERE ({parse_time_sql("(created_at::TEXT)")} <= {parse_time_sql("(updated_at::TEXT)")}) IS NOT TRUE
    UNION ALL SELECT 3, c.id FROM {page} c ANTI JOIN {menu} p ON p.id = c.menu_id
    UNION ALL SELECT 4, c.id FROM {item} c ANTI JOIN {page} p ON p.id = c.menu_page_id
    UNION ALL SELECT 5, c.id FROM {item} c ANTI JOIN {dish} p ON p.id = c.dish_id
    UNION ALL
    SELECT DISTINCT 6, id FROM {dish} LEFT JOIN {dish_dates_sql(menu, page, item)} ON dish_id = id
    WHERE (
        first_appeared BETWEEN 1800 AND 2024 AND last_appeared BETWEEN 1800 AND 2024
        AND first_appeared = year(earliest_date) AND last_appeared = year(latest_date)
    ) IS NOT TRUE
    UNION ALL
    SELECT 7, i.id FROM {item} i JOIN {dish} d ON d.id = i.dish_id
    WHERE (price BETWEEN lowest_price AND highest_price) IS NOT TRUE
)"""


def repair_times_sql(item: str) -> str:
    """The items with parsed times, and update times that follow their creation."""
    return f"""
    SELECT * REPLACE (if(created_at <= updated_at, updated_at, created_at) AS updated_at)
    FROM (SELECT * REPLACE ({PARSED_TIMES}) FROM {item})"""


def recompute_years_sql(menu: str, page: str, item: str, dish: str) -> str:
    """The dishes that are on a dated menu, with the years of their menus."""
    return f"""
    SELECT DISTINCT d.* REPLACE (
        year(earliest_date)::INT AS first_appeared, year(latest_date)::INT AS last_appeared
    )
    FROM {dish} d JOIN {dish_dates_sql(menu, page, item)} ON dish_id = d.id
    WHERE earliest_date IS NOT NULL"""


def fill_bounds_sql(item: str, dish: str) -> str:
    """The dishes that have any price information, with missing bounds taken from their items."""
    return f"""
    SELECT DISTINCT d.* REPLACE (
        coalesce(lowest_price, low) AS lowest_price, coalesce(highest_price, high) AS highest_price
    )
    FROM {dish} d LEFT JOIN (
        SELECT dish_id, min(price) AS low, max(price) AS high FROM {item} GROUP BY dish_id
    ) ON dish_id = d.id
    WHERE coalesce(d.lowest_price, d.highest_price, low) IS NOT NULL"""


def impute_prices_sql(item: str, dish: str) -> str:
    """The items that have any price information, with ``low``, ``high`` and a ``filled`` price."""
    return f"""
    SELECT DISTINCT
        i.*,
        coalesce(lowest_price, least(price, highest_price)) AS low,
        coalesce(highest_price, greatest(low, price)) AS high,
        coalesce(price, (low + high) / 2) AS filled
    FROM {item} i LEFT JOIN {dish} d ON d.id = i.dish_id
    WHERE coalesce(price, lowest_price, highest_price) IS NOT NULL"""


def repair_prices_sql(item: str, dish: str) -> str:
    """The items that have any price information, with imputed and capped prices."""
    return f"""
    SELECT * EXCLUDE (high_price, low, high, filled) REPLACE (
        CASE WHEN filled > high THEN high WHEN filled < low THEN low ELSE filled END AS price
    )
    FROM ({impute_prices_sql(item, dish)})"""


def latest_items(item: str, updated: str = "updated_at") -> str:
    """The most recently updated item of each dish and page."""
    return f"""
    SELECT * FROM {item}
    QUALIFY row_number() OVER (
        PARTITION BY dish_id, menu_page_id ORDER BY {updated} DESC NULLS FIRST, id DESC
    ) = 1"""


def build_cleaning_ctes(source: str, target: str) -> str:
    """The tables ``<source>_*`` after each repair, ``<target>_1`` to ``_8``, and after all."""
    menu, page, item, dish = (
        f"{source}_{table}" for table in ("menu", "page", "item", "dish")
    )
    return f"""
{target}_1 AS ({repair_times_sql(item)}),
{target}_2 AS (FROM {page} WHERE menu_id IN (SELECT id FROM {menu})),
{target}_3 AS (FROM {target}_1 WHERE menu_page_id IN (SELECT id FROM {target}_2)),
{target}_4 AS ({recompute_years_sql(menu, f"{target}_2", f"{target}_3", dish)}),
{target}_5 AS ({fill_bounds_sql(f"{target}_3", f"{target}_4")}),
{target}_6 AS ({repair_prices_sql(f"{target}_3", f"{target}_5")}),
{target}_7 AS ({latest_items(f"{target}_6")}),
{target}_8 AS (FROM {target}_7 WHERE dish_id IN (SELECT id FROM {target}_5)),
{target}_menu AS (FROM {menu}),
{target}_page AS (FROM {target}_2),
{target}_item AS (FROM {target}_8),
{target}_dish AS (FROM {target}_5)"""
