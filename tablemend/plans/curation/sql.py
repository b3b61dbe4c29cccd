"""DuckDB reference queries that give the expected results of the curation jobs in tests."""

from tablemend.plans.sql import INPUT_CTES

_MENU_DISH_CTES = f"""WITH {INPUT_CTES},
links AS (
    SELECT DISTINCT menu_id, dish_id FROM menu_item JOIN page_menu USING (menu_page_id)
    WHERE dish_id IS NOT NULL
)"""

_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"

RECOVER_MENU_DATES_SQL = rf"""WITH {INPUT_CTES},
shaped AS (
    SELECT id, date, trim(date, ' ') AS text, CASE
        WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d') THEN 'iso'
        WHEN regexp_full_match(text, '\d\d/\d\d/\d{{4}}') THEN 'slashes'
        WHEN regexp_full_match(lower(text), '\d\d? ({_MONTHS}) \d{{4}}') THEN 'spelled'
        WHEN regexp_full_match(text, '\d{{4}}') THEN 'year'
    END AS date_form, CASE date_form
        WHEN 'iso' THEN try_strptime(text, '%Y-%m-%d')
        WHEN 'slashes' THEN try_strptime(text, '%m/%d/%Y')
        WHEN 'spelled' THEN try_strptime(text, '%-d %B %Y')
        WHEN 'year' THEN try_strptime(text, '%Y')
    END::DATE AS named_day
    FROM each_menu
)
SELECT
    id, date_form,
    CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN date_form IS NULL THEN 'unreadable'
        WHEN named_day IS NULL OR year(named_day) = 0 THEN 'impossible'
        WHEN named_day NOT BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN 'out_of_range'
        WHEN date_form = 'iso' AND text = date THEN 'usable'
        ELSE 'recovered'
    END AS status,
    if(status IN ('usable', 'recovered'), named_day, NULL) AS menu_date,
    (
        SELECT count(*) FROM each_item JOIN page_menu USING (menu_page_id) WHERE menu_id = s.id
    ) AS items
FROM shaped s"""

MERGE_DISH_NAME_VARIANTS_SQL = rf"""WITH {INPUT_CTES},
keyed AS (
    SELECT
        id,
        list_sort(list_distinct(regexp_extract_all(lower(name), '[\p{{L}}\p{{Nd}}]+'))) AS words,
        (SELECT count(*) FROM each_item WHERE dish_id = d.id) AS items_before
    FROM each_dish d
)
SELECT
    id, min(id) OVER alike AS kept_id, count(*) OVER alike AS variants, items_before,
    if(id = min(id) OVER alike, sum(items_before) OVER alike, 0)::BIGINT AS items_after
FROM keyed WINDOW alike AS (PARTITION BY words, if(len(words) > 0, NULL, id))"""

SIMILAR_MENUS_SQL = f"""{_MENU_DISH_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY menu_id) AS size FROM links QUALIFY size >= 5)
SELECT
    a.menu_id AS menu_id_a, b.menu_id AS menu_id_b, count(*) AS shared_dishes,
    shared_dishes / (a.size + b.size - shared_dishes) AS similarity
FROM sized a JOIN sized b ON b.dish_id = a.dish_id AND a.menu_id < b.menu_id
GROUP BY a.menu_id, b.menu_id, a.size, b.size HAVING similarity >= 0.8"""

_PASSES = range(1, 11)

_YEAR_PASSES = ",".join(f"""
estimate_{iteration} AS (
    SELECT menu_id, avg(year) AS year
    FROM undated JOIN links USING (menu_id) JOIN (
        SELECT dish_id, avg(year) AS year
        FROM links JOIN (FROM dated UNION ALL FROM estimate_{iteration - 1}) USING (menu_id)
        GROUP BY dish_id
    ) USING (dish_id)
    GROUP BY menu_id
)""" for iteration in _PASSES)

_FIRST_PASS = " ".join(
    f"WHEN menu_id IN (SELECT menu_id FROM estimate_{iteration}) THEN {iteration}"
    for iteration in _PASSES
)

PROPAGATE_MENU_YEARS_SQL = f"""{_MENU_DISH_CTES},
dated AS (
    SELECT id AS menu_id, year(menu_date)::DOUBLE AS year FROM each_menu
    WHERE year BETWEEN 1800 AND 2024
),
undated AS (SELECT id AS menu_id FROM menu EXCEPT SELECT menu_id FROM dated),
estimate_0 AS (FROM dated WHERE false),
{_YEAR_PASSES}
SELECT
    menu_id, year AS estimated_year, CASE {_FIRST_PASS} END AS first_round,
    (SELECT count(*) FROM links WHERE menu_id = u.menu_id) AS dishes
FROM undated u LEFT JOIN estimate_10 USING (menu_id)"""

CORRECT_MISTYPED_YEARS_SQL = rf"""{_MENU_DISH_CTES},
fashions AS (
    SELECT
        dish_id, avg(year(menu_date)) AS year,
        1 / (var_pop(year(menu_date)) + 400 / count(*)) AS weight
    FROM links JOIN each_menu ON id = menu_id WHERE year(menu_date) BETWEEN 1800 AND 2024
    GROUP BY dish_id
),
suspects AS (
    SELECT id AS menu_id, date, try_cast(date[:4] AS INT) AS typed_year, (
        SELECT round(sum(weight * year) / sum(weight), 3)
        FROM links l JOIN fashions USING (dish_id) WHERE l.menu_id = m.id
    ) AS dishes_year
    FROM each_menu m
    WHERE regexp_full_match(date, '\d{{4}}-\d\d-\d\d') AND typed_year NOT BETWEEN 1800 AND 2024
)
SELECT *, (
    SELECT meant::INT FROM range(1800, 2025) years(meant)
    WHERE abs(meant - dishes_year) <= 25
        AND (meant % 100 = typed_year % 100 OR levenshtein(meant::TEXT, typed_year::TEXT) = 1)
    ORDER BY abs(meant - dishes_year), meant LIMIT 1
) AS suggested_year
FROM suspects"""
