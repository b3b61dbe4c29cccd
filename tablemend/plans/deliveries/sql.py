"""DuckDB reference query that gives the expected result of a CSV round trip in tests."""

from tablemend.plans.sql import INPUT_CTES

_TEXTS = ", ".join(
    f"if({name} IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, {name}) AS {name}"
    for name in ("date", "notes", "name", "created_at", "updated_at")
)

CSV_WRITE_SQL = f"""WITH {INPUT_CTES},
records AS (
    SELECT 'Menu.csv' AS file_name, * FROM given_menu
    UNION ALL BY NAME SELECT 'MenuPage.csv' AS file_name, * FROM given_page
    UNION ALL BY NAME SELECT 'MenuItem.csv' AS file_name, * FROM given_item
    UNION ALL BY NAME SELECT 'Dish.csv' AS file_name, * FROM given_dish
)
SELECT
    file_name, id, menu_id, menu_page_id, dish_id, date, notes, name, price, high_price,
    created_at, updated_at, first_appeared, last_appeared, lowest_price, highest_price
FROM (SELECT * REPLACE ({_TEXTS}) FROM records)"""
