"""A 56-row dataset with hand-computed expected results. Each row covers one rule edge case."""

T1, T2, T3 = (f"2011-0{month}-01 00:00:00" for month in (1, 2, 3))

MENU_DATES = {
    1: "1900-04-15",
    2: "1950-06-01",
    3: None,
    4: "unknown",
    5: "2928-03-26",
    6: "1750-01-01",
    7: "1800-01-01",
    8: "2024-12-31",
}
PAGE_MENUS = {
    10: 1,
    11: 1,
    20: 2,
    30: 3,
    40: 4,
    50: 5,
    60: 6,
    70: 99,
    80: None,
    90: 7,
    91: 8,
}

DISH_COLUMNS = (
    "id",
    "first_appeared",
    "last_appeared",
    "lowest_price",
    "highest_price",
)
DISHES = [
    (1, 1900, 1950, 1, 3),  # valid
    (2, 0, 0, None, None),  # years and bounds are derived
    (3, 1950, 1900, 5, 3),  # years and bounds are inverted
    (4, 1900, 1900, 2, None),  # lower bound only
    (5, 1900, 1900, None, None),  # no price at all
    (6, 1900, 1900, 1, 2),  # only on menus without a valid date
    (7, 1750, 1750, 1, 2),  # years are consistent but out of range
    (8, 1900, 1900, 1, 2),  # not on any menu
    (9, 1900, 1900, 5, None),  # imputation inverts the bounds
    (10, 1900, 1900, None, 4),  # upper bound only
    (11, 1800, 2024, 0, 0),  # boundary years; zero price bounds
]

ITEM_COLUMNS = ("id", "menu_page_id", "dish_id", "price", "created_at", "updated_at")
ITEMS = [
    (101, 10, 1, 2, T1, T2),  # older duplicate
    (102, 10, 1, 0.5, T1, T3),  # newer duplicate; price clamped to the lower bound
    (103, 20, 1, 4, T2, T1),  # reversed timestamps; price clamped to the upper bound
    (104, 11, 1, None, T1, None),  # price imputed as the midpoint of the bounds
    (105, 10, 2, 8, T1, T3),  # sets a bound before being dropped as a duplicate
    (
        106,
        10,
        2,
        4,
        None,
        T1,
    ),  # updated_at is set to null, so deduplication keeps this row
    (107, 10, 3, 2, T1, T1),  # prices below, between and above inverted bounds
    (108, 11, 3, 4, T1, T1),
    (109, 20, 3, 6, T1, T1),
    (110, 10, 4, None, T1, T1),
    (111, 10, 5, None, T1, T1),
    (112, 30, 6, 1, T1, T1),
    (113, 40, 6, 2, T1, T1),
    (114, 50, 6, 1.5, T1, T1),
    (115, 60, 7, 1.5, T1, T1),
    (
        116,
        10,
        9,
        3,
        T1,
        T1,
    ),  # clamping raises the price above the upper bound derived from it
    (117, 10, 10, None, T1, T1),
    (118, 70, 1, 2, T1, T1),  # page exists but references a missing menu
    (119, 999, 1, 2, T1, T1),
    (120, 10, None, 1, T1, T1),  # null keys compare equal
    (121, 10, None, 1, T1, T1),
    (122, 10, 999, 1, T1, T1),
    (123, 90, 11, 2.5, T1, T1),
    (124, 91, 11, 0, T1, T1),  # tie broken by keeping the higher id
    (125, 91, 11, 0, T1, T1),
    (126, None, 1, 2, T1, T1),
]


def build_example_tables(*extra_items):
    """Return the four example tables as lists of dicts, keyed by table name."""
    return {
        "menu": [dict(id=menu_id, date=date) for menu_id, date in MENU_DATES.items()],
        "menu_page": [
            dict(id=page_id, menu_id=menu_id) for page_id, menu_id in PAGE_MENUS.items()
        ],
        "menu_item": [dict(zip(ITEM_COLUMNS, item)) for item in [*ITEMS, *extra_items]],
        "dish": [dict(zip(DISH_COLUMNS, dish)) for dish in DISHES],
    }
