"""Pure-Python reference implementations of CSV parsing, checks and repairs on lists of dicts."""

import csv
import io
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

FILE_TO_TABLE = {
    "Menu.csv": "menu",
    "MenuPage.csv": "page",
    "MenuItem.csv": "item",
    "Dish.csv": "dish",
}
INTEGER_BITS = dict.fromkeys(["id", "menu_id", "menu_page_id", "dish_id"], 63)
INTEGER_BITS |= dict.fromkeys(["first_appeared", "last_appeared"], 31)
FLOAT_COLUMNS = ["price", "high_price", "lowest_price", "highest_price"]
TIMESTAMP_COLUMNS = ["created_at", "updated_at"]


def split_csv(content):
    """Return the header (None for an empty file) and the data records."""
    reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    records = [record for record in reader if record]
    return (records[0] if records else None), records[1:]


def record_to_dict(header, record):
    null_values = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
    return {
        column: text
        for column, text in zip(header, record)
        if column and text not in null_values
    }


def parse_value(column, text):
    if text is None or column not in (*INTEGER_BITS, *FLOAT_COLUMNS):
        return text
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip().lower(), re.ASCII
    ):
        return None
    if column in FLOAT_COLUMNS:
        return float(text)
    number = Decimal(text)
    limit = 2 ** INTEGER_BITS[column]
    return int(number) if number == int(number) and -limit <= number < limit else None


def load(content):
    """Parse CSV content into a list of dicts, or return None if the file is rejected."""
    header, records = split_csv(content)
    if header is None or any(len(record) > len(header) for record in records):
        return None
    columns = {
        *header,
        *INTEGER_BITS,
        *FLOAT_COLUMNS,
        *TIMESTAMP_COLUMNS,
        "date",
        "notes",
        "name",
    }
    raw_rows = (record_to_dict(header, record) for record in records)
    return [
        {column: parse_value(column, row.get(column)) for column in columns}
        for row in raw_rows
    ]


def parse_timestamp(value):
    if isinstance(value, datetime):
        return value
    match = re.fullmatch(r"(.{10})[ T](.{8})( UTC|Z|\+00:00)?", value or "")
    try:
        return match and datetime.strptime(
            f"{match[1]} {match[2]}", "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        return None


def has_bad_time(row):
    return any(
        row.get(column) is not None and not parse_timestamp(row[column])
        for column in TIMESTAMP_COLUMNS
    )


def load_folders(files):
    """Map each folder to its load status and parsed tables."""
    folders = {file["folder"]: {} for file in files}
    for file in files:
        if file["file_name"] in FILE_TO_TABLE:
            folders[file["folder"]][FILE_TO_TABLE[file["file_name"]]] = load(
                file["content"]
            )

    def get_status(tables):
        if len(tables) < 4:
            return "missing_file"
        if None in tables.values():
            return "refused_file"
        return "bad_time" if any(map(has_bad_time, tables["item"])) else "ok"

    return {folder: (get_status(tables), tables) for folder, tables in folders.items()}


def ascending(*values):
    return None not in values and list(values) == sorted(values)


def get_menu_year_range(dish_id, menu, page, item):
    page_ids = {
        row["menu_page_id"] for row in item if row["dish_id"] == dish_id is not None
    }
    menu_ids = {row["menu_id"] for row in page if row["id"] in page_ids}
    years = []
    for text in (row["date"] or "" for row in menu if row["id"] in menu_ids):
        if (
            re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            and "1677-09-22" <= text <= "2262-04-11"
        ):
            try:
                years.append(date.fromisoformat(text).year)
            except ValueError:
                continue
    return (min(years), max(years)) if years else None


def drop_orphans(rows, foreign_key, parents):
    parent_ids = {parent["id"] for parent in parents}
    return [row for row in rows if row[foreign_key] in parent_ids]


def audit(menu, page, item, dish):
    """Return the violation count for each of the seven checks."""
    key_counts = Counter((row["dish_id"], row["menu_page_id"]) for row in item)
    invalid_year_dish_ids = {
        row["id"]
        for row in dish
        if not ascending(1800, row["first_appeared"], row["last_appeared"], 2024)
        or (row["first_appeared"], row["last_appeared"])
        != get_menu_year_range(row["id"], menu, page, item)
    }
    return [
        sum(count for count in key_counts.values() if count > 1),
        sum(
            not ascending(
                *(parse_timestamp(row[column]) for column in TIMESTAMP_COLUMNS)
            )
            for row in item
        ),
        len(page) - len(drop_orphans(page, "menu_id", menu)),
        len(item) - len(drop_orphans(item, "menu_page_id", page)),
        len(item) - len(drop_orphans(item, "dish_id", dish)),
        len(invalid_year_dish_ids),
        sum(
            not ascending(
                dish_row["lowest_price"], row["price"], dish_row["highest_price"]
            )
            for row in item
            for dish_row in dish
            if dish_row["id"] == row["dish_id"]
        ),
    ]


def clean(menu, page, item, dish):
    """Apply the eight repairs and return the four cleaned tables."""
    page = drop_orphans(page, "menu_id", menu)
    item = [_repair_time_order(row) for row in drop_orphans(item, "menu_page_id", page)]
    dishes = []
    for row in dish:
        years = get_menu_year_range(row["id"], menu, page, item)
        prices = [
            i["price"]
            for i in item
            if i["dish_id"] == row["id"] and i["price"] is not None
        ]
        low = (
            min(prices, default=None)
            if row["lowest_price"] is None
            else row["lowest_price"]
        )
        high = (
            max(prices, default=None)
            if row["highest_price"] is None
            else row["highest_price"]
        )
        if years and (low, high) != (None, None):
            year_bounds = dict(first_appeared=years[0], last_appeared=years[1])
            dishes.append(
                row | year_bounds | dict(lowest_price=low, highest_price=high)
            )
    repaired_items = [
        row
        | {
            "price": _repair_price(
                row["price"], dish_row["lowest_price"], dish_row["highest_price"]
            )
        }
        for row in item
        for dish_row in dishes
        if dish_row["id"] == row["dish_id"]
    ]
    latest_by_key = {
        (row["dish_id"], row["menu_page_id"]): row
        for row in sorted(repaired_items, key=_recency_key)
    }
    return dict(menu=menu, page=page, item=list(latest_by_key.values()), dish=dishes)


def _repair_time_order(row):
    created, updated = (parse_timestamp(row[column]) for column in TIMESTAMP_COLUMNS)
    return row | dict(
        created_at=created,
        updated_at=updated if ascending(created, updated) else created,
    )


def _repair_price(price, low, high):
    bounds = [bound for bound in (low, high) if bound is not None]
    price = sum(bounds) / len(bounds) if price is None else price
    if high is not None and price > high:
        return high
    return low if low is not None and price < low else price


def _recency_key(row):
    tiebreakers = [
        (row[column] is not None, row[column])
        for column in ("id", "price", "created_at")
    ]
    return row["updated_at"] or datetime.max, tiebreakers
