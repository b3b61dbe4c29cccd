"""Generate small random tables with many nulls, NaNs, ties, duplicates and boundary values.

All names, notes and malformed values are synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

NAN = float("nan")
LARGE_INTEGER = 2**53 + 1

PRICES = [
    None,
    None,
    NAN,
    0.0,
    -0.0,
    -1.5,
    0.1,
    0.25,
    1.0,
    2.0,
    3.0,
    4.0,
    5.0,
    6.0,
    1 / 3,
    1e7,
]
YEARS = [None, 0, 1750, 1799, 1800, 1900, 1900, 1950, 1950, 2024, 2025]
VALID_DATES = [
    "1900-04-15",
    "1900-12-31",
    "1909-01-01",
    "1950-06-01",
    "1800-01-01",
    "2024-12-31",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "  ",
        "unknown",
        "NA",
        "2928-03-26",
        "0190-03-06",
        "1750-01-01",
        "2025-01-01",
    ),
    *(
        "1677-09-21",
        "1677-09-22",
        "2262-04-11",
        "2262-04-12",
        "1900-02-29",
        "1904-02-29",
    ),
    *(
        " 1900-04-15 ",
        "1900-04-15\n",
        "1900-4-15",
        "1900-04-15 10:00",
        "١٩٠٠-٠٤-١٥",
        "0000",
    ),
    *(
        "04/15/1900",
        "15/04/1900",
        "7 March 1911",
        "31 APRIL 1911",
        "7  March 1911",
        "1911",
        "1677",
    ),
]
# The second timestamp falls in a DST gap in the test time zone.
TIMESTAMPS = [
    datetime(2011, 12, 31, 23, 59, 59),
    datetime(2012, 3, 11, 2, 30),
    *(
        datetime(2012, 1, 1) + timedelta(seconds=s)
        for s in (0, 1, 300, 301, 600, 901, 5000)
    ),
]
TIME_FORMATS = ["%F %T UTC", "%FT%TZ", "%F %T+00:00", "%F %T"]
MALFORMED_TIMES = [
    "pending",
    "",
    "2012-02-30 10:00:00 UTC",
    "0000-00-00 00:00:00",
    "2012",
]
TEXTS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "null",
        " NA",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "#1",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "end\r",
        "\n",
        " padded ",
        "\ttab",
        "щи 寿司 🍣",
        "x" * 5000,
    ),
]
NAMES = [
    *(None, "", " ", "?!", "Roast beef", "ROAST  BEEF.", "beef, roast", " roast\tbeef"),
    *(
        "Roast bee",
        "Roast beet",
        "Toast beet",
        "Roast\xa0beef",
        "Café",
        "Cafe\u0301",
        "cafe",
    ),
    *("a", "b", "ab", "寿司 🍣", "寿司 🍤", "Tea for 2", "Tea for 3", "tea tea for 2"),
]
OPS = [
    "insert",
    "insert",
    "update",
    "update",
    "update",
    "delete",
    "delete",
    "upsert",
    "DELETE",
]


class _RowGenerator:
    """Generate random rows with mostly valid foreign keys and occasional orphans."""

    def __init__(self, seed, menus, pages, items, dishes):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        sizes = {"menu": menus, "menu_page": pages, "menu_item": items, "dish": dishes}
        self.ids = {
            table: [*range(-1, size - 2), LARGE_INTEGER]
            for table, size in sizes.items()
        }

    def key(self, table):
        valid_ids = self.ids[table]
        return self.pick(
            self.pick(
                [valid_ids] * 5
                + [valid_ids[:3]] * 2
                + [[None, 9001, 9002, LARGE_INTEGER + 1]]
            )
        )

    def time(self, malformed):
        if self.random.random() < malformed:
            return self.pick(MALFORMED_TIMES)
        timestamp = self.pick([None, *TIMESTAMPS])
        return timestamp and timestamp.strftime(self.pick(TIME_FORMATS))

    def row(self, table, row_id, malformed=0.0):
        pick, counts = self.pick, [None, 0, 1, 2, 3]
        if table == "menu":
            values = dict(
                date=pick(pick([VALID_DATES, EDGE_CASE_DATES])), notes=pick(TEXTS)
            )
            values |= dict(
                sponsor=pick(NAMES), venue=pick([None, "club", "CLUB", "[club?]"])
            )
            values |= dict(page_count=pick(counts), item_count=pick(counts))
        elif table == "menu_page":
            page_number = pick([None, -1, 0, 1, 1, 2, 2, 3, 5, 2**31 - 1])
            values = dict(
                menu_id=self.key("menu"),
                page_number=page_number,
                scan_height=pick(counts),
            )
        elif table == "menu_item":
            values = dict(menu_page_id=self.key("menu_page"), dish_id=self.key("dish"))
            values |= dict(
                price=pick(PRICES), high_price=pick(PRICES), xpos=pick([None, NAN, 0.5])
            )
            values |= dict(
                created_at=self.time(malformed), updated_at=self.time(malformed)
            )
        else:
            bound_choices = pick([PRICES, [None, NAN]])
            values = dict(name=pick(NAMES), description=pick(TEXTS))
            values |= dict(menus_appeared=pick(counts), times_appeared=pick(counts))
            values |= dict(first_appeared=pick(YEARS), last_appeared=pick(YEARS))
            values |= dict(
                lowest_price=pick(bound_choices),
                highest_price=pick(pick([PRICES, bound_choices])),
            )
        return {"id": row_id, **values}

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def table(self, table):
        return self.with_copies([self.row(table, row_id) for row_id in self.ids[table]])

    def feed(self, table, size):
        changes = []
        for change_id in self.random.sample(range(-5, 10 * size), size):
            op = self.pick(OPS)
            row_id = self.key(table) or 9001
            is_key_only = op == "delete" and self.random.random() < 0.7
            changed_at = TIMESTAMPS[1] + timedelta(
                minutes=30 * self.random.randrange(-4, 16)
            )
            delay = self.pick([0, 3600, 3600.000001, 90000])
            changes.append(
                dict(change_id=change_id, op=op, changed_at=changed_at)
                | dict(received_at=changed_at + timedelta(seconds=delay))
                | (
                    {"id": row_id}
                    if is_key_only
                    else self.row(table, row_id, malformed=0.05)
                )
            )
        return self.with_copies(changes)

    def csv_text(self, table):
        """Generate CSV content in a random dialect. IDs may be missing or non-unique."""
        rand = self.random.random
        row_ids = [*self.ids[table], *(self.key(table) for _ in range(3)), None]
        rows = [
            self.row(table, row_id, malformed=0.003)
            for row_id in row_ids
            if rand() < 0.9
        ]
        header = [name for name in self.row(table, 0) if rand() < 0.97]
        header = [""] * (rand() < 0.3) + self.random.sample(header, len(header))
        records = [
            [self.csv_field(row.get(name, 0)) for name in header] for row in rows
        ]
        records = [record[:-1] if rand() < 0.05 else record for record in records]
        records = [record + [""] if rand() < 0.003 else record for record in records]

        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        for record in [header, [], *records][: self.pick([0, 1] + [None] * 40)]:
            csv.writer(
                buffer, quoting=quoting, lineterminator=self.pick(["\n", "\r\n"])
            ).writerow(record)
        content = (
            buffer.getvalue() if rand() < 0.7 else buffer.getvalue().rstrip("\r\n")
        )
        return "\ufeff" * (rand() < 0.3) + content

    def csv_field(self, value):
        if value is None:
            return self.pick(["", "NA", "N/A", "NaN", "nan", "NULL", "null"])
        if isinstance(value, str):
            return value
        if self.random.random() < 0.02:
            return self.pick(
                ["?", "1,5", "$2", "2f", "0x10", "1.5", " ", "9" * 30, "1_0", "."]
            )
        decimal_variants = (
            [f"{value}.0", f" {value}.00 "] if isinstance(value, int) else []
        )
        return self.pick([str(value), str(value), f" {value} ", *decimal_variants])


def generate_edge_case_tables(seed):
    """Return generated rows for every table as lists of dicts, keyed by table name."""
    generator = _RowGenerator(seed, menus=60, pages=90, items=400, dishes=120)
    tables = {table: generator.table(table) for table in generator.ids}
    for table, size in {"menu": 70, "menu_item": 200, "dish": 90}.items():
        tables[f"{table}_change"] = generator.feed(table, size)
    tables["dish_pair_review"] = [
        dict(
            pair_id=i,
            dish_id_a=generator.key("dish") or 0,
            dish_id_b=generator.key("dish") or 0,
        )
        | dict(same_dish=generator.pick([None, True, False]))
        for i in range(80)
    ]
    return (
        tables
        | {"csv_file": _generate_csv_file_rows(seed)}
        | _generate_non_menu_tables(generator.pick)
    )


def _generate_csv_file_rows(seed):
    generator = _RowGenerator(seed, menus=5, pages=6, items=25, dishes=6)
    file_to_table = dict(
        zip(["Menu.csv", "MenuPage.csv", "MenuItem.csv", "Dish.csv"], generator.ids)
    )
    files = [
        dict(folder=folder, file_name=name, content=generator.csv_text(table))
        for folder in ["NA", "", 'a,"b"', *(f"batch_{i}" for i in range(25))]
        for name, table in file_to_table.items()
        if generator.random.random() < 0.98
    ]
    files.append(dict(folder="batch_0", file_name="menu.csv", content="id\n1\n"))
    files.append(dict(folder="stray", file_name="notes.txt", content="id\n1\n"))
    return [file | {"received_at": generator.pick(TIMESTAMPS)} for file in files]


def _generate_non_menu_tables(pick):
    keys = [None, *range(8)]
    timestamps = [None, datetime(1799, 12, 31), datetime(2025, 1, 1), *TIMESTAMPS]
    return {
        "events": [
            dict(
                event_id=i, ts=pick(timestamps), user_id=pick(keys[:4]), value=float(i)
            )
            | dict(event_type=pick([None, "view", "View", "view "]), props=pick(TEXTS))
            for i in range(90)
        ],
        "customer": [dict(c_custkey=i) for i in range(6)],
        "part": [dict(p_partkey=i, p_retailprice=pick(PRICES)) for i in range(6)],
        "orders": [
            dict(o_orderkey=i, o_custkey=pick(keys), o_totalprice=pick(PRICES))
            | dict(o_orderdate=pick(timestamps))
            for i in range(30)
        ],
        "lineitem": [
            dict(
                l_orderkey=pick(range(33)),
                l_partkey=pick(keys),
                l_linenumber=pick(keys),
            )
            | dict(l_extendedprice=pick(PRICES), l_shipdate=pick(timestamps))
            for _ in range(200)
        ],
    }
