"""Tests for curation job results that cannot be expressed in SQL. All names are synthetic."""

import itertools
import re
from collections import Counter

import pytest

from tablemend.plans.cleaning.full_run import clean_dataset
from tablemend.plans.curation.menu_dates import (
    correct_mistyped_years,
    propagate_menu_years,
)
from tablemend.plans.curation.precleaning import preclean_raw_tables
from tablemend.plans.curation.sql import PROPAGATE_MENU_YEARS_SQL, SIMILAR_MENUS_SQL
from tablemend.plans.curation.variants import (
    dish_spelling_groups,
    merge_dish_name_variants,
    similar_menu_groups,
)
from tablemend.sources.schemas import TABLES
from tests.support.graphs import is_one_edit_apart, label_connected_components
from tests.support.tables import (
    assert_matches_sql,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize("source", ["small_dir", "odd_dir", "empty_dir"])
def test_spelling_groups_match_brute_force_pairwise_comparison(spark, request, source):
    data_dir = request.getfixturevalue(source)
    names = {
        row["id"]: re.sub(r"[ \t\r\n]+", " ", (row["name"] or "").lower()).strip(" ")
        for row in read_rows(data_dir, "dish")
    }
    edges = [
        (id_a, id_b)
        for (id_a, name_a), (id_b, name_b) in itertools.combinations(names.items(), 2)
        if name_a and name_b and (name_a == name_b or is_one_edit_apart(name_a, name_b))
    ]
    groups = {dish_id: dish_id for dish_id in names} | label_connected_components(edges)
    sizes = Counter(groups.values())
    expected = sorted(
        (dish_id, group, sizes[group]) for dish_id, group in groups.items()
    )
    assert collect_sorted_tuples(dish_spelling_groups(spark, data_dir)) == expected


def write_menus(folder, dishes_per_menu):
    """Write a dataset in which each menu lists its dishes on a single page."""
    menu_dish_pairs = [
        (menu_id, dish_id)
        for menu_id, dish_ids in dishes_per_menu.items()
        for dish_id in dish_ids
    ]
    tables = {
        "menu": [dict(id=menu_id) for menu_id in dishes_per_menu],
        "menu_page": [dict(id=menu_id, menu_id=menu_id) for menu_id in dishes_per_menu],
        "menu_item": [
            dict(id=item_id, menu_page_id=menu_id, dish_id=dish_id)
            for item_id, (menu_id, dish_id) in enumerate(menu_dish_pairs)
        ],
        "dish": [],
    }
    return write_tables(folder, tables)


@pytest.mark.parametrize("source", ["medium_dir", "odd_dir", "empty_dir"])
def test_menu_groups_match_connected_components_of_similar_pairs(
    spark, request, source
):
    data_dir = request.getfixturevalue(source)
    pairs = run_sql(data_dir, SIMILAR_MENUS_SQL).to_pylist()
    groups = label_connected_components(
        (pair["menu_id_a"], pair["menu_id_b"]) for pair in pairs
    )
    sizes = Counter(groups.values())
    actual = collect_sorted_tuples(
        similar_menu_groups(spark, data_dir), "menu_id", "group_id", "group_size"
    )
    assert actual == sorted(
        (menu_id, group, sizes[group]) for menu_id, group in groups.items()
    )


def test_menu_groups_are_transitive_and_list_each_duplicate_menu_once(spark, tmp_path):
    chain = {menu_id: [None, *range(menu_id, menu_id + 10)] for menu_id in range(4)}
    duplicates = dict.fromkeys(range(10, 20_010), chain[3])
    ungrouped = {4: range(50, 60), 5: range(4), 6: range(4)}
    groups_df = similar_menu_groups(
        spark, write_menus(tmp_path, chain | duplicates | ungrouped)
    )
    assert collect_sorted_tuples(groups_df) == [
        (menu_id, 10, min(menu_id, 3), 0, 20_004) for menu_id in chain | duplicates
    ]


def test_merging_variants_remaps_items_to_canonical_dishes(spark, odd_dir, tmp_path):
    canonical_ids = dict(
        collect_sorted_tuples(
            merge_dish_name_variants(spark, odd_dir, tmp_path), "id", "kept_id"
        )
    )
    assert sorted(row["id"] for row in read_rows(tmp_path, "dish")) == sorted(
        set(canonical_ids.values())
    )
    input_items, output_items = (
        read_rows(folder, "menu_item") for folder in (odd_dir, tmp_path)
    )
    expected = Counter(
        (row["id"], canonical_ids.get(row["dish_id"], row["dish_id"]))
        for row in input_items
    )
    assert Counter((row["id"], row["dish_id"]) for row in output_items) == expected


def test_year_propagates_one_hop_per_round(spark, tmp_path):
    write_menus(tmp_path, {menu_id: (menu_id, menu_id + 1) for menu_id in range(13)})
    menus = [
        dict(id=menu_id, date="1900-01-01" if menu_id == 0 else None)
        for menu_id in range(13)
    ]
    result_df = propagate_menu_years(spark, write_tables(tmp_path, {"menu": menus}))
    first_rounds = [
        round_no
        for _, round_no in collect_sorted_tuples(result_df, "menu_id", "first_round")
    ]
    assert first_rounds == [*range(1, 11), None, None]
    assert_matches_sql(result_df, tmp_path, PROPAGATE_MENU_YEARS_SQL)


def test_precleaning_normalizes_text_dates_and_timestamps(spark, tmp_path):
    menus = [
        (1, " 1900-04-15 ", "Blue Café", "[club?]", " two\r\nlines "),
        (2, "7 MARCH 1911", "BLUE  CAFÉ", "CLUB", "N/A"),
        (3, "04/15/1900", "[Blue Cafe\u0301?]", "club ", None),
        (4, "about 1900", "OLD\xa0INN", "", "fine"),
    ]
    columns = ("id", "date", "sponsor", "venue", "notes")
    tables = {
        "menu": [dict(zip(columns, menu)) for menu in menus * 2],
        "menu_page": [],
        "menu_item": [dict(id=1, created_at="2012-01-01T10:00:00Z", updated_at="soon")],
        "dish": [
            dict(id=n, name=name)
            for n, name in enumerate(["Roast beef", "roast, beef", "TEA"])
        ],
    }
    preclean_raw_tables(spark, write_tables(tmp_path / "raw", tables), tmp_path)

    def read_output(table, *names):
        return sorted(
            tuple(row[name] for name in names) for row in read_rows(tmp_path, table)
        )

    assert read_output("menu", *columns) == [
        (1, "1900-04-15", "Blue Café", "club", "two\nlines"),
        (2, "1911-03-07", "Blue Café", "club", None),
        (3, "1900-04-15", "Blue Café", "club", None),
        (4, "about 1900", "Old Inn", None, "fine"),
    ]
    assert read_output("menu_item", "created_at", "updated_at") == [
        ("2012-01-01 10:00:00 UTC", "soon")
    ]
    assert read_output("dish", "id", "name") == [
        (0, "Roast beef"),
        (1, "Roast beef"),
        (2, "Tea"),
    ]


def test_precleaning_does_not_merge_names_differing_in_word_order_or_combining_marks(
    spark, tmp_path
):
    names = ["Chocolate milk", "Milk chocolate", "दाल", "दिल", "ปี", "ปู"]
    dishes = [dict(id=dish_id, name=name) for dish_id, name in enumerate(names)]
    raw_dir = write_tables(tmp_path, dict.fromkeys(TABLES, []) | {"dish": dishes})
    assert collect_sorted_tuples(preclean_raw_tables(spark, raw_dir)) == []


@pytest.mark.parametrize("source", ["small_dir", "odd_dir"])
def test_precleaning_preserves_ids_is_idempotent_and_reduces_dropped_items(
    spark, request, source, tmp_path
):
    data_dir = request.getfixturevalue(source)
    assert not preclean_raw_tables(spark, data_dir, tmp_path).isEmpty()
    for table in TABLES:
        input_ids = {row["id"] for row in read_rows(data_dir, table)}
        assert sorted(row["id"] for row in read_rows(tmp_path, table)) == sorted(
            input_ids
        )
    assert collect_sorted_tuples(preclean_raw_tables(spark, tmp_path)) == []
    assert (
        clean_dataset(spark, tmp_path).count() > clean_dataset(spark, data_dir).count()
    )


def test_corrects_typo_in_last_digits_of_year(spark, tmp_path):
    dates = ["2011-05-01", "2013-05-01", "2072-05-01", "2051-05-01"]
    tables = {
        "menu": [dict(id=n, date=date) for n, date in enumerate(dates)],
        "menu_page": [dict(id=n, menu_id=n) for n in range(4)],
        "menu_item": [dict(id=n, menu_page_id=n, dish_id=1) for n in range(4)],
    }
    corrections_df = correct_mistyped_years(spark, write_tables(tmp_path, tables))
    assert collect_sorted_tuples(corrections_df, "typed_year", "suggested_year") == [
        (2051, 2011),
        (2072, 2012),
    ]


def test_corrects_most_injected_year_typos(spark, medium_dir, tmp_path):
    tables = {table: read_rows(medium_dir, table) for table in TABLES}
    true_years = {}
    for menu in tables["menu"]:
        if menu["id"] % 9 == 0 and re.fullmatch(
            r"1[89]\d\d-\d\d-\d\d", menu["date"] or ""
        ):
            true_years[menu["id"]] = int(menu["date"][:4])
            menu["date"] = "27" + menu["date"][2:]
    corrections_df = correct_mistyped_years(spark, write_tables(tmp_path, tables))
    suggested_years = dict(
        collect_sorted_tuples(corrections_df, "menu_id", "suggested_year")
    )
    assert sum(
        suggested_years[menu_id] == year for menu_id, year in true_years.items()
    ) > 0.9 * len(true_years)
