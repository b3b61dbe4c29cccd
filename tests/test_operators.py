"""Test the generic operators against brute force, with hot and null keys across partitions."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, last, lit

from tablemend import Dataset
from tablemend.functions.bounds import clamp, imputed
from tablemend.functions.numbers import parse_float, parse_integer
from tablemend.operators.checks import Condition, Parent
from tablemend.operators.components import connected_components
from tablemend.operators.copies import deduplicate_with_counts, expand_duplicates
from tablemend.operators.frequent_values import find_frequent_values
from tablemend.operators.inclusion import compute_id_containment
from tablemend.operators.joins import matching, tiled_join, unmatched
from tablemend.operators.membership import build_bloom_filter, filter_definitely_absent
from tablemend.operators.one_edit import find_single_edit_edges
from tablemend.operators.order_statistics import exact_median, rank_descending
from tablemend.operators.record_times import parse_times
from tablemend.operators.sequences import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
    group_sum,
)
from tablemend.operators.similar_sets import similar_sets
from tablemend.sources.literals import create_literal_df
from tests.support.graphs import is_one_edit_apart, label_connected_components
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def dice():
    return random.Random(7)


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def test_values_are_imputed_then_clamped_once(spark):
    rows = [
        (2, 5, 3),
        (4, 5, 3),
        (6, 5, 3),
        (None, 5, 3),
        (None, None, 4),
        (7, None, None),
    ]
    clamped = clamp(imputed("value", "low", "high"), "low", "high")
    assert evaluate(spark, "value double, low double, high double", rows, clamped) == [
        5,
        3,
        3,
        3,
        4,
        7,
    ]


def test_numeric_parsing_returns_exact_value_or_null(spark):
    integer_cases = {
        " 12.0\t": 12,
        "+7": 7,
        "1.2e1": 12,
        "-9223372036854775808": -(2**63),
        "12.5": None,
    }
    integer_cases |= dict.fromkeys(
        ["9223372036854775808", "1e999", "1L", "١٢", "1 2", ""]
    )
    assert evaluate(
        spark, "text string", zip(integer_cases), parse_integer("text")
    ) == list(integer_cases.values())
    float_cases = {
        " .5 ": 0.5,
        "1.0E-5": 1e-5,
        "-inf": float("-inf"),
        "2f": None,
        "NAN": None,
        "0x1p3": None,
    }
    assert evaluate(
        spark, "text string", zip(float_cases), parse_float("text")
    ) == list(float_cases.values())


def test_timestamp_columns_are_read_as_utc(spark):
    timestamp_df = spark.sql("SELECT TIMESTAMP '2012-01-01 12:00:00+02:00' AS at")
    assert str(parse_times(timestamp_df, ["at"]).first().at) == "2012-01-01 10:00:00"


def test_semi_and_anti_joins_are_null_safe(spark):
    child_df = create_literal_df(spark, [(1,), (1,), (2,), (None,), (0,)], "key int")
    parent_df = create_literal_df(spark, [(1,), (1,), (None,)], "key int")
    assert collect_sorted_tuples(matching(child_df, parent_df, ["key"])) == [
        (None,),
        (1,),
        (1,),
    ]
    assert collect_sorted_tuples(unmatched(child_df, parent_df, ["key"])) == [
        (0,),
        (2,),
    ]


def test_tiled_join_emits_each_pair_once(spark):
    rows = [
        (key, size, index)
        for key, size in enumerate([1, 7, 30])
        for index in range(size)
    ]
    left_df, right_df = (
        create_literal_df(spark, rows, f"key int, size int, {side} int")
        for side in "ab"
    )
    expected = [
        (*left, right[2]) for left in rows for right in rows if left[0] == right[0]
    ]
    assert (
        collect_sorted_tuples(tiled_join(left_df, right_df, "key", "size", tile_rows=4))
        == expected
    )


def test_sliced_scans_match_window_functions(spark, dice):
    source = [
        (
            dice.choice([1, 1, 1, None, dice.randrange(50)]),
            position,
            dice.choice([None] * 9 + [position]),
        )
        for position in range(600)
    ]
    source = create_literal_df(spark, source, "key int, place int, value int")
    ordered_groups = OrderedGroups.of(source, ["key"], ["place"])
    assert (
        ordered_groups.sliced.where("key = 1").select("_slice").distinct().count() > 3
    )

    result = ordered_groups.scan(
        a=sum_before("value"),
        b=group_sum("value"),
        c=last_before("value"),
        d=first_after("value"),
    )
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = group_window.orderBy("place").rowsBetween(
        1, Window.unboundedFollowing
    )
    expected_df = source.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.sum("value").over(group_window),
        last("value", True).over(preceding_window),
        first("value", True).over(following_window),
    )
    assert collect_sorted_tuples(result.rows) == collect_sorted_tuples(expected_df)


def test_medians_and_ranks_are_exact(spark, dice):
    rows = [
        (dice.choice([None, 1, dice.randrange(40)]), dice.randrange(60) / 4)
        for _ in range(500)
    ]
    df = create_literal_df(spark, rows, "key int, value double")
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    medians = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(
        collect_sorted_tuples(exact_median(df, ["key"], "value", "median")), medians
    )
    ranks = [
        (key, value, 1 + sum(other > value for _, other in rows)) for key, value in rows
    ]
    assert_same_rows(collect_sorted_tuples(rank_descending(df, "value", "rank")), ranks)


def test_connected_components_handles_long_chains_and_hubs(spark, dice):
    chain = dice.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((2000, leaf) for leaf in range(1900, 2100)),
        (-5, -5),
    ]
    edges += [(dice.randrange(400, 700), dice.randrange(400, 700)) for _ in range(200)]
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in label_connected_components(edges).items() if pair[0] != pair[1]
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark, dice):
    texts = {"".join(dice.choices("ab🍣", k=dice.randrange(9))) for _ in range(250)}
    for length in (15, 16, 17, 99, 5000):
        text = "".join(dice.choices("abcdé", k=length))
        for position in (0, dice.randrange(length), length - 1):
            head, tail = text[:position], text[position + 1 :]
            texts |= {
                text,
                head + tail,
                f"{head}x{tail}",
                f"{head}yy{tail}",
                f"{tail}{head}z",
            }
    texts = sorted(texts)
    edges = collect_sorted_tuples(
        find_single_edit_edges(
            create_literal_df(spark, enumerate(texts), "n int, t string"), "n", "t"
        )
    )
    assert all(is_one_edit_apart(texts[i], texts[j]) for i, j in edges)
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = [(i, j) for i, j in pairs if is_one_edit_apart(texts[i], texts[j])]
    assert label_connected_components(edges) == label_connected_components(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_sets_matches_brute_force_jaccard(spark, dice, threshold):
    sets = [set(dice.sample(range(14), dice.randrange(1, 12))) for _ in range(150)]
    for size in (20, 45, 600):
        base = set(dice.sample(range(1000), size))
        sets += [
            base,
            base,
            *(base ^ set(dice.sample(range(1000), size // n)) for n in (3, 4, 5, 9)),
        ]
    members = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    pairs_df = similar_sets(
        create_literal_df(spark, members, "s int, e int"), "s", "e", threshold, 3
    )
    expected = [
        (id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in itertools.combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= threshold
    ]
    assert_same_rows(collect_sorted_tuples(pairs_df), expected)


def test_tiles_are_sized_by_element_frequency_in_prefixes(spark, monkeypatch):
    max_group_sizes = []

    def tiled_join_spy(left, right, key, group_size):
        max_group_sizes.append(left.agg(F.max(group_size)).first()[0])
        return tiled_join(left, right, key, group_size)

    # Element 0 is in every set, but only the last two have few enough rarer elements for it to
    # fall within their prefixes.
    members = [
        (set_id, e)
        for set_id in range(1, 300)
        for e in (0, set_id, -set_id, 1000 + set_id)
    ]
    members += [(300, 0), (301, 0), (301, 301)]
    monkeypatch.setattr("tablemend.operators.similar_sets.tiled_join", tiled_join_spy)
    pairs_df = similar_sets(
        create_literal_df(spark, members, "s int, e int"), "s", "e", 0.5
    )
    assert (
        collect_sorted_tuples(pairs_df, "set_a", "set_b") == [(300, 301)]
        and max_group_sizes[0] == 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(0, 200_000, 2), "id")
    absent_df = filter_definitely_absent(spark.range(200_000), "id", bloom_filter)
    assert absent_df.where("id % 2 = 0").isEmpty()
    assert absent_df.count() > 99_600
    assert not any("words" in operator for _, operator in get_physical_plan(absent_df))


def test_frequent_values_are_found_among_many_rare_ones(spark, dice):
    values = [*range(100, 5000), *[7] * 60, *[None] * 70, *[8] * 40]
    dice.shuffle(values)
    frequent_df = find_frequent_values(
        create_literal_df(spark, zip(values), "key int"), ["key"], 0.01
    )
    expected = [
        ("key", v, n, len(values))
        for v, n in Counter(values).items()
        if n >= len(values) / 100
    ]
    assert_same_rows(collect_sorted_tuples(frequent_df), expected)


def test_id_containment_handles_more_than_64_columns(spark):
    wide_df = spark.range(100).selectExpr(
        "id", *(f"id + {shift} AS plus_{shift}" for shift in range(70))
    )
    containment_df = compute_id_containment(Dataset({"wide": wide_df}))
    contained_counts = dict(
        collect_sorted_tuples(containment_df, "child_column", "contained_values")
    )
    assert contained_counts == {f"plus_{shift}": 100 - shift for shift in range(70)}


@pytest.mark.parametrize("block_rows", [1, 3, 100])
def test_deduplicate_and_expand_round_trips_across_block_sizes(spark, block_rows):
    rows = [
        (key,)
        for key, count in {None: 2, 1: 1, 2: 3, 3: 7}.items()
        for _ in range(count)
    ]
    deduplicated_df = deduplicate_with_counts(
        create_literal_df(spark, rows, "`a.b` int"), "copies"
    )
    assert deduplicated_df.count() == 4
    assert (
        collect_sorted_tuples(expand_duplicates(deduplicated_df, "copies", block_rows))
        == rows
    )


def test_valid_rows_do_not_fan_out_on_duplicate_parents(spark):
    num_duplicates = 250_000
    sales_df = spark.range(2_000_000).selectExpr(
        "id", "1L AS shop_id", "if(id < 2, 9, 1) AS amount"
    )
    shops_df = spark.range(num_duplicates).selectExpr("1L AS id", "5 AS most")
    check = Condition(
        "within", "sale", "amount <= most", [Parent("shop", "shop_id", ["most"])]
    )
    violations_df = check.offenders(Dataset({"sale": sales_df, "shop": shops_df}))
    assert collect_sorted_tuples(violations_df.groupBy("id").count()) == [
        (0, num_duplicates),
        (1, num_duplicates),
    ]
