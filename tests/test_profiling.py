"""Profiling estimates stay within their error bounds, and hot key counts are exact."""

from collections import Counter, defaultdict

import pytest
from tablemend.plans.profiling.sketches import (
    FOREIGN_KEY_COLUMNS,
    QUANTILES,
    approx_dish_price_quantiles,
    approx_key_cardinality,
    hot_foreign_keys,
)
from tests.support.plain_rules import parse_timestamp
from tests.support.tables import assert_same_rows, read_rows, collect_sorted_tuples


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    pairs_by_period = defaultdict(list)
    for row in read_rows(data_dir, "menu_item"):
        created_at = parse_timestamp(row["created_at"])
        for period in ("all", str(created_at.year) if created_at else "unknown"):
            pairs_by_period[period].append((row["dish_id"], row["menu_page_id"]))
    estimates = approx_key_cardinality(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(pairs_by_period)
    for row in estimates:
        pairs = pairs_by_period[row.period]
        exact_counts = [
            *(len(set(keys) - {None}) for keys in zip(*pairs)),
            len(set(pairs)),
        ]
        assert row.row_count == len(pairs)
        assert [row.dishes, row.pages, row.pairs] == pytest.approx(
            exact_counts, rel=0.03
        )


def test_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    prices_by_dish = defaultdict(dict)
    for row in read_rows(data_dir, "menu_item"):
        if None not in (row["dish_id"], row["price"]):
            prices_by_dish[row["dish_id"]][row["id"]] = row["price"]
    estimates = approx_dish_price_quantiles(spark, data_dir).collect()
    assert sorted(row.dish_id for row in estimates) == sorted(prices_by_dish)
    for row in estimates:
        prices = list(prices_by_dish[row.dish_id].values())
        assert row.priced_items == len(prices)
        for name, quantile in QUANTILES.items():
            assert row[name] in prices
            assert (
                sum(price < row[name] for price in prices)
                <= (quantile + 0.005) * len(prices) + 1
            )
            assert (
                sum(price <= row[name] for price in prices)
                >= (quantile - 0.005) * len(prices) - 1
            )


def test_hot_keys_are_counted_exactly(spark, data_dir):
    expected = []
    for table, columns in FOREIGN_KEY_COLUMNS.items():
        rows = read_rows(data_dir, table)
        expected += [
            (f"{table}.{column}", value, count, len(rows))
            for column in columns
            for value, count in Counter(row[column] for row in rows).items()
            if count >= 0.0045 * len(rows)
        ]
    assert_same_rows(collect_sorted_tuples(hot_foreign_keys(spark, data_dir)), expected)
