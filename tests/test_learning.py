"""The models are accurate on held-out rows, and held-out labels do not leak into training."""

import math
import random
from statistics import mean, median

import pytest
from pyspark.sql.functions import expr

from tablemend.learning.dish_matches import learn_dish_matches, pair_features
from tablemend.learning.menu_years import learn_menu_years
from tablemend.learning.prices import learn_item_prices, learn_price_anomalies
from tablemend.sources.schemas import TABLES
from tests.support.tables import read_rows, write_tables


def copy_with_updates(data_dir, output_dir, table, update_fn):
    """Copy the dataset, updating each row of ``table`` with the values from ``update_fn(row)``."""
    tables = {name: read_rows(data_dir, name) for name in (*TABLES, "dish_pair_review")}
    return write_tables(
        output_dir, tables | {table: [row | update_fn(row) for row in tables[table]]}
    )


def column_by_key(rows, column):
    return {row[0]: row[column] for row in rows}


def test_price_model_beats_baseline_without_label_leakage(spark, medium_dir, tmp_path):
    rows = learn_item_prices(spark, medium_dir).collect()
    holdout_rows = [row for row in rows if row.held_out]
    baseline_price = median(
        row.price for row in rows if row.labelled and not row.held_out
    )
    assert len(holdout_rows) / sum(row.labelled for row in rows) == pytest.approx(
        0.2, abs=0.02
    )
    log_mae = mean(
        abs(math.log(row.predicted_price / row.price)) for row in holdout_rows
    )
    assert log_mae < 0.3 * mean(
        abs(math.log(baseline_price / row.price)) for row in holdout_rows
    )

    updates = {row.id: {"price": 999.0} for row in holdout_rows}
    modified_dir = copy_with_updates(
        medium_dir, tmp_path, "menu_item", lambda row: updates.get(row["id"], {})
    )
    retrained_rows = learn_item_prices(spark, modified_dir).collect()
    assert column_by_key(retrained_rows, "predicted_price") == column_by_key(
        rows, "predicted_price"
    )


def test_predicts_price_for_every_edge_case_item(spark, odd_dir):
    rows = learn_item_prices(spark, odd_dir).collect()
    assert column_by_key(rows, "price") == {
        row["id"]: row["price"] for row in read_rows(odd_dir, "menu_item")
    }
    assert len(rows) == len(column_by_key(rows, "price"))
    for row in rows:
        assert 0 < row.predicted_price < math.inf
        assert row.labelled == (row.price is not None and row.price > 0)
        assert row.filled_price == (
            row.predicted_price if row.price is None else row.price
        )


def test_injected_decimal_point_errors_rank_as_anomalies(spark, medium_dir, tmp_path):
    priced_ids = sorted(
        {
            row["id"]
            for row in read_rows(medium_dir, "menu_item")
            if (row["price"] or 0) > 0
        }
    )
    error_factors = dict(
        zip(random.Random(3).sample(priced_ids, 200), [10, 100, 0.1, 0.01] * 50)
    )

    def inject_price_error(row):
        return (
            {"price": row["price"] * error_factors[row["id"]]}
            if row["id"] in error_factors
            else {}
        )

    anomalies = learn_price_anomalies(
        spark, copy_with_updates(medium_dir, tmp_path, "menu_item", inject_price_error)
    ).collect()
    true_positives = [row for row in anomalies if row.id in error_factors]
    assert len(true_positives) > 0.85 * len(error_factors)
    assert len(anomalies) < 0.03 * len(priced_ids)
    assert sum(
        row.likely_slip == "decimal_point" for row in true_positives
    ) > 0.8 * len(true_positives)
    assert any(row.within_stored_bounds for row in true_positives)
    assert max(anomalies, key=lambda row: row.anomaly_score).review_rank == 1


def test_year_model_beats_baseline_without_label_leakage(spark, medium_dir, tmp_path):
    rows = learn_menu_years(spark, medium_dir).collect()
    holdout_rows = [row for row in rows if row.held_out]
    baseline_year = median(
        row.known_year for row in rows if row.known_year and not row.held_out
    )
    mae = mean(abs(row.predicted_year - row.known_year) for row in holdout_rows)
    assert mae < 0.3 * mean(abs(baseline_year - row.known_year) for row in holdout_rows)

    updates = {row.menu_id: {"date": "2020-01-01"} for row in holdout_rows}
    modified_dir = copy_with_updates(
        medium_dir, tmp_path, "menu", lambda row: updates.get(row["id"], {})
    )
    retrained_rows = learn_menu_years(spark, modified_dir).collect()
    assert column_by_key(retrained_rows, "predicted_year") == pytest.approx(
        column_by_key(rows, "predicted_year"), abs=1e-7
    )


def test_predicts_plausible_year_for_every_edge_case_menu(spark, odd_dir):
    rows = learn_menu_years(spark, odd_dir).collect()
    assert sorted(row.menu_id for row in rows) == sorted(
        {row["id"] for row in read_rows(odd_dir, "menu")}
    )
    assert all(1800 <= row.predicted_year <= 2024 for row in rows)


def test_match_model_is_accurate_and_symmetric_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = learn_dish_matches(spark, medium_dir).collect()
    holdout_pairs = {row.pair_id: row for row in rows if row.held_out}
    positive_scores, negative_scores = (
        [
            row.match_probability
            for row in holdout_pairs.values()
            if row.same_dish == label
        ]
        for label in (True, False)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        > 0.92
    )

    def swap_ids_and_flip_holdout_label(row):
        label = (
            not row["same_dish"]
            if row["pair_id"] in holdout_pairs
            else row["same_dish"]
        )
        return dict(
            dish_id_a=row["dish_id_b"], dish_id_b=row["dish_id_a"], same_dish=label
        )

    retrained_df = learn_dish_matches(
        spark,
        copy_with_updates(
            medium_dir, tmp_path, "dish_pair_review", swap_ids_and_flip_holdout_label
        ),
    )
    expected = pytest.approx(column_by_key(rows, "match_probability"), abs=1e-9)
    assert column_by_key(retrained_df.collect(), "match_probability") == expected


def test_edge_case_match_and_anomaly_scores_are_in_range(spark, odd_dir):
    assert all(
        0 <= row.match_probability <= 1
        for row in learn_dish_matches(spark, odd_dir).collect()
    )
    assert all(
        0 < row.anomaly_score < math.inf
        for row in learn_price_anomalies(spark, odd_dir).collect()
    )


@pytest.mark.parametrize(
    ("job", "table", "blank", "prediction"),
    [
        (learn_item_prices, "menu_item", {"price": 0.0}, "predicted_price"),
        (learn_menu_years, "menu", {"date": "1750-01-01"}, "predicted_year"),
        (
            learn_dish_matches,
            "dish_pair_review",
            {"same_dish": True},
            "match_probability",
        ),
    ],
)
def test_no_predictions_without_usable_training_data(
    spark, odd_dir, empty_dir, tmp_path, job, table, blank, prediction
):
    rows = job(
        spark, copy_with_updates(odd_dir, tmp_path, table, lambda row: blank)
    ).collect()
    assert {row[prediction] for row in rows} == {None}
    assert job(spark, empty_dir).isEmpty()


def test_constant_year_label_is_predicted_for_all_menus(spark, odd_dir, tmp_path):
    single_year_dir = copy_with_updates(
        odd_dir, tmp_path, "menu", lambda row: {"date": "1950-01-01"}
    )
    assert {
        round(row.predicted_year)
        for row in learn_menu_years(spark, single_year_dir).collect()
    } == {1950}


def test_edit_distance_feature_does_not_truncate_long_names(spark):
    def make_dish_struct(name):
        return expr(
            f"struct('{name}' text, array('{name}') words, array() numbers, 1 year, 1 log_price)"
        )

    for edits in (17, 1000):
        features = pair_features(
            make_dish_struct("a" * 1000),
            make_dish_struct("b" * edits + "a" * (1000 - edits)),
        )
        assert spark.range(1).select(features[3]).first()[0] == edits / 1000
