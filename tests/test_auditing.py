"""Tests for the checks on the worked example and for audit behaviour that SQL cannot express."""

import math
from pathlib import Path

import pytest
from tablemend.plans.auditing.item_faults import (
    VIOLATION_FLAGS,
    sampled_audit,
    violation_overlap,
)
from tablemend.plans.auditing.keys import orphan_prescreen
from tests.support.statements import JOBS
from tests.support.tables import ids, read_rows, collect_sorted_tuples

EXPECTED_VIOLATION_IDS = {
    "check_duplicate_keys": [101, 102, 105, 106, 120, 121, 124, 125],
    "check_time_order": [103, 104, 106],
    "check_page_menu_fk": [70, 80],
    "check_item_page_fk": [119, 126],
    "check_item_dish_fk": [120, 121, 122],
    "check_date_validity": [2, 3, 6, 7, 8],
    "check_price_bounds": [*range(102, 112), 116, 117, 123],
    "check_year_range": [2, 3, 7],
    "check_year_consistency": [2, 3, 6, 8],
}

FOREIGN_KEYS = {
    "page_menu_fk": ("menu_page", "menu_id", "menu"),
    "item_page_fk": ("menu_item", "menu_page_id", "menu_page"),
    "item_dish_fk": ("menu_item", "dish_id", "dish"),
}

STRICT_JOBS = """
    audit_report check_time_order repair_time_order dedup_keep_latest duplicate_conflicts
    violation_overlap violation_trend menu_scorecard step_ledger row_provenance resume_cleaning
    stream_open_violations
""".split()


@pytest.mark.parametrize("name", EXPECTED_VIOLATION_IDS)
def test_check_finds_expected_violations(spark, example_dir, name):
    assert ids(JOBS[name](spark, example_dir)) == EXPECTED_VIOLATION_IDS[name]


@pytest.mark.parametrize("name", STRICT_JOBS)
def test_job_fails_on_malformed_timestamp(spark, malformed_dir, name):
    with pytest.raises(Exception, match="malformed record time"):
        JOBS[name](spark, malformed_dir).collect()


def test_sampled_audit_estimates_violation_rates(spark, medium_dir):
    overlaps = violation_overlap(spark, medium_dir).collect()
    total_items = sum(row["items"] for row in overlaps)
    estimates = sampled_audit(spark, medium_dir).collect()
    assert [row.check_name for row in estimates] == list(VIOLATION_FLAGS)
    assert estimates == sampled_audit(spark, medium_dir).collect()
    for row in estimates:
        true_rate = sum(
            overlap.share for overlap in overlaps if overlap[row.check_name]
        )
        assert 0.09 < row.sample_items / total_items < 0.11
        assert abs(row.estimated_share - true_rate) <= 1.5 / math.sqrt(row.sample_items)


def test_sampled_audit_counts_malformed_timestamp_as_violation(
    spark, malformed_dir, empty_dir
):
    full_audit = sampled_audit(spark, malformed_dir, fraction=1.0).collect()
    assert [row.sample_violations for row in full_audit] == [8, 4, 3, 4, 13]
    assert {row[1:] for row in sampled_audit(spark, empty_dir).collect()} == {
        (0, 0, None)
    }


@pytest.mark.parametrize("source", ["medium_dir", "odd_dir", "empty_dir"])
def test_prescreen_has_no_false_positives_and_few_false_negatives(
    spark, request, source, tmp_path
):
    data_dir = request.getfixturevalue(source)
    reported = collect_sorted_tuples(orphan_prescreen(spark, data_dir, tmp_path))
    assert len(set(reported)) == len(reported)
    for check, (child, foreign_key, parent) in FOREIGN_KEYS.items():
        parent_ids = {row["id"] for row in read_rows(data_dir, parent)}
        orphans = {
            (row["id"], row[foreign_key])
            for row in read_rows(data_dir, child)
            if row[foreign_key] not in parent_ids
        }
        detected_orphans = {row[1:] for row in reported if row[0] == check}
        missed_keys = {key for _, key in orphans - detected_orphans}
        assert detected_orphans <= orphans
        assert len(missed_keys) <= 2 and None not in missed_keys

        part_files = list(
            Path(tmp_path, f"{parent}_id_summary.parquet").glob("*.parquet")
        )
        assert sum(
            part_file.stat().st_size - 1500 for part_file in part_files
        ) <= 4 * len(parent_ids)
