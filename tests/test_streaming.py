"""Streaming jobs return the same result regardless of arrival order, batching and restarts."""

import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException

from tablemend.sources import files
from tablemend.sources.stored_table import StoredTable
from tests.support.odd_tables import MALFORMED_TIMES, generate_edge_case_tables
from tests.support.statements import JOBS, get_reference_sql
from tests.support.tables import (
    assert_matches_sql,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)

# The tables that each job reads as streams, and how many stored tables it writes per batch.
STREAMS = {
    "stream_validate_items": (["menu_item_change"], 2),
    "stream_repair_items": (["menu_item"], 2),
    "stream_keep_latest": (["menu_item"], 2),
    "stream_dish_extents": (["menu_item"], 1),
    "stream_orphan_rates": (["menu_item_change"], 2),
    "stream_late_parents": (["menu_item_change", "dish_change"], 2),
    "stream_double_entries": (["menu_item"], 2),
    "stream_open_violations": (["menu_change", "menu_item_change", "dish_change"], 8),
}


def write_part_file(input_dir, table, part, rows):
    write_rows(input_dir / f"{table}.parquet" / f"{part}.parquet", table, rows)


def fail_commit(monkeypatch, commit_number):
    """Fail the given commit after its files are written, simulating an application crash."""
    original_publish = files.publish_text
    commit_counter = itertools.count(1)

    def publish_or_fail(*args):
        if next(commit_counter) == commit_number:
            raise OSError("stopped by the test")
        original_publish(*args)

    monkeypatch.setattr(files, "publish_text", publish_or_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_mid_batch_failure(spark, tmp_path, monkeypatch, name):
    job, (streamed_tables, commits_per_batch) = JOBS[name], STREAMS[name]
    # This job reads three change feeds and audits the initial items. A malformed timestamp in
    # those items must fail the job, so none are injected for it.
    is_full_audit = name == "stream_open_violations"
    batch_options = {"files_per_batch": 3 if is_full_audit else 1}
    tables = generate_edge_case_tables(seed=2)
    for index, malformed_time in enumerate([] if is_full_audit else MALFORMED_TIMES):
        column = ("created_at", "updated_at")[index % 2]
        tables["menu_item"] += [
            tables["menu_item"][index] | {"id": 7000 + index, column: malformed_time}
        ] * 2
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_tables(
        input_dir,
        {table: rows for table, rows in tables.items() if table not in streamed_tables},
    )
    for table in streamed_tables:
        random.Random(0).shuffle(tables[table])
        write_part_file(input_dir, table, 0, tables[table][0::3])
        write_part_file(input_dir, table, 1, tables[table][1::3])

    fail_commit(monkeypatch, 2 * commits_per_batch)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, input_dir, output_dir, **batch_options)

    for table in streamed_tables:
        write_part_file(input_dir, table, 2, tables[table][2::3])
    assert_matches_sql(
        job(spark, input_dir, output_dir, **batch_options),
        input_dir,
        get_reference_sql(job),
    )


def test_late_item_merges_two_stored_bursts(spark, tmp_path):
    def make_items(*minutes):
        timestamps = {minute: f"2012-01-01 10:{minute:02d}:00" for minute in minutes}
        return [
            dict(id=key, dish_id=1, menu_page_id=1, created_at=ts)
            for key, ts in timestamps.items()
        ]

    def run_and_collect_bursts():
        result_df = JOBS["stream_double_entries"](
            spark, tmp_path / "inbox", tmp_path / "output"
        )
        return collect_sorted_tuples(result_df, "first_id", "items")

    write_part_file(tmp_path / "inbox", "menu_item", 0, make_items(1, 2, 12, 13, 30))
    assert run_and_collect_bursts() == [(1, 2), (12, 2)]
    write_part_file(tmp_path / "inbox", "menu_item", 1, make_items(0, 7, 13))
    assert run_and_collect_bursts() == [(0, 6)]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "menu_item.parquet").mkdir()
    assert JOBS["stream_keep_latest"](spark, tmp_path).isEmpty()


def test_file_backlog_is_audited_in_two_batches(spark, tmp_path):
    job, (streamed_tables, _) = (
        JOBS["stream_open_violations"],
        STREAMS["stream_open_violations"],
    )
    tables = generate_edge_case_tables(seed=2)
    input_dir = tmp_path / "inbox"
    write_tables(
        input_dir,
        {table: rows for table, rows in tables.items() if table not in streamed_tables},
    )
    for table, part in itertools.product(streamed_tables, range(3)):
        write_part_file(input_dir, table, part, tables[table][part::3])
    assert_matches_sql(
        job(spark, input_dir, tmp_path / "output"), input_dir, get_reference_sql(job)
    )
    # Version 0 holds the violations in the initial tables, and batch versions start at 2.
    assert StoredTable(spark, str(tmp_path / "output" / "violations")).version == 3
