"""Tests for stored tables, output replacement and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tablemend.sources import files
from tablemend.sources.csv_files import write_csv
from tablemend.sources.folders import read_parquet, write_parquet
from tablemend.sources.literals import create_literal_df
from tablemend.sources.scratch import materialize, scratch_folder, short_lived_scratch
from tablemend.sources.stored_table import StoredTable
from tests.support.plans import count_scanned_rows
from tests.support.tables import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "key int, value string")


@pytest.mark.parametrize("merge_every", [2, 8])
def test_upserts_and_deletes_survive_compaction(spark, rows, tmp_path, merge_every):
    table = StoredTable(spark, str(tmp_path), ["key"], merge_every)
    table.upsert(rows((1, "a"), (2, "b"), (None, "c")))
    table.upsert(rows((2, "d"), (3, "e")), deleted=rows((1, None), (9, None)))
    table.upsert(rows((None, "f")), deleted=rows((3, None)))
    table.upsert(rows((1, None)))
    assert collect_sorted_tuples(
        StoredTable(spark, str(tmp_path)).read()
    ) == collect_sorted_tuples(table.read())
    assert collect_sorted_tuples(table.read()) == [(None, "f"), (1, None), (2, "d")]
    assert collect_sorted_tuples(table.read(before=2)) == [
        (None, "c"),
        (2, "d"),
        (3, "e"),
    ]
    assert collect_sorted_tuples(
        table.read(only=rows((2, ""), (3, "")).select("key"))
    ) == [(2, "d")]
    assert len(table.obsolete_folders()) == (1 if merge_every == 2 else 0)


def test_filtered_read_matches_on_latest_values(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.upsert(rows((1, "a"), (2, "a"), (3, "b"), (4, "a")))
    table.upsert(rows((1, "b"), (3, "a"), (5, "a")), deleted=rows((2, None)))
    table.upsert(rows((5, "b")))
    assert collect_sorted_tuples(table.read(only=rows((0, "a")).select("value"))) == [
        (3, "a"),
        (4, "a"),
    ]


@pytest.mark.parametrize("keys", [[], ["id"]], ids=["appended", "upserted"])
def test_lookup_of_late_rows_skips_unrelated_data_after_many_batches(
    spark, tmp_path, keys
):
    batch_size = 40_000
    table = StoredTable(spark, str(tmp_path), keys, sorted_by="id")
    for batch in range(50):
        (table.upsert if keys else table.append)(
            spark.range(batch * batch_size, (batch + 1) * batch_size, 1, 1)
        )
    existing_ids = [
        3,
        20 * batch_size + 5,
        *range(50 * batch_size - 300, 50 * batch_size),
    ]
    result_df = table.read(
        only=create_literal_df(
            spark, zip([None, *existing_ids, 50 * batch_size]), "id long"
        )
    )
    assert collect_sorted_tuples(result_df) == [*zip(existing_ids)]
    assert 0 < count_scanned_rows(result_df) <= 3 * batch_size
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 8


def test_append_is_idempotent_per_version(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for version in (1, 2, 2, 1):
        table.append(rows((version, "a")), version)
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "a")]


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "a")))
    failing_df = spark.range(9).select(
        "id", when(col("id") > 7, raise_error("lost")).otherwise("")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("key", "value"))
    assert (table.version, collect_sorted_tuples(table.read())) == (0, [(1, "a")])


def test_rerun_replaces_output_only_on_success(spark, rows, tmp_path):
    write_parquet(rows((1, "a")), tmp_path, "table")
    with pytest.raises(Exception, match="lost"):
        write_parquet(
            spark.range(9).where("isnull(raise_error('lost' || id))"), tmp_path, "table"
        )
    assert collect_sorted_tuples(read_parquet(spark, tmp_path, "table")) == [(1, "a")]
    assert collect_sorted_tuples(write_parquet(rows((2, "b")), tmp_path, "table")) == [
        (2, "b")
    ]
    (backup_dir,) = (tmp_path / files.REPLACED_FOLDER).iterdir()
    assert collect_sorted_tuples(read_parquet(spark, backup_dir, "table")) == [(1, "a")]


def test_existing_file_at_output_path_is_backed_up(rows, tmp_path):
    (tmp_path / "Menu.csv").write_text("the only copy")
    assert collect_sorted_tuples(
        write_csv(rows((1, "a")), str(tmp_path / "Menu.csv"))
    ) == [(1, "a")]
    (backup_file,) = tmp_path.glob(f"{files.REPLACED_FOLDER}/*/Menu.csv")
    assert backup_file.read_text() == "the only copy"
    assert {path.name for path in tmp_path.iterdir()} == {
        "Menu.csv",
        files.REPLACED_FOLDER,
    }


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, rows):
    path, *_ = materialize(rows((1, "a"))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_scratch_cleanup_deletes_only_tables_created_in_scope(spark, rows):
    outer_df = materialize(rows((1, "a")))
    with short_lived_scratch(spark):
        scoped_file, *_ = materialize(outer_df).inputFiles()
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert collect_sorted_tuples(materialize(outer_df)) == [(1, "a")]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=cluster_context, conf={}), "rows")
