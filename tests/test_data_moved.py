"""Tests that jobs minimize shuffle volume when tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tablemend import Dataset
from tablemend.operators import joins, salted, screened
from tablemend.plans.auditing.checks import PRICE_BOUNDS
from tablemend.plans.cleaning.full_run import clean
from tablemend.sources.csv_files import read_csv, write_csv
from tablemend.sources.folders import load_dataset, write_parquet
from tablemend.sources.key_ranges import build_key_range_filter
from tablemend.sources.scratch import materialize
from tablemend.sources.stored_table import StoredTable
from tests.support.plans import get_physical_plan
from tests.support.statements import JOBS, get_reference_sql
from tests.support.tables import assert_matches_sql, collect_sorted_tuples, write_tables
from tests.support.work import (
    NUM_ITEMS,
    generate_mostly_valid_tables,
    count_operator_output_rows,
    shuffles,
)

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000

REMARK_BYTES = 512


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("words", [2, 2**20], ids=["overfull", "roomy"])
@pytest.mark.parametrize("join", ["matching", "unmatched"])
def test_prefiltered_join_matches_regular_join(spark, monkeypatch, join, words):
    monkeypatch.setattr(screened, "_WORDS", words)
    left_df = spark.range(900).selectExpr(
        "nullif(id % 300 - 9, 0) AS key", "string(id % 2) AS part"
    )
    right_df = spark.range(80).selectExpr(
        "int(nullif(id % 40 - 9, 0)) k", "string(id % 3) AS part"
    )
    join_args = left_df, right_df, {"key": "k", "part": "part"}
    assert collect_sorted_tuples(
        getattr(screened, join)(*join_args)
    ) == collect_sorted_tuples(getattr(joins, join)(*join_args))


def test_sparse_key_lookup_does_not_shuffle_stored_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"], sorted_by="id")
    table.replace(spark.range(NUM_ITEMS))
    table.upsert(spark.range(3), deleted=spark.range(100, 101))
    with shuffles(spark) as shuffled:
        actual = collect_sorted_tuples(table.read(only=spark.range(0, NUM_ITEMS, 100)))
    assert actual == [(key,) for key in range(0, NUM_ITEMS, 100) if key != 100]
    assert 0 < shuffled.rows < NUM_ITEMS / 10


def test_sparse_key_filter_stays_within_jit_method_size_limit(spark):
    ids_df = materialize(spark.range(0, 10**9, 10**6))
    plan = (
        ids_df.where(build_key_range_filter(ids_df, "id"))._jdf.queryExecution().debug()
    )
    assert plan.codegenToSeq().head()._3().maxMethodCodeSize() < MAX_JIT_METHOD_BYTES


@pytest.fixture(scope="module")
def sound_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sound"), generate_mostly_valid_tables()
    )


@pytest.fixture
def passes(spark, sound_dir):
    """Provide a function that checks a job against its SQL and returns shuffled rows per item."""

    def run_job(name):
        with shuffles(spark) as shuffled:
            assert_matches_sql(
                JOBS[name](spark, sound_dir), sound_dir, get_reference_sql(JOBS[name])
            )
        return shuffled.rows / NUM_ITEMS

    return run_job


def test_csv_header_detection_does_not_shuffle_records(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    (tmp_path / "ids.csv").write_text("\n".join(["id", *map(str, range(NUM_ITEMS))]))
    with shuffles(spark) as shuffled:
        actual = collect_sorted_tuples(
            read_csv(spark, str(tmp_path / "ids.csv"), {"id": "bigint"})
        )
    assert actual == [*zip(range(NUM_ITEMS))]
    assert shuffled.rows < NUM_ITEMS / 10


def test_least_change_repair_dedup_shuffles_only_rows_with_duplicate_keys(
    spark, sound_dir
):
    with shuffles(spark) as shuffled:
        edits_df = JOBS["least_change_repair"](spark, sound_dir)
    deleted_duplicates_df = edits_df.where(
        "action = 'delete' AND reason = 'duplicate_keys'"
    )
    assert collect_sorted_tuples(deleted_duplicates_df, "id") == [
        (0,),
        (NUM_ITEMS + 4,),
    ]
    assert shuffled.rows < 12 * NUM_ITEMS


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    """Write the `sound_dir` tables with a synthetic item remark that dominates shuffle size."""
    folder = write_tables(
        tmp_path_factory.mktemp("wide"), generate_mostly_valid_tables()
    )
    digests_expr = (
        f"transform(sequence(1, {REMARK_BYTES // 128}), n -> sha2(id || ':' || n, 512))"
    )
    items_df = load_dataset(spark, folder)["menu_item"]
    write_parquet(
        items_df.selectExpr("*", f"array_join({digests_expr}, '') remark"),
        folder,
        "menu_item",
    )
    return folder


def test_clean_foreign_export_shuffles_full_item_rows_once(spark, wide_dir):
    with shuffles(spark) as shuffled:
        items_df = JOBS["clean_foreign_export"](
            spark, wide_dir, time_formats=["yyyy-MM-dd"]
        )
        assert items_df.count() == NUM_ITEMS
    assert shuffled.bytes < 1.7 * REMARK_BYTES * NUM_ITEMS


def test_splitting_published_and_held_items_adds_no_shuffle(passes):
    assert passes("gated_publish") < 7


def test_clean_until_stable_shuffles_full_item_rows_once(spark, wide_dir):
    with shuffles(spark) as shuffled:
        report = collect_sorted_tuples(
            JOBS["clean_until_stable"](spark, wide_dir), "state", "items"
        )
    assert report == [("changing", NUM_ITEMS), ("stable", NUM_ITEMS)]
    assert shuffled.bytes < 1.7 * REMARK_BYTES * NUM_ITEMS


def test_items_with_matching_page_are_not_shuffled(passes):
    assert passes("drop_items_without_page") < 0.2


def test_resume_cleaning_shuffles_full_item_rows_only_for_pricing_and_ranking(
    spark, wide_dir
):
    with shuffles(spark) as shuffled:
        steps = collect_sorted_tuples(
            JOBS["resume_cleaning"](spark, wide_dir), "step_no", "run_no", "rows_out"
        )
    assert steps[-1] == (8, 2, NUM_ITEMS)
    assert shuffled.bytes < 2.6 * REMARK_BYTES * NUM_ITEMS


def test_dedup_sorts_only_items_with_duplicate_keys(spark, sound_dir):
    job = JOBS["dedup_keep_latest"]
    deduped_df = job(spark, sound_dir)
    assert_matches_sql(deduped_df, sound_dir, get_reference_sql(job))
    assert 0 < count_operator_output_rows(deduped_df, "SortAggregate") < NUM_ITEMS / 10


def test_dedup_fails_on_malformed_timestamp_even_without_duplicates(spark, tmp_path):
    # The malformed timestamp is synthetic test data.
    item = dict(id=1, menu_page_id=1, dish_id=1, updated_at="junk")
    with pytest.raises(Exception, match="malformed record time"):
        JOBS["dedup_keep_latest"](
            spark, write_tables(tmp_path, {"menu_item": [item]})
        ).collect()


def test_salted_join_sorts_only_hot_key_rows_before_shuffle(spark):
    skewed_df = spark.range(0, NUM_ITEMS, 1, 1).selectExpr(
        "if(id % 4 = 0, 0, id) AS key"
    )
    joined_df = salted.matching(skewed_df, spark.range(NUM_ITEMS), {"key": "id"})
    operators = [op for _, op in get_physical_plan(joined_df)]
    (sort_index,) = (
        i for i, op in enumerate(operators) if op.startswith("Sort [_salt")
    )
    assert "Inner" in next(
        op for op in operators[sort_index:] if op.startswith("BroadcastHashJoin")
    )
    assert joined_df.count() == NUM_ITEMS


def test_orphan_check_does_not_shuffle_matched_items(passes):
    assert passes("check_item_dish_fk") < 0.2


def test_duplicate_check_shuffles_keys_once(passes):
    assert passes("check_duplicate_keys") < 1.5


def test_audit_before_after_shuffles_full_item_rows_once(spark, wide_dir):
    job = JOBS["audit_before_after"]
    with shuffles(spark) as shuffled:
        assert_matches_sql(job(spark, wide_dir), wide_dir, get_reference_sql(job))
    assert shuffled.bytes < 1.7 * REMARK_BYTES * NUM_ITEMS


def test_large_partition_is_written_as_multiple_csv_part_files(spark, tmp_path):
    written_df = write_csv(spark.range(0, 1_100_000, 1, 1), str(tmp_path / "ids.csv"))
    assert len(written_df.inputFiles()) == 3
    assert collect_sorted_tuples(written_df.selectExpr("count(*)", "sum(id)")) == [
        (1_100_000, sum(range(1_100_000)))
    ]


def test_clean_dataset_shuffles_full_item_rows_only_for_two_parent_joins(
    spark, wide_dir
):
    with shuffles(spark) as shuffled:
        assert JOBS["clean_dataset"](spark, wide_dir).count() == NUM_ITEMS
    assert shuffled.bytes < 2.6 * REMARK_BYTES * NUM_ITEMS


def test_merging_changes_shuffles_only_ids_of_unchanged_items(passes):
    assert passes("merge_item_changes") < 1.5


def test_items_with_matching_dish_are_not_shuffled(passes):
    assert passes("drop_items_without_dish") < 0.2


def test_clean_foreign_export_shares_aggregates_with_initial_audit(spark, sound_dir):
    with shuffles(spark) as shuffled:
        items_df = JOBS["clean_foreign_export"](
            spark, sound_dir, time_formats=["yyyy-MM-dd"]
        )
        assert len(collect_sorted_tuples(items_df)) == NUM_ITEMS
    assert shuffled.rows < 8 * NUM_ITEMS


@pytest.mark.parametrize("hot_rows", [0, NUM_ITEMS // 2], ids=["even", "hot"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_aggregate_and_lookup_uses_one_shuffle(spark, how, hot_rows):
    key_expr = f"nullif(if(id < {hot_rows}, id % 2, id % 500), 0) AS key"
    df = spark.range(NUM_ITEMS).selectExpr(
        key_expr, f"greatest(id - {hot_rows}, 0) DIV 600 AS part", "id"
    )
    lookup_df = spark.range(403).selectExpr("nullif(id % 400, 0) AS key", "id AS label")
    group_cols = ["key", "part"]
    agg_exprs = [count("*").alias("rows"), F.sum("id").alias("ids")]
    with shuffles(spark) as shuffled:
        actual = collect_sorted_tuples(
            salted.aggregate_and_lookup(
                df, group_cols, agg_exprs, lookup_df, ["key"], how
            )
        )
    assert actual == collect_sorted_tuples(
        joins.lookup(df.groupBy(*group_cols).agg(*agg_exprs), lookup_df, ["key"], how)
    )
    assert shuffled.rows < 1.2 * (NUM_ITEMS - hot_rows)


def test_aggregation_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(salted, "_GROUPED_PER_TASK", NUM_ITEMS // 20)
    df = materialize(spark.range(NUM_ITEMS))
    aggregated_df = salted.aggregate_and_lookup(
        df, ["id"], [count("*").alias("rows")], df, ["id"]
    )
    assert len(set(collect_sorted_tuples(aggregated_df, spark_partition_id()))) == 20


def test_distinct_removes_duplicates_without_shuffling_every_id(spark):
    df = materialize(spark.range(NUM_ITEMS).union(spark.range(0, NUM_ITEMS, 100)))
    with shuffles(spark) as shuffled:
        assert collect_sorted_tuples(screened.distinct(df, ["id"])) == [
            *zip(range(NUM_ITEMS))
        ]
    assert shuffled.rows < NUM_ITEMS / 10


@pytest.mark.parametrize("copies", [2, 3, 4])
def test_distinct_handles_null_negative_and_extreme_ids(spark, copies):
    duplicate_ids = [None, -(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    rows = [(key, "a") for key in [*duplicate_ids * copies, -2, 1, 5, 5]] + [
        (1, "b"),
        (None, "b"),
    ]
    df = materialize(spark.createDataFrame(rows, "id bigint, text string"))
    assert collect_sorted_tuples(
        screened.distinct(df, ["id"])
    ) == collect_sorted_tuples(df.distinct())


def test_resume_cleaning_shuffles_items_only_for_dates_pricing_and_ranking(passes):
    assert passes("resume_cleaning") < 3.6


def test_high_cardinality_prices_are_checked_in_one_shuffle(spark):
    items_df = spark.range(NUM_ITEMS).selectExpr(
        "id % 200 AS dish_id", "double(id) AS price"
    )
    dishes_df = spark.range(200).selectExpr(
        "id", "0D AS lowest_price", "99D AS highest_price"
    )
    data = Dataset(
        {
            "menu_item": materialize(items_df),
            "dish": materialize(dishes_df.union(dishes_df)),
        }
    )
    with shuffles(spark) as shuffled:
        assert collect_sorted_tuples(PRICE_BOUNDS.tally(data), F.sum("violations")) == [
            (2 * (NUM_ITEMS - 100),)
        ]
    assert shuffled.rows < 1.2 * NUM_ITEMS


def test_clean_dataset_finds_duplicates_and_dish_dates_in_same_shuffle(passes):
    assert passes("clean_dataset") < 3.6


@pytest.mark.parametrize("name", ["audit_before_after", "clean_dataset"])
def test_cleaning_edge_case_tables_matches_sql_without_broadcasts(spark, odd_dir, name):
    assert_matches_sql(
        JOBS[name](spark, odd_dir), odd_dir, get_reference_sql(JOBS[name])
    )
