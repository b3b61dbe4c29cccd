"""Salting spreads duplicate rows across tasks by row number, without adaptive execution."""

from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tablemend import Dataset
from tablemend.operators import joins, salted
from tablemend.plans.auditing import checks
from tablemend.plans.cleaning import steps
from tablemend.session import run_together
from tablemend.sources.folders import open_dataset
from tests.support.losses import lose_shuffle_outputs
from tests.support.plans import get_physical_plan
from tests.support.tables import collect_sorted_tuples

ROWS, TASKS = 48_000, 16


@pytest.fixture
def large_run(configure):
    """Disable broadcast joins and AQE so that every join exposes its shuffle partitioning."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(TASKS),
        }
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("large_run")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    # Three keys are hot: null, one that matches twice, and one that matches nothing.
    key_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE id % 500 END"
    )
    left_df = spark.range(0, 8000, 1, 7).selectExpr(f"{key_expr} AS key", "'a' AS part")
    right_df = spark.range(0, 403, 1, 2).selectExpr(
        "int(nullif(id % 400, 0)) k", "'a' part", "id"
    )
    join_keys = {"key": "k", "part": "part"}
    salted_df = salted.lookup(left_df, right_df, join_keys, how)
    assert any("_salt" in operator for _, operator in get_physical_plan(salted_df))
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        joins.lookup(left_df, right_df, join_keys, how)
    )


@pytest.mark.usefixtures("large_run")
@pytest.mark.parametrize(
    "job",
    [
        checks.DUPLICATE_KEYS.offenders,
        checks.ITEM_PAGE_FK.offenders,
        checks.PRICE_BOUNDS.offenders,
        steps.drop_items_without_dish,
    ],
)
def test_heavily_duplicated_item_is_spread_across_partitions(spark, job):
    ids_df = spark.range(0, ROWS, 1, 24).selectExpr("if(id % 3 = 0, 0, id) AS id")
    dataset = Dataset(
        {
            "menu_item": ids_df.selectExpr(
                "id", "id AS menu_page_id", "id AS dish_id", "9D AS price"
            ),
            "menu_page": spark.range(1, ROWS),
            "dish": spark.range(ROWS).selectExpr(
                "id", "1D AS lowest_price", "2D AS highest_price"
            ),
        }
    )
    assert max_partition_rows(job(dataset)) < ROWS / 6


@pytest.mark.usefixtures("large_run")
def test_duplicates_in_single_file_are_spread_across_partitions(spark, tmp_path):
    ids_df = spark.range(0, ROWS, 1, 3).selectExpr(f"if(id < {ROWS // 3}, 0, id) AS id")
    ids_df.write.parquet(str(tmp_path / "ids"))
    joined_df = salted.matching(
        spark.read.parquet(str(tmp_path / "ids")), spark.range(ROWS), ["id"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < 3 * median(
        partition_sizes
    )


@pytest.mark.usefixtures("large_run")
def test_salts_are_independent_of_input_row_order(spark):
    def get_partition_assignments(*range_args):
        df = spark.range(*range_args, 1).selectExpr(
            "id", "0L AS key", "map(id, 1) AS unhashable"
        )
        joined_df = salted.matching(df, spark.range(8000), {"key": "id"})
        return collect_sorted_tuples(joined_df, "id", spark_partition_id())

    assert get_partition_assignments(0, 8002, 1) == get_partition_assignments(
        8001, -1, -1
    )


@pytest.mark.usefixtures("large_run")
def test_partitioning_is_deterministic_after_shuffle_output_loss(spark):
    df = spark.range(0, 8000, 1, 7).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted.matching(
        df.repartition(5, "id"), spark.range(8000), {"key": "id"}
    )
    assignments_df = joined_df.withColumn("task", spark_partition_id())
    before_loss = collect_sorted_tuples(assignments_df)
    assert lose_shuffle_outputs(spark) > 0
    assert collect_sorted_tuples(assignments_df) == before_loss


@pytest.mark.usefixtures("large_run")
def test_worker_threads_use_session_broadcast_threshold(spark):
    df = spark.range(8000).selectExpr("0L AS id")
    (joined_df,) = run_together(
        spark, [lambda: salted.matching(df, spark.range(9), ["id"])]
    )
    assert any("_salt" in operator for _, operator in get_physical_plan(joined_df))


def test_small_tables_are_not_scanned_for_hot_keys(spark):
    unreadable_df = spark.range(9).where("isnull(raise_error('read' || id))")
    assert salted.matching(unreadable_df, spark.range(3), ["id"]).columns == ["id"]


@pytest.mark.usefixtures("large_run")
def test_hot_key_detection_is_cached_until_table_grows(spark, tmp_path):
    path = str(tmp_path / "ids")

    def plan_join_and_get_job_ids():
        tracker = spark.sparkContext.statusTracker()
        df = spark.read.schema("id long").parquet(path)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        previous_job_ids = set(tracker.getJobIdsForGroup())
        joined_df = salted.matching(df, spark.range(8000), ["id"])
        assert any("_salt" in operator for _, operator in get_physical_plan(joined_df))
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup()) - previous_job_ids

    for hot_key in (0, 1):
        spark.range(8000).selectExpr(f"{hot_key}L AS id").write.mode("append").parquet(
            path
        )
        assert plan_join_and_get_job_ids()
        assert not plan_join_and_get_job_ids()


def test_external_session_enables_skew_join_and_keeps_explicit_settings(
    spark, small_dir
):
    force_skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    skew_threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    session = spark.newSession()
    session.conf.unset(force_skew_join_key)
    session.conf.set(skew_threshold_key, "1GB")
    open_dataset(session, small_dir)
    assert (
        session.conf.get(force_skew_join_key),
        session.conf.get(skew_threshold_key),
    ) == ("true", "1GB")
