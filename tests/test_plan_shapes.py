"""No job runs a plan that would fail on large or skewed tables."""

import pytest
from pyspark.sql.functions import expr, rand

from tablemend.operators.joins import lookup, flag_matches, matching, unmatched
from tests.support.plans import get_physical_plan, find_unsplittable_joins
from tests.support.statements import JOBS

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_plain_join_to_aggregate_is_flagged_as_unsplittable(spark, configure):
    configure(NO_BROADCASTS)
    df = spark.range(9).selectExpr("id % 3 AS key")
    assert find_unsplittable_joins(
        get_physical_plan(df.join(df.groupBy("key").count(), "key"))
    )


@pytest.mark.parametrize(
    "join", [lookup, matching, unmatched, lambda *args: flag_matches(*args, "found")]
)
def test_aqe_splits_skewed_join_partition(spark, configure, join):
    configure(
        NO_BROADCASTS
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        expr("if(id % 3 = 0, 1, id % 5000) AS key"), rand(1)
    )
    joined_df = join(
        skewed_df, spark.range(8000).selectExpr("id % 4000 AS key").distinct(), ["key"]
    )
    joined_df.toArrow()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_check_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(JOBS["check_item_dish_fk"](spark, small_dir))
    read_schemas = sorted(
        operator.split("ReadSchema: ")[1]
        for _, operator in plan
        if "FileScan" in operator
    )
    assert read_schemas == ["struct<id:bigint,dish_id:bigint>", "struct<id:bigint>"]


def find_item_scans(df):
    return [
        operator
        for _, operator in get_physical_plan(df)
        if "FileScan" in operator and "dish_id" in operator
    ]


def test_not_null_filter_on_inner_join_key_is_pushed_down(spark, small_dir):
    for name in ("drop_items_without_dish", "check_price_bounds"):
        (scan,) = find_item_scans(JOBS[name](spark, small_dir))
        assert "PushedFilters: [IsNotNull(dish_id)]" in scan
