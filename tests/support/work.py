"""Helpers for measuring shuffle volume and generating tables that need little shuffling."""

from contextlib import contextmanager
from types import SimpleNamespace

NUM_ITEMS = 40_000


@contextmanager
def shuffles(spark):
    """Yield the block's shuffle write metrics (``rows`` and ``bytes``), populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace(rows=0, bytes=0)
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            attempt = sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows += attempt.shuffleWriteRecords()
            metrics.bytes += attempt.shuffleWriteBytes()


def count_operator_output_rows(df, operator_name):
    """Collect a DataFrame and sum the output row counts of operators named ``operator_name``."""

    def count_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        num_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName() == operator_name
            else 0
        )
        return num_rows + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())


def generate_mostly_valid_tables():
    """Generate synthetic menu tables with many items and a few duplicates, orphans and updates."""
    timestamps = dict.fromkeys(["created_at", "updated_at"], "2012-01-01 10:00:00 UTC")
    items = [
        dict(id=n, menu_page_id=n // 200, dish_id=n % 200, price=2.0, **timestamps)
        for n in range(NUM_ITEMS)
    ]
    violations = [
        {},
        {"menu_page_id": -1},
        {"dish_id": -1},
        {"dish_id": None},
        {"price": 9.0},
    ]
    items += [
        items[n] | {"id": NUM_ITEMS + n} | violation
        for n, violation in enumerate(violations)
    ]
    change = dict(change_id=1, op="update", changed_at=0, received_at=0)
    menus = [dict(id=n, date="1900-01-01") for n in range(100)]
    dishes = [dict(id=n, lowest_price=1.0, highest_price=3.0) for n in range(200)]
    return {
        "menu": menus,
        "menu_page": [dict(id=n, menu_id=n // 2) for n in range(200)],
        "menu_item": [*items, items[7]],
        "dish": dishes,
        "menu_change": [change | menus[3] | {"date": "1910-01-01"}],
        "menu_item_change": [change | items[9] | {"price": 7.0}],
        "dish_change": [change | dishes[5] | {"highest_price": 1.5}],
    }
