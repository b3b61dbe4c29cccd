"""As-of join that matches each event to the state in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from tablemend.operators.joins import union_all
from tablemend.operators.sequences import OrderedGroups, last_before


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
    output_column: str,
) -> DataFrame:
    """Join each event to the latest state with the same key at or before the event time.

    Both inputs must contain ``keys``, ``time_column`` and ``tiebreaker``. Among states with the
    same timestamp, the one with the highest ``tiebreaker`` is used. The state is added as the
    struct ``output_column``, which is null if there is no match. The inputs are unioned into a
    single timeline to avoid joining each event to every state for its key.
    """
    timeline_columns = [*keys, time_column, tiebreaker]
    timeline = union_all(
        [
            events.withColumn("_is_event", lit(True)),
            states.select(
                *timeline_columns,
                lit(False).alias("_is_event"),
                struct("*").alias("_state"),
            ),
        ]
    )
    ordered_groups = OrderedGroups.of(
        timeline, keys, [time_column, "_is_event", tiebreaker]
    )
    joined = ordered_groups.scan(**{output_column: last_before("_state")}).rows
    return joined.where("_is_event").drop("_is_event", "_state")
