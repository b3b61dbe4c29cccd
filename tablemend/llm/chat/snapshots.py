"""Deduplicate cumulative conversation snapshots.

A service that logs the full history with every request stores a snapshot each time a conversation
grows. Each prefix of turns gets a rolling hash: the sum of the hashes of each turn and its
position. A conversation whose final hash matches a proper prefix of another is an earlier snapshot.

Conversations that fit in one part are hashed with a window function. Longer ones are split into
slices and distributed across tasks, which produces the same hashes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lead,
    lit,
    md5,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tablemend.llm.columns import text_or_empty
from tablemend.operators import salted
from tablemend.operators.joins import lookup, union_all
from tablemend.operators.sequences import OrderedGroups, sum_before, group_sum
from tablemend.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"

_ORDER = ["turn", "role", "digest"]
_TURN_KEY = ["conv_id", *_ORDER]


def deduplicate_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Drop duplicates and earlier snapshots; split the rest into parts of ``turns_per_part`` turns.

    Input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Output columns are ``conv_id``,
    zero-based ``part``, ``n_copies`` and ``turns``, an ordered array of ``role`` and ``text``.
    Conversations are compared by 128-bit hashes of their roles and texts. Among duplicates, the
    smallest ``conv_id`` is kept and ``n_copies`` holds the count. Texts are shuffled once;
    multi-part conversations require one or two additional joins.

    Duplicate rows count as one turn. Turns are ordered by ``turn``, nulls first, with ties broken
    by role and the MD5 of the text. Null text is treated as empty, a null role becomes
    ``UNKNOWN_ROLE``, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    turns = turns.select("conv_id", "turn", role, text_or_empty("text").alias("text"))
    turns, prefixes = _compute_positions_and_prefixes(
        turns.withColumn("digest", _digest(col("text"))), turns_per_part
    )

    part = expr(f"coalesce(position, 0) DIV {turns_per_part:d} AS part")
    part_keys = prefixes.where(col("position") % turns_per_part == 0).select(
        "conv_id", part
    )
    retained_parts = lookup(
        part_keys, _find_maximal_conversations(prefixes), ["conv_id"]
    )
    # Union the retained part keys with the texts to avoid the extra text shuffle of a join.
    messages = turns.select(
        "conv_id", part, struct("turn", "role", "text").alias("said")
    )
    parts = union_all([messages, retained_parts]).groupBy("conv_id", "part")
    parts = parts.agg(
        F.max("n_copies").alias("n_copies"), collect_set("said").alias("turns")
    )
    return parts.where("n_copies IS NOT NULL").withColumn(
        "turns", _sort_turns(col("turns"))
    )


def _compute_positions_and_prefixes(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return the turns, with ``position`` set for long conversations, and all prefix hashes."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.where(col("count") > turns_per_part).drop("count"), "long"
    )
    null_position = lit(None).cast("long")
    if long_conv_ids.isEmpty():
        return turns.withColumn("position", null_position), _hash_prefixes_by_window(
            turns
        )

    short_convs = salted.lookup(turns, long_conv_ids, ["conv_id"], "left_anti")
    long_convs = salted.lookup(turns, long_conv_ids, ["conv_id"], "left_semi")
    long_prefixes = _hash_prefixes_by_slice(long_convs)
    numbered = salted.lookup(
        long_convs, long_prefixes.select(*_TURN_KEY, "position"), _TURN_KEY
    )
    return union_all([short_convs, numbered]), union_all(
        [_hash_prefixes_by_window(short_convs), long_prefixes]
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` of each distinct conversation that no other extends."""
    conversations = prefixes.where("is_last").groupBy("prefix")
    conversations = conversations.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.where("NOT is_last").select("prefix").distinct()
    # Both sides are unique on the join key, so the join has no skew and reuses their shuffles.
    return conversations.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _hash_prefixes_by_window(turns: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy(*_ORDER)
    distinct_turns = turns.select(*_TURN_KEY).repartition("conv_id").distinct()
    numbered = distinct_turns.withColumn(
        "position", row_number().over(window).cast("long") - 1
    )
    running_sums = {
        half: F.sum(term).over(window) for half, term in _rolling_hash_terms().items()
    }
    is_last = lead("position").over(window).isNull().alias("is_last")
    return numbered.select(*_TURN_KEY, "position", _prefix_hash(running_sums), is_last)


def _hash_prefixes_by_slice(turns: DataFrame) -> DataFrame:
    one, terms = lit(1), _rolling_hash_terms()
    numbered = OrderedGroups.of(
        turns.select(*_TURN_KEY).distinct(), ["conv_id"], _ORDER
    )
    numbered = numbered.scan(
        position=sum_before(one), length=group_sum(one)
    ).materialized()
    scanned = numbered.scan(**{half: sum_before(term) for half, term in terms.items()})
    running_sums = {half: col(half) + term for half, term in terms.items()}
    is_last = expr("position = length - 1 AS is_last")
    return scanned.materialized().rows.select(
        *_TURN_KEY, "position", _prefix_hash(running_sums), is_last
    )


def _rolling_hash_terms() -> dict[str, Column]:
    """Return a turn's term for each half of the rolling hash, as decimals to avoid sum overflow."""
    return {
        half: xxhash64(lit(half), "position", "role", "digest").cast("decimal(26, 0)")
        for half in ("low", "high")
    }


def _prefix_hash(running_sums: Mapping[str, Column]) -> Column:
    halves = (
        xxhash64(total.cast("decimal(38, 0)")).alias(half)
        for half, total in running_sums.items()
    )
    return struct(*halves).alias("prefix")


def _digest(text: Column) -> Column:
    return unhex(md5(text))


def _sort_turns(turns: Column) -> Column:
    keyed = transform(turns, lambda t: struct(t.turn, t.role, _digest(t.text), t.text))
    return transform(sort_array(keyed), lambda t: struct(t.role, t.text))
