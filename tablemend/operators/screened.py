"""Bloom filter pruning to avoid shuffling rows that a join or aggregation cannot affect.

A key set that is too large to broadcast is reduced to a bounded-size Bloom filter, which is
broadcast instead. Rows that the filter rules out skip the shuffle. All other rows go through the
exact operation, so false positives affect performance but never the result. Pruning becomes less
effective as the filter saturates. Only integer key columns are used, and both tables are scanned
more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tablemend.functions.missing import any_of, null_to_zero
from tablemend.functions.names import column
from tablemend.functions.numbers import INTEGER_TYPES
from tablemend.operators import joins, salted
from tablemend.operators.joins import JoinKeys, distinct_keys, normalize_join_keys

# Maximum number of 64-bit words in a Bloom filter. Each key sets a few bits in a single word.
_WORDS = 2**20
_BITS_PER_KEY = 3


def prefilter_by_keys(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key may occur in ``other``, including false positives.

    Returns all rows if the join would not shuffle or has no integer keys.
    """
    if not (is_shuffled_join(rows, other, keys) and _integer_keys(rows, other, keys)):
        return rows
    return (
        _flag_possible_matches(rows, other, keys, "_may_match")
        .where("_may_match")
        .drop("_may_match")
    )


def matching(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Run ``joins.matching`` with a prefilter. Use when ``other`` matches few of ``rows``."""
    return joins.matching(prefilter_by_keys(rows, other, keys), other, keys)


def unmatched(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Run ``joins.unmatched`` with a prefilter. Use when ``other`` matches few of ``rows``."""
    if not is_shuffled_join(rows, other, keys):
        return joins.unmatched(rows, other, keys)
    return transform_matching_rows(
        rows, lambda df: joins.unmatched(df, other, keys), (other, keys)
    )


def distinct(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``rows.distinct()``, optimized for tables with few duplicate ``keys``."""
    if not is_file_scan(rows):
        return rows.distinct()
    return transform_matching_rows(
        rows,
        lambda df: df.distinct(),
        (_find_candidate_duplicate_keys(rows, keys), keys),
    )


def salted_semi_join(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Semi join like ``matching``, salted to handle skew from duplicates in a stored table."""
    candidates = prefilter_by_keys(rows, other, keys)
    return salted.lookup(
        candidates, distinct_keys(other, keys), keys, "left_semi", stored=rows
    )


def salted_anti_join(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Anti join like ``unmatched``, salted to handle skew from duplicates in a stored table."""

    def anti_join(df: DataFrame) -> DataFrame:
        return salted.lookup(
            df, distinct_keys(other, keys), keys, "left_anti", stored=rows
        )

    if not (is_file_scan(rows) and is_shuffled_join(rows, other, keys)):
        return anti_join(rows)
    return transform_matching_rows(rows, anti_join, (other, keys))


def transform_matching_rows(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *key_sources: tuple[DataFrame, JoinKeys],
    otherwise: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to rows that may match ``key_sources``, and ``otherwise`` to the rest.

    The result equals ``transform(rows)``, provided both functions are equivalent on rows that
    match none of ``key_sources``. Rows with the same values in all join keys take the same branch.
    """
    if _is_streaming_or_small(rows) or not all(
        _integer_keys(rows, *source) for source in key_sources
    ):
        return transform(rows)
    flag_cols = [f"_may_match_{i}" for i in range(len(key_sources))]
    for flag_col, (other, keys) in zip(flag_cols, key_sources):
        rows = _flag_possible_matches(rows, other, keys, flag_col)
    candidates, non_matches = (
        rows.where(condition).drop(*flag_cols)
        for condition in (any_of(flag_cols), ~any_of(flag_cols))
    )
    return transform(candidates).unionByName(otherwise(non_matches))


def is_shuffled_join(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> bool:
    """Return whether ``rows`` and ``other``'s keys are both batch data too large to broadcast."""
    return not (
        _is_streaming_or_small(rows)
        or _is_streaming_or_small(distinct_keys(other, keys))
    )


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is read directly from files, so rescanning repeats no shuffle."""
    stack = [rows._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in ("Project", "Filter", "Union", "LogicalRelation"):
            return False
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return True


def _find_candidate_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all duplicate keys, possibly with false positives.

    A single integer key is aggregated into bitmaps of 64 consecutive values, so adjacent keys are
    shuffled as one row. Bit parity identifies keys that occur twice. If those do not account for
    all duplicates in a block, every key present in that block is returned.
    """
    if len(keys) != 1 or not _integer_keys(rows, rows, keys):
        return joins.find_duplicate_keys(rows, keys)
    key_bits = rows.select(column(keys[0]).cast("bigint").alias("key")).selectExpr(
        "key & -64 AS block", "shiftleft(1L, int(coalesce(key, 0) & 63)) AS bit"
    )
    blocks = key_bits.groupBy("block").agg(
        expr("bit_or(bit) AS seen"),
        expr("bit_or(bit) ^ bit_xor(bit) AS even"),
        expr("count(*) - bit_count(bit_or(bit)) AS extra"),
    )
    bit_positions = blocks.where("extra > 0").selectExpr(
        "*", "explode(sequence(0, 63)) AS place"
    )
    candidates = bit_positions.where(
        "getbit(if(extra = bit_count(even), even, seen), place) = 1"
    )
    return candidates.select(expr("block + place").alias(keys[0]))


def _is_streaming_or_small(rows: DataFrame) -> bool:
    return rows.isStreaming or salted.is_small(rows)


def _integer_keys(rows: DataFrame, other: DataFrame, keys: JoinKeys) -> dict[str, str]:
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    return {
        left: right
        for left, right in normalize_join_keys(keys).items()
        if left_types.get(left) in INTEGER_TYPES
        and right_types.get(right) in INTEGER_TYPES
    }


def _flag_possible_matches(
    rows: DataFrame, other: DataFrame, keys: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if the key is definitely not in ``other``."""
    key_mapping = _integer_keys(rows, other, keys)
    word_index, bit_mask = _bloom_position(key_mapping.values())
    bloom_filter = other.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(bit_mask).alias("_filter_bits")
    )
    word_index, bit_mask = _bloom_position(key_mapping)
    joined = rows.join(
        broadcast(bloom_filter), word_index == col("_filter_word"), "left"
    )
    may_match = null_to_zero("_filter_bits").bitwiseAND(bit_mask) == bit_mask
    return joined.withColumn(flag_col, may_match).drop("_filter_word", "_filter_bits")


def _bloom_position(key_cols: Iterable[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    key_hash = xxhash64(*(column(name).cast("bigint") for name in key_cols))
    bit_mask = lit(0)
    for i in range(1, _BITS_PER_KEY + 1):
        bit_position = (
            shiftrightunsigned(key_hash, 64 - 6 * i).bitwiseAND(63).cast("int")
        )
        bit_mask = bit_mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_position)
        )
    return key_hash.bitwiseAND(_WORDS - 1), bit_mask
