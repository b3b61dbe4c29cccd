"""A Bloom filter stored as a table, so both building and probing are distributed.

Each key sets a few bits within a single 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building is therefore a grouped OR, and probing is a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from tablemend.functions.missing import is_not_true, null_to_zero
from tablemend.functions.names import quoted
from tablemend.operators import salted
from tablemend.operators.joins import distinct_keys, lookup
from tablemend.sources.scratch import materialize

# Three keys per word use 2.7 bytes per key and give a false positive rate of about 0.15%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7
WORDS_PER_SHARD = 64


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of non-null keys, with columns ``shards``, ``shard`` and ``words``."""
    keys_df = df.select(key).dropna()
    approx_distinct = keys_df.agg(approx_count_distinct(key)).first()[0]
    num_shards = max(1, math.ceil(approx_distinct / (KEYS_PER_WORD * WORDS_PER_SHARD)))
    words_df = (
        keys_df.withColumns(_bloom_position(key, num_shards))
        .groupBy("_shard", "_word")
        .agg(bit_or("_bits").alias("_bits"))
    )
    sparse_df = words_df.groupBy("_shard").agg(
        map_from_entries(collect_list(struct("_word", "_bits"))).alias("set_words")
    )
    word_indices = sequence(lit(0), lit(WORDS_PER_SHARD - 1))
    dense = transform(
        word_indices, lambda i: null_to_zero(try_element_at("set_words", i))
    )
    return sparse_df.select(
        lit(num_shards).cast("bigint").alias("shards"),
        col("_shard").alias("shard"),
        dense.alias("words"),
    )


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose ``key`` is null or definitely not in ``bloom_filter``.

    Only distinct keys are probed. If few keys are absent, Spark broadcasts them and the full rows
    are not shuffled.
    """
    metadata = bloom_filter.select("shards").first()
    if metadata is None:
        return df
    hashed_keys = distinct_keys(df, [key]).withColumns(
        _bloom_position(key, metadata.shards)
    )
    probed = lookup(
        hashed_keys, bloom_filter.drop("shards"), {"_shard": "shard"}, "left"
    )
    might_contain = col(key).isNotNull() & expr("(words[_word] & _bits) = _bits")
    absent_keys = materialize(
        probed.where(is_not_true(might_contain)).select(key), "absent"
    )
    return salted.lookup(df, absent_keys, [key], "left_semi")


def _bloom_position(key: str, num_shards: int) -> dict[str, Column]:
    """Compute a key's shard, word index and bitmask from independent hashes."""
    shard, word, bits = (
        f"xxhash64({seed}, CAST({quoted(key)} AS STRING))" for seed in range(3)
    )
    bitmasks = (
        f"shiftleft(1L, CAST(shiftright({bits}, {6 * i}) & 63 AS INT))"
        for i in range(BITS_PER_KEY)
    )
    return {
        "_shard": expr(f"pmod({shard}, {num_shards}L)"),
        "_word": expr(f"CAST(pmod({word}, {WORDS_PER_SHARD}) AS INT)"),
        "_bits": expr(" | ".join(bitmasks)),
    }
