"""Find strings at edit distance 1 without pairwise comparison.

Two such strings are identical outside one short window. A string of length n is split into about
sqrt(n) windows, and single-character deletion variants are generated only for windows whose context
(prefix and suffix) matches another string's. Strings that match after the same deletion are all one
edit apart, so each is linked to one representative instead of to all the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length

from tablemend.operators.joins import lookup

# A window's context (prefix and suffix) is identified by two 64-bit hashes.
_CONTEXT_HASH_COLUMNS = ["hash_a", "hash_b"]


def find_single_edit_edges(df: DataFrame, node: str, text: str) -> DataFrame:
    """Return (``node``, ``partner``) edges connecting strings one insertion or substitution apart.

    The strings must be distinct and non-null. Every edge is a single edit, and any two strings one
    edit apart are either directly connected or share a ``partner``. ``df`` is read twice.
    """
    windows = _windows(df.select(col(node).alias("node"), col(text).alias("text")))
    contexts = windows.groupBy(*_CONTEXT_HASH_COLUMNS).agg(
        expr("count(*) > 1 AND bool_or(is_full) AS shared")
    )
    # Position 0 means no deletion: it represents a string that is already one character shorter.
    variants = (
        lookup(windows, contexts.where("shared"), _CONTEXT_HASH_COLUMNS, "left_semi")
        .selectExpr(
            "*", "explode(if(is_full, sequence(1, length(inside)), array(0))) AS place"
        )
        .withColumn(
            "rest", expr("if(place = 0, inside, overlay(inside, '', place, 1))")
        )
    )
    # The strings are distinct, so alphabet size and window width bound these partitions.
    by_variant = Window.partitionBy(*_CONTEXT_HASH_COLUMNS, "rest")
    by_variant_pos = Window.partitionBy(*_CONTEXT_HASH_COLUMNS, "rest", "place")
    return (
        variants.withColumn(
            "shorter", expr("min(if(place = 0, node, NULL))").over(by_variant)
        )
        .select(
            "node",
            coalesce("shorter", F.min("node").over(by_variant_pos)).alias("partner"),
        )
        .where("node != partner")
    )


def _windows(df: DataFrame) -> DataFrame:
    """Split each string into windows, once for its own length and once for that length plus one."""
    return (
        df.withColumn("own_length", length("text"))
        .selectExpr("*", "explode(array(own_length, own_length + 1)) AS span")
        .where("span > 0")
        .selectExpr("*", "CAST(ceil(sqrt(span)) AS INT) AS width")
        .selectExpr("*", "explode(sequence(0, span - 1, width)) AS before")
        .selectExpr("*", "greatest(span - before - width, 0) AS after")
        .selectExpr("*", "left(text, before) AS head", "right(text, after) AS tail")
        .selectExpr(
            "node",
            "own_length = span AS is_full",
            "xxhash64(span, head, tail) AS hash_a",
            "xxhash64(tail, head, span) AS hash_b",
            "substring(text, before + 1, own_length - before - after) AS inside",
        )
    )
