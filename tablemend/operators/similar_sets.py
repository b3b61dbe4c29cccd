"""An exact Jaccard similarity self-join over sets stored as one row per member.

Identical sets are deduplicated first. Candidate pairs must then share one of their rarest elements
(prefix and positional filters: Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008) and have nearly equal bitmaps (Sandes et al., "Bitmap Filter", 2020). Frequent
elements sort last, outside the prefix, and so generate no candidates. Sets are never collected
into a single row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, xxhash64

from tablemend.operators.components import connected_components
from tablemend.operators.joins import lookup, tiled_join
from tablemend.operators.sequences import OrderedGroups, sum_before
from tablemend.sources.scratch import materialize

_BITMAP = [f"bits_{i}" for i in range(4)]
_DIGEST = ["size", "digest_a", "digest_b"]


def similar_sets(
    members: DataFrame,
    set_id_col: str,
    element_col: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    Sets smaller than ``min_size`` are ignored. ``members`` must have no duplicates or nulls.
    Output columns: ``set_a`` and ``set_b`` (with ``set_a < set_b``), the number of ``shared``
    elements, and ``similarity``.
    """
    sets, similar_pairs = _find_similar_representatives(
        members, set_id_col, element_col, threshold, min_size
    )
    identical_pairs = sets.where("set = original AND copies > 1").selectExpr(
        "set AS original_a", "set AS original_b", "2 * size AS sizes", "size AS shared"
    )
    return _expand_duplicate_sets(
        similar_pairs.unionByName(identical_pairs), sets
    ).selectExpr(
        "least(one, other) AS set_a",
        "greatest(one, other) AS set_b",
        "shared",
        "shared / (sizes - shared) AS similarity",
    )


def cluster_similar_sets(
    members: DataFrame,
    set_id_col: str,
    element_col: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Find the connected components of ``similar_sets`` without pairing identical sets.

    Returns one row per ``set`` of at least ``min_size`` elements, with its ``size``, the lowest ID
    among identical sets as ``original``, and the lowest ID in its cluster as ``group``.
    """
    sets, similar_pairs = _find_similar_representatives(
        members, set_id_col, element_col, threshold, min_size
    )
    components = connected_components(similar_pairs, "original_a", "original_b")
    return lookup(sets, components, {"original": "node"}, "left").select(
        "set", "size", "original", coalesce("component", "original").alias("group")
    )


def _find_similar_representatives(
    members: DataFrame,
    set_id_col: str,
    element_col: str,
    threshold: float,
    min_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return per-set statistics and the similar pairs of representative sets.

    Each group of identical sets is represented by the set with the lowest ID.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    # Use integer arithmetic so rounding cannot drop pairs that are exactly at the threshold.
    min_similarity = Fraction(str(threshold))
    members = members.select(
        col(set_id_col).alias("set"), col(element_col).alias("element")
    )
    members = materialize(members, "members")
    sets = materialize(_describe_sets(members, min_size), "sets")

    candidates = _generate_candidate_pairs(
        _build_prefixes(members, sets.where("set = original"), min_similarity),
        min_similarity,
    )
    overlaps = lookup(candidates, members, {"original_a": "set"})
    overlaps = lookup(
        overlaps, members, {"original_b": "set", "element": "element"}, "left_semi"
    )
    pairs = overlaps.groupBy("original_a", "original_b", "sizes").agg(
        count("*").alias("shared")
    )
    return sets, pairs.where(_meets_threshold("shared", "sizes", min_similarity))


def _meets_threshold(overlap: str, size_sum: str, min_similarity: Fraction) -> str:
    """Build a SQL predicate for the Jaccard threshold from two sets' overlap and summed sizes."""
    return f"({overlap}) * {min_similarity.denominator + min_similarity.numerator} >= ({size_sum}) * {min_similarity.numerator}"


def _describe_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's size, bitmap, representative ID and number of identical sets."""
    bit_mask = "shiftleft(1L, CAST(hash & 63 AS INT))"
    word_index = f"pmod(shiftright(hash, 6), {len(_BITMAP)})"
    sets = (
        members.withColumn("hash", xxhash64("element"))
        .groupBy("set")
        .agg(
            count("*").alias("size"),
            expr("bit_xor(hash) AS digest_a"),
            expr("bit_xor(xxhash64(hash, element)) AS digest_b"),
            *(
                expr(f"bit_xor(if({word_index} = {i}, {bit_mask}, 0)) AS {name}")
                for i, name in enumerate(_BITMAP)
            ),
        )
        .where(col("size") >= min_size)
    )
    representatives = sets.groupBy(*_DIGEST).agg(
        F.min("set").alias("original"), count("*").alias("copies")
    )
    return lookup(sets, representatives, _DIGEST).select(
        "set", "size", *_BITMAP, "original", "copies"
    )


def _build_prefixes(
    members: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Build each set's prefix: enough of its rarest elements that any similar set contains one."""
    members = lookup(members, sets.select("set", "size"), ["set"])
    frequencies = members.groupBy("element").agg(count("*").alias("frequency"))
    by_frequency = OrderedGroups.of(
        lookup(members, frequencies, ["element"]), ["set"], ["frequency", "element"]
    )
    prefixes = (
        by_frequency.scan(rarer=sum_before(lit(1)))
        .rows.selectExpr(
            "set", "element", "frequency", "size", "size - rarer AS remaining"
        )
        .where(
            f"frequency > 1 AND remaining * {min_similarity.denominator} >= size * {min_similarity.numerator}"
        )
    )
    return materialize(
        lookup(prefixes, sets.select("set", *_BITMAP), ["set"]), "prefixes"
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the pairs that pass all filters, with set ``a`` no larger than set ``b``."""
    set_struct = struct("size", "set", "remaining", *_BITMAP)
    # Only prefixes are joined, so count those: even an element in every set is in few prefixes.
    prefix_counts = (
        prefixes.groupBy("element").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    prefixes = lookup(prefixes, prefix_counts, ["element"])
    index_prefixes = prefixes.where(
        _meets_threshold("remaining", "2 * size", min_similarity)
    )
    pairs = tiled_join(
        prefixes.select("element", "crowd", set_struct.alias("b")),
        index_prefixes.select("element", "crowd", set_struct.alias("a")),
        key="element",
        group_size="crowd",
    )
    size_sum = "a.size + b.size"
    hamming_distance = " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP)
    max_overlap = (
        f"least(a.remaining, b.remaining, ({size_sum} - ({hamming_distance})) DIV 2)"
    )
    return (
        pairs.where("(a.size, a.set) < (b.size, b.set)")
        .where(_meets_threshold(max_overlap, size_sum, min_similarity))
        .selectExpr(
            "a.set AS original_a", "b.set AS original_b", f"{size_sum} AS sizes"
        )
        .distinct()
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all (``one``, ``other``) set pairs they represent."""
    copy_counts = sets.where("set = original").selectExpr(
        "original AS original_b", "copies"
    )
    left_sets = sets.selectExpr("original AS original_a", "set AS one")
    right_sets = sets.selectExpr("original AS original_b", "copies", "set AS other")
    left_expanded = lookup(
        left_sets, lookup(pairs, copy_counts, ["original_b"]), ["original_a"]
    )
    expanded = tiled_join(
        left_expanded, right_sets, key="original_b", group_size="copies"
    )
    return expanded.where("original_a != original_b OR one < other")
