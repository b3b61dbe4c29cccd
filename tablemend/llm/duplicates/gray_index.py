"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical Gray-order index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015. Fingerprints that are close in Gray order share many bits. Each node covers a
contiguous range and stores their common bits as two masks: bits that are always 1 (``ones``) and
always 0 (``zeros``). Masks only gain bits at lower levels, so the distance between two nodes is a
lower bound for their descendants. Once it exceeds the threshold, all descendant pairs are pruned.

Fingerprints within distance d match on at least one of d + 1 bit blocks. Each fingerprint is
therefore indexed once per block, with that block rotated to the leading bits (``lead``). Node pairs
whose ``lead`` ranges do not overlap are also pruned. Neither rule causes false negatives.

Spark traverses the upper levels down to pairs of fixed-size segments, and each pair is then
searched within a task. Dense clusters of similar fingerprints simply span more segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, expr, spark_partition_id, struct

from tablemend.llm.arrays import list_column
from tablemend.llm.duplicates.groups import union_components
from tablemend.llm.workers import prepare_workers
from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize

_UPPER_FAN_OUT = 32

_SEGMENT_COLUMNS = """
    partition int, number long, leads array<long>, fingerprints array<long>,
    first_lead long, last_lead long, ones long, zeros long
"""


class _Nodes(NamedTuple):
    first_lead: np.ndarray
    last_lead: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def leaves(cls, leads: pa.Array, fingerprints: pa.Array) -> _Nodes:
        bits = fingerprints.to_numpy()
        return cls(leads.to_numpy(), leads.to_numpy(), bits, ~bits)

    def parents(self, fan_out: int) -> _Nodes:
        starts = np.arange(0, len(self.ones), fan_out)
        reducers = np.minimum, np.maximum, np.bitwise_and, np.bitwise_and
        return _Nodes(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def at(self, indices: np.ndarray) -> _Nodes:
        return _Nodes(*(field[indices] for field in self))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, segment_rows: int = 2048
) -> DataFrame:
    """Return ``node`` to ``root`` edges that connect fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs. The input must
    be unique on ``fingerprint``. The components do not depend on ``segment_rows``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    prepare_workers(fingerprints.sparkSession)
    sorted_entries = _sort_by_gray_code(fingerprints, max_distance).withColumn(
        "partition", spark_partition_id()
    )
    segments = sorted_entries.mapInArrow(
        partial(_split_into_segments, size=segment_rows), _SEGMENT_COLUMNS
    )
    segments = materialize(segments, "segments")

    max_partition, max_segment = segments.agg(
        F.max("partition"), F.max("number")
    ).first()
    stride = (max_segment or 0) + 1
    segments = segments.withColumn(
        "node", col("partition").cast("long") * stride + col("number")
    )
    pairs = _find_candidate_segment_pairs(
        segments, ((max_partition or 0) + 1) * stride, max_distance
    )
    for side in ("one", "other"):
        members = segments.select(
            "node", struct("leads", "fingerprints").alias(f"{side}_members")
        )
        pairs = lookup(pairs, members, {side: "node"})
    return pairs.mapInArrow(
        partial(_link_segments, max_distance=max_distance), "node long, root long"
    )


def _sort_by_gray_code(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    block_bits = min(64 // (max_distance + 1), 32)
    entries = fingerprints.selectExpr(
        "fingerprint", f"explode(sequence(0L, {max_distance})) AS block"
    )
    rotation = f"int(block * {block_bits})"
    entries = entries.withColumn(
        "rank", expr(f"(fingerprint << {rotation}) | (fingerprint >>> -{rotation})")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn("rank", expr(f"rank ^ (rank >>> {shift})"))
    entries = entries.withColumn(
        "lead", expr(f"(block << {block_bits}) | (rank >>> {64 - block_bits})")
    )
    sorted_entries = entries.repartitionByRange("lead", "rank").sortWithinPartitions(
        "lead", "rank"
    )
    return sorted_entries.select("lead", "fingerprint")


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    next_segment = 0
    for batch in batches:
        offsets = np.append(np.arange(0, len(batch), size), len(batch))
        segment_count = len(offsets) - 1
        columns = {
            "partition": batch["partition"][:segment_count],
            "number": next_segment + np.arange(segment_count),
            "leads": list_column(batch["lead"], offsets),
            "fingerprints": list_column(batch["fingerprint"], offsets),
        }
        summaries = _Nodes.leaves(batch["lead"], batch["fingerprint"]).parents(size)
        yield pa.record_batch(columns | summaries._asdict())
        next_segment += segment_count


def _find_candidate_segment_pairs(
    segments: DataFrame, node_count: int, max_distance: int
) -> DataFrame:
    """Return the segment pairs (``one``, ``other``) that remain after pruning the upper levels."""
    parent = expr(f"node DIV {_UPPER_FAN_OUT}")
    levels = [segments.select("node", *_Nodes._fields)]
    while _UPPER_FAN_OUT ** len(levels) < node_count:
        reducers = zip((F.min, F.max, bit_and, bit_and), _Nodes._fields)
        aggregations = [reducer(field).alias(field) for reducer, field in reducers]
        levels.append(levels[-1].groupBy(parent.alias("node")).agg(*aggregations))

    pairs = levels[-1].select(parent.alias("one"), parent.alias("other")).distinct()
    for nodes in reversed(levels):
        for side, child_alias in (("one", "a"), ("other", "b")):
            children = nodes.select(
                parent.alias("parent"), struct("*").alias(child_alias)
            )
            pairs = lookup(pairs, children, {side: "parent"})
        pairs = pairs.where(
            "a.node <= b.node AND b.first_lead <= a.last_lead"
            f" AND bit_count((a.ones & b.zeros) | (a.zeros & b.ones)) <= {max_distance}"
        ).selectExpr("a.node AS one", "b.node AS other")
    return pairs


def _link_segments(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment_pair in zip(batch["one_members"], batch["other_members"]):
            left, right = (
                _Nodes.leaves(s["leads"].values, s["fingerprints"].values)
                for s in segment_pair
            )
            left_idx, right_idx = _find_candidate_leaves(left, right, max_distance)
            edges = np.stack([left.ones[left_idx], right.ones[right_idx]])
            nodes, indices = np.unique(
                edges[:, edges[0] != edges[1]], return_inverse=True
            )
            roots = np.arange(len(nodes))
            union_components(roots, *indices.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _find_candidate_leaves(
    left: _Nodes, right: _Nodes, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return left and right indices of candidate node pairs, recursively pruning parents first."""
    if len(left.ones) == len(right.ones) == 1:
        left_parents = right_parents = np.zeros(1, np.int32)
    else:
        left_parents, right_parents = _find_candidate_leaves(
            left.parents(2), right.parents(2), max_distance
        )
    candidates = []
    for i, j in (
        (2 * left_parents + di, 2 * right_parents + dj)
        for di in (0, 1)
        for dj in (0, 1)
    ):
        pairs = np.stack([i, j])[:, (i < len(left.ones)) & (j < len(right.ones))]
        a, b = left.at(pairs[0]), right.at(pairs[1])
        min_distances = np.bitwise_count(
            (a.ones & b.zeros | a.zeros & b.ones).view(np.uint64)
        )
        leads_overlap = (a.first_lead <= b.last_lead) & (b.first_lead <= a.last_lead)
        candidates.append(pairs[:, leads_overlap & (min_distances <= max_distance)])
    return tuple(np.hstack(candidates))
