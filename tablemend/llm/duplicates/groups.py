"""Connected components: tasks reduce their edges to spanning forests, which Spark then merges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tablemend.operators.components import connected_components
from tablemend.operators.joins import lookup


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place; ``roots`` maps each node to its tree's minimum."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    Each row of ``edges`` links a ``node`` to a ``root``.
    """
    labelled = lookup(
        nodes, connected_components(edges, "node", "root"), ["node"], "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(labelled, component_ids, ["component"]).drop("component", "first_id")
