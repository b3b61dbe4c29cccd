"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

Based on Abbas et al., "SemDeDup", 2023. Each vector is assigned to several of its nearest cells,
so that similar vectors across a cell boundary are still compared. A pair is counted only in its
first shared cell.

Vectors within half the threshold angle of a centroid are all linked to each other. Links in such a
*clique* are counted without pairwise comparison, so dense near-duplicate clusters take linear time.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tablemend.functions.missing import null_to_zero
from tablemend.functions.names import column
from tablemend.functions.sampling import is_sampled
from tablemend.llm.arrays import flatten_lists, list_column
from tablemend.llm.columns import with_struct_fields
from tablemend.llm.duplicates.groups import union_components, with_component_ids
from tablemend.llm.duplicates.spherical_kmeans import (
    fit_centroids,
    find_nearest_cells,
    normalize_vectors,
)
from tablemend.llm.workers import sliced_udf
from tablemend.operators import salted
from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize

_CELLS_PER_SQRT_ROWS = 4
_SAMPLES_PER_CELL = 16

# Approximate maximum number of vector components per block. A task holds two blocks of a cell.
_BLOCK_COMPONENTS = 2_000_000
_MIN_BLOCK_ROWS = 256

# Number of rows on each side of a matrix multiplication.
_MATMUL_BATCH_ROWS = 1024

# Tighten the clique threshold by this margin, because centroids are single precision.
_ROUNDING_MARGIN = 1e-5


def cluster_embeddings(
    df: DataFrame,
    min_cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    probes: int = 4,
    sample_components: int = 16_000_000,
) -> DataFrame:
    """Cluster near duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors that share one of their ``probes`` nearest cells are linked if their cosine similarity,
    in double precision, is at least ``min_cosine``. The smallest id in each connected component is
    kept and used as its ``component_id``. Centroids are fitted on a sample of at most
    ``sample_components`` values, and every vector is indexed.

    Identical vectors are deduplicated first. Large cells are split into blocks, and block pairs are
    distributed across tasks. Each task returns only counts and a spanning forest, not all links.

    Null, empty and zero vectors, and those with null or non-finite values, are never linked. Nor
    are vectors of different dimensions. Duplicate rows count as separate vectors and get the same
    result. A null id is never the smallest, and is kept only if its component has no other id.
    Other columns are ignored, and empty input produces an empty result.
    """
    vector = column(vector_column)
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    input_df = df.select(
        column(id_column).alias("id"), when(is_valid, vector).alias("vector")
    )
    vectors = input_df.where("vector IS NOT NULL")
    dimension, count = _infer_dimension(vectors)
    sample = _sample_unit_vectors(vectors, count, dimension, sample_components)
    centroids = fit_centroids(
        sample, math.ceil(len(sample) / _SAMPLES_PER_CELL), min_cosine
    )
    probes = min(probes, len(centroids))
    members = materialize(
        _assign_cells(_build_nodes(vectors), centroids, probes, min_cosine), "cells"
    )

    target_rows = max(2 * count * probes // len(centroids), _MIN_BLOCK_ROWS)
    block_rows = min(target_rows, 1 + _BLOCK_COMPONENTS // dimension)
    links = materialize(_compare_within_cells(members, block_rows, min_cosine), "links")
    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    nodes = members.select("node", "copies", "first_id", "digest")
    components = with_component_ids(lookup(nodes, link_counts, ["node"], "left"), links)
    component_id = coalesce("component_id", "id")
    digests = input_df.select("id", _vector_digest().alias("digest"))
    return salted.lookup(digests, components, ["digest"], "left").select(
        col("id").alias(id_column),
        null_to_zero(col("copies") - 1 + null_to_zero("linked")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of ``vector``, used as the join key back to the input rows."""
    return struct(xxhash64("vector").alias("a"), xxhash64(lit(1), "vector").alias("b"))


def _infer_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension and its approximate distinct vector count, both >= 1."""
    counts = vectors.groupBy(size("vector").alias("dimension"))
    counts = counts.agg(approx_count_distinct(xxhash64("vector")).alias("count"))
    return counts.orderBy(desc("count"), "dimension").first() or (1, 1)


def _build_nodes(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors, adding a unique ``node`` id, a ``copies`` count and ``first_id``."""
    nodes = vectors.groupBy("vector")
    nodes = nodes.agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    return nodes.withColumns(
        {"node": monotonically_increasing_id(), "digest": _vector_digest()}
    )


def _compare_within_cells(
    members: DataFrame, block_rows: int, min_cosine: float
) -> DataFrame:
    """Return each ``node`` with its per-task ``linked`` row count and task-local ``root``."""
    members = members.drop("first_id", "digest")
    block_pair = least("block", "partner"), greatest("block", "partner")
    grouped = _assign_blocks(members, block_rows).groupBy(
        "cell", size("vector"), *block_pair
    )
    block_links = grouped.applyInArrow(
        lambda key, table: _compare_blocks(
            table, *(part.as_py() for part in key), min_cosine
        ),
        "node long, linked long, root long",
    )
    return block_links.union(_link_within_cliques(members))


def _assign_cells(
    nodes: DataFrame, centroids: np.ndarray, probes: int, min_cosine: float
) -> DataFrame:
    """Add each node's nearest ``cells`` and its ``clique`` (null if it has none)."""
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)
    dimension = centroids.shape[1]
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN

    def assign_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_vectors(vectors, dimension)
        cells = find_nearest_cells(unit_vectors, broadcast_centroids.value, probes)
        cosines = np.einsum(
            "rd,rcd->rc", unit_vectors, broadcast_centroids.value[cells]
        )
        matches_dimension = np.diff(flatten_lists(vectors)[1]) == dimension
        has_no_clique = ~matches_dimension | (cosines.max(axis=1) < half_angle_cosine)
        clique = pa.array(
            cells[np.arange(len(cells)), cosines.argmax(axis=1)], mask=has_no_clique
        )
        cell_lists = list_column(cells.ravel(), np.arange(len(cells) + 1) * probes)
        return pa.StructArray.from_arrays([cell_lists, clique], ["cells", "clique"])

    assign_udf = sliced_udf(
        nodes.sparkSession, assign_batch, "cells array<int>, clique int"
    )
    return with_struct_fields(nodes, assign_udf("vector"))


def _link_within_cliques(members: DataFrame) -> DataFrame:
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    joined = members.join(broadcast(cliques), "clique")
    return joined.selectExpr("node", "size - copies AS linked", "root")


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign each member a ``block`` per ``cell``, with one row per ``partner`` block to compare.

    The largest clique in a cell gets dedicated blocks, which are not compared with each other. The
    broadcast block layout has one row per centroid.
    """
    members = members.withColumn("cell", explode("cells"))
    clique_counts = members.groupBy("cell", "clique").count()
    largest_clique = expr(
        "max(struct(count, clique)) FILTER (WHERE clique IS NOT NULL) AS crowd"
    )
    layouts = clique_counts.groupBy("cell").agg(
        F.sum("count").alias("size"), largest_clique
    )
    layouts = layouts.withColumn(
        "crowd", when(col("crowd.count") > block_rows, col("crowd"))
    )
    layouts = layouts.selectExpr(
        "cell",
        "crowd.clique AS crowd",
        f"ceil(coalesce(crowd.count, 0) / {block_rows}) AS crowded",
        f"greatest(ceil((size - coalesce(crowd.count, 0)) / {block_rows}), 1) AS plain",
    )
    return members.join(broadcast(layouts), "cell").selectExpr(
        *members.columns,
        "if(clique = crowd, plain + pmod(hash(node), crowded), pmod(hash(node), plain)) AS block",
        "explode(sequence(0, plain + if(clique = crowd, 0, crowded) - 1)) AS partner",
    )


def _sample_unit_vectors(
    vectors: DataFrame, count: int, dimension: int, sample_components: int
) -> np.ndarray:
    """Sample and normalize distinct vectors in random order; default to the first basis vector."""
    target_size = _SAMPLES_PER_CELL * _CELLS_PER_SQRT_ROWS * math.isqrt(count)
    sample_size = max(min(target_size, sample_components // dimension), 1)
    candidates = vectors.where(size("vector") == dimension).select(
        "vector", _vector_digest().alias("digest")
    )
    oversampled = candidates.where(
        is_sampled(min((2 * sample_size + 100) / count, 1), "digest")
    ).distinct()
    sample = (
        oversampled.orderBy("digest")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return normalize_vectors(sample, dimension) if len(sample) else np.eye(1, dimension)


def _compare_blocks(
    table: pa.Table,
    cell: int,
    dimension: int,
    low_block: int,
    high_block: int,
    min_cosine: float,
) -> pa.Table:
    nodes, copies, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = normalize_vectors(table["vector"].combine_chunks(), dimension)
    cells = (
        flatten_lists(table["cells"].combine_chunks())[0]
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    earlier_cells = np.where(cells < cell, cells, -1)
    cliques = table["clique"].cast(pa.float64()).fill_null(math.nan).to_numpy()

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    block_batches = map(partial(_batch_block_rows, blocks), (low_block, high_block))
    for left, right in product(*block_batches):
        if low_block == high_block and left[0] > right[0]:
            continue
        is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        is_match &= cliques[left, None] != cliques[right]
        i, j = np.nonzero(np.triu(is_match, 1) if left[0] == right[0] else is_match)
        src, dst = left[i], right[j]
        is_new = (earlier_cells[src][:, :, None] != cells[dst][:, None, :]).all(
            axis=(1, 2)
        )
        src, dst = src[is_new], dst[is_new]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        union_components(roots, src, dst)
    return pa.table(
        {"node": nodes, "linked": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _batch_block_rows(blocks: np.ndarray, block: int) -> list[np.ndarray]:
    indices = np.flatnonzero(blocks == block)
    return [
        indices[start : start + _MATMUL_BATCH_ROWS]
        for start in range(0, len(indices), _MATMUL_BATCH_ROWS)
    ]
