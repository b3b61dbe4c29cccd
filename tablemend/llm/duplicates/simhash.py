"""Near-duplicate detection with SimHash (Charikar, 2002) and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablemend.functions.names import column, make_unique_name
from tablemend.llm.arrays import flatten_lists, offsets_to_row_indices, slices
from tablemend.llm.columns import index_range, let, shingle, text_or_empty, split_words
from tablemend.llm.duplicates.gray_index import link_fingerprints
from tablemend.llm.duplicates.groups import with_component_ids
from tablemend.llm.workers import prepare_workers
from tablemend.operators import salted
from tablemend.sources.scratch import materialize

_HASHES_PER_SLICE = 500_000

_BITS_OF_BYTES = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its cluster).

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's
    shingles, counting repeats. Only A to Z are lowercased, and a text shorter than
    ``shingle_words`` forms a single shingle. Texts are linked if the Hamming distance between their
    fingerprints is at most ``max_distance``. The search is exact, and clusters are the connected
    components. Texts are read once and never shuffled. Fingerprints are deduplicated before the
    search, so exact duplicates add no search cost.

    A text without words, including null, has fingerprint 0 and is linked like any other.
    Duplicate rows are preserved. Null ids are ignored when taking the minimum, so a cluster with
    only null ids has a null ``component_id``. Other columns are ignored, and empty input returns
    an empty result.
    """
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    fingerprints = materialize(
        _compute_fingerprints(texts, shingle_words), "fingerprints"
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id")), "nodes"
    )
    forests = link_fingerprints(nodes.selectExpr("node AS fingerprint"), max_distance)
    return salted.lookup(
        fingerprints, with_component_ids(nodes, forests), ["node"]
    ).select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, preserving all columns.

    Keeps a single row with the smallest id, even if ids or whole rows are duplicated. Unlike in
    ``cluster_by_simhash``, null ids sort first.
    """
    key = make_unique_name(docs.columns, "identity")
    docs = docs.withColumn(
        key, struct(column(id_column), xxhash64(column(text_column)))
    )
    # Materialized fields are nullable. Cast now, as an implicit cast in the join adds a shuffle.
    docs = docs.withColumn(key, col(key).cast(docs.schema[key].dataType.toNullable()))
    clusters = cluster_by_simhash(docs, shingle_words, max_distance, key, text_column)
    canonical_keys = (
        clusters.where(col(key) == col("component_id")).select(key).distinct()
    )
    # The key is unique on both sides, so the join has no skew and reuses the deduplication shuffle.
    return docs.dropDuplicates([key]).join(canonical_keys, key).drop(key)


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``id`` with its fingerprint as ``node``. Spark hashes; NumPy counts the bits."""

    def hash_shingles(words: Column) -> Column:
        count = greatest(size(words) - shingle_words + 1, least(size(words), lit(1)))
        return transform(
            index_range(count), lambda i: xxhash64(shingle(words, i, shingle_words))
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["node"], _HASHES_PER_SLICE):
                yield batch[rows].set_column(
                    1, "node", _majority_bits(batch["node"][rows])
                )

    prepare_workers(texts.sparkSession)
    words = split_words(translate("text", ascii_uppercase, ascii_lowercase))
    hashed = texts.select("id", let(words, hash_shingles).alias("node"))
    return hashed.mapInArrow(
        fingerprint_batches, StructType([texts.schema["id"]]).add("node", "long")
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes, offsets = flatten_lists(hash_lists)
    bin_offsets = offsets_to_row_indices(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(hash_lists)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTES
        for byte in hashes.to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view(np.int64))
