"""Deterministic hash-based sampling by row key, reproducible across runs and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

from tablemend.functions.names import ColumnLike, column

_HASH_RANGE = 2**64


def is_sampled(fraction: float, *key_cols: ColumnLike, seed: int = 0) -> Column:
    """Return true for about ``fraction`` of all keys. Rows sharing a key are sampled together."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    scaled_hash = xxhash64(lit(seed), *map(column, key_cols)) / float(_HASH_RANGE) + 0.5
    return scaled_hash <= fraction
