"""Holdout splitting and sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tablemend.functions.names import ColumnLike, column
from tablemend.llm.columns import text_or_empty
from tablemend.sources.scratch import materialize

_FOLDS = 5


def is_held_out(document_id: ColumnLike) -> Column:
    """Return whether the id is in the 20% held out for evaluation. A null id returns false."""
    return (crc32(column(document_id).cast("string")) % _FOLDS).eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str, text_column: str
) -> DataFrame:
    """Return ``label`` and ``text`` for up to ``max_rows`` ids with the lowest ``draw`` values.

    ``labels`` must contain ``id_column`` and ``label``. Null ids and labels other than 0 and 1 are
    ignored. Conflicting labels for an id resolve to 1, and multiple texts resolve to the first in
    sort order. ``draw`` is a hash of the id, so the sample is deterministic.
    """
    valid_df = labels.select(
        column(id_column).alias("id"), col("label").try_cast("double")
    )
    valid_df = valid_df.where("id IS NOT NULL AND label IN (0, 1)")
    sample_df = valid_df.groupBy("id").agg(F.max("label").cast("int").alias("label"))
    sample_df = (
        sample_df.withColumn("draw", xxhash64("id"))
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    texts_df = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    grouped = texts_df.join(broadcast(sample_df), "id").groupBy("id", "draw", "label")
    return materialize(grouped.agg(F.min("text").alias("text")).drop("id"), "labelled")
