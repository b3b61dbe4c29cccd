"""The near-duplicate jobs on a folder with ``documents.parquet`` or ``embeddings.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad

from tablemend.llm.duplicates.embeddings import cluster_embeddings
from tablemend.llm.duplicates.simhash import cluster_by_simhash
from tablemend.sources.folders import read_parquet


def near_duplicate_texts(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_parquet(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Cluster embeddings by cosine similarity and mark one per cluster as kept."""
    return cluster_embeddings(read_parquet(spark, data_dir, "embeddings"), min_cosine)
