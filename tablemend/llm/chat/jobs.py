"""The chat job on a folder that holds ``conversations.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws, transform

from tablemend.llm.chat.rendering import format_chats
from tablemend.sources.folders import read_parquet


def rendered_chats(
    spark: SparkSession, data_dir: str, turns_per_part: int = 1000
) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and earlier snapshots.

    Assistant turn spans are formatted as comma-separated ``start:end`` pairs.
    """
    turns = read_parquet(spark, data_dir, "conversations")
    spans = transform(
        "learned_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    chats = format_chats(turns, turns_per_part=turns_per_part)
    return chats.withColumn("learned_spans", array_join(spans, ","))
