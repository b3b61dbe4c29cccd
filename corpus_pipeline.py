"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the dataset directory,
which contains the labels. Models are fitted on the stage's own input. Every stage except the last
preserves the input columns, and all stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tablemend.functions.names import make_unique_name
from tablemend.llm.duplicates.simhash import drop_near_duplicates
from tablemend.llm.filters.jobs import load_training_labels
from tablemend.llm.filters.language_references import fit_language_profiles
from tablemend.llm.filters.quality_rules import drop_low_quality
from tablemend.llm.filters.toxicity import drop_toxic, fit_toxicity_model
from tablemend.llm.privacy.personal_data import redact_personal_data
from tablemend.llm.privacy.span_model import fit_span_model
from tablemend.llm.tokens.jobs import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    vocabulary_path,
)
from tablemend.llm.tokens.packing import pack_documents
from tablemend.session import build_session
from tablemend.sources.folders import read_parquet
from tablemend.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or unusually distributed."""
    return drop_low_quality(docs, fit_language_profiles(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null text is treated as empty."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars`` where the text changed. No rows are dropped."""
    raw_col = make_unique_name(docs.columns, "given_text")
    redacted = redact_personal_data(
        docs.withColumn(raw_col, col("text")), fit_span_model(docs)
    )
    n_chars = when(col("text") != col(raw_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(raw_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into segments of 2048-token sequences. Null text is one token."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor only reruns its tasks from the current stage.
    """
    docs = read_parquet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack documents."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "result_dir", help="a new folder for the packed pieces, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.result_dir)


if __name__ == "__main__":
    main()
