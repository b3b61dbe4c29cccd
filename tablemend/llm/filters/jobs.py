"""The filtering jobs on a folder that holds ``documents.parquet`` and ``labels.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablemend.llm.filters.language_references import fit_language_profiles
from tablemend.llm.filters.quality_classifier import fit_quality_model, score_quality
from tablemend.llm.filters.quality_rules import evaluate_quality
from tablemend.llm.filters.toxicity import fit_toxicity_model, score_toxicity
from tablemend.llm.filters.training import is_held_out
from tablemend.sources.folders import read_parquet


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using language profiles fitted on the corpus."""
    docs = read_parquet(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs.select("doc_id", "text", "lang"), fit_language_profiles(docs)
    )
    return evaluated.drop("text", "lang")


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the documents from training."""
    docs = read_parquet(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality, holding out 20% of the documents from training."""
    docs = read_parquet(spark, data_dir, "documents")
    model = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), threshold)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_column`` (as ``label``), excluding held-out documents."""
    labels = read_parquet(spark, data_dir, "labels").where(~is_held_out("doc_id"))
    return labels.select("doc_id", col(label_column).alias("label"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted
    )
