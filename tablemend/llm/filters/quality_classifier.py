"""A text quality classifier that learns attention over passages from document-level labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tablemend.llm.arrays import binary_column, flatten_bytes, list_column
from tablemend.llm.columns import text_or_empty, with_struct_fields
from tablemend.llm.filters.gated_attention import GatedAttentionModel
from tablemend.llm.filters.passages import NUM_FEATURES, extract_passage_features
from tablemend.llm.filters.training import sample_labelled_documents
from tablemend.llm.workers import MEGABYTE, sliced_udf

_PASSAGE_BYTES = NUM_FEATURES * np.dtype(np.float32).itemsize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_sample_rows: int = 10_000,
    max_sample_bytes: int = 64 * MEGABYTE,
) -> GatedAttentionModel:
    """Train a quality model on a sample of labelled documents.

    See ``training.sample_labelled_documents`` for how label edge cases are handled. The sample
    contains at most ``max_sample_rows`` untruncated texts, totalling at most ``max_sample_bytes``.
    Text is the only model input. With no labelled texts, the model scores everything 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels, max_sample_rows, id_column, text_column
    )
    sample = sample.withColumn("size", octet_length("text"))
    sample = sample.where(col("size") <= max_sample_bytes)
    sizes = sample.select("draw", "size").toArrow().sort_by("draw")
    over_budget = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() > max_sample_bytes
    ]
    if len(over_budget):
        sample = sample.where(col("draw") < over_budget.item(0))

    features = sliced_udf(docs.sparkSession, _serialize_passage_features, "binary")(
        "text"
    )
    bags = (
        sample.select("draw", "label", features.alias("passages"))
        .toArrow()
        .sort_by("draw")
    )
    data, offsets = flatten_bytes(bags["passages"].combine_chunks())
    passages = data.view(np.float32).reshape(-1, NUM_FEATURES)
    return GatedAttentionModel.fit(
        passages, offsets // _PASSAGE_BYTES, bags["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: GatedAttentionModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``attention`` (the weight of each passage).

    All passages are used regardless of text length, and no shuffle is needed. A null or empty text
    is scored as one empty passage. Existing ``score`` and ``attention`` columns are overwritten;
    all other columns and duplicate rows are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        passages, offsets = extract_passage_features(texts)
        activations = model.apply(passages, offsets)
        fields = [activations.scores, list_column(activations.attention, offsets)]
        return pa.StructArray.from_arrays(fields, ["score", "attention"])

    score_udf = sliced_udf(
        docs.sparkSession, score_batch, "score double, attention array<double>"
    )
    return with_struct_fields(docs, score_udf(text_or_empty(text_column)))


def _serialize_passage_features(texts: pa.Array) -> pa.Array:
    passages, offsets = extract_passage_features(texts)
    return binary_column(passages.ravel(), offsets * NUM_FEATURES)
