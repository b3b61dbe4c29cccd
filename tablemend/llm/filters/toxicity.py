"""Toxicity scoring with weak supervision, based on Ratner et al., "Snorkel", 2017.

Many cheap labeling functions vote on every text. A generative label model estimates their
accuracies and correlations, and its posteriors are the soft labels for a linear classifier. Human
labels are optional: they induce extra lexicons and anchor the label model's toxic class.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tablemend.functions.sampling import is_sampled
from tablemend.llm.arrays import binary_column, flatten_bytes
from tablemend.llm.columns import text_or_empty
from tablemend.llm.filters.label_model import LabelModel
from tablemend.llm.filters.lexicons import GENERAL_LEXICONS, induce_lexicons
from tablemend.llm.filters.training import sample_labelled_documents
from tablemend.llm.filters.voters import LabelingFunctions
from tablemend.llm.linear import fit_logistic, sigmoid
from tablemend.llm.workers import sliced_udf

_RIDGE = 0.5

# Prior for the intercept. It is negative because most texts are not toxic.
_PRIOR_LOGIT = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the fitted label model and the classifier weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score(self, spark: SparkSession, text_column: str) -> Column:
        """Return a column with the probability that the text is toxic."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.voters.examine(texts)[1] @ self.weights))

        return sliced_udf(spark, predict_proba, "double")(text_or_empty(text_column))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = GENERAL_LEXICONS,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_sample_rows: int = 20_000,
    max_terms: int = 500,
) -> ToxicityModel:
    """Fit the label model to the votes on all texts, then fit the classifier to its posteriors.

    ``max_sample_rows`` caps both the classifier's training set and the sample from
    ``training.sample_labelled_documents``, which adds up to ``max_terms`` terms to ``lexicons``.
    Features come from the text only. If ``labels`` is empty, only the given lexicons and the
    patterns vote. If ``docs`` is empty, the model classifies nothing as toxic.
    """
    labelled_df = sample_labelled_documents(
        docs, labels, max_sample_rows, id_column, text_column
    )
    lfs = LabelingFunctions({**lexicons, **induce_lexicons(labelled_df, max_terms)})
    texts_df = docs.select(text_or_empty(text_column).alias("text"))

    combined_df = texts_df.unionByName(
        labelled_df.drop("draw"), allowMissingColumns=True
    )
    votes_udf = sliced_udf(
        docs.sparkSession,
        lambda batch: _serialize_matrix(lfs.examine(batch)[0]),
        "binary",
    )
    patterns = combined_df.select("label", votes_udf("text").alias("votes")).groupBy(
        "label", "votes"
    )
    patterns = (
        patterns.count()
        .toArrow()
        .sort_by([("label", "ascending"), ("votes", "ascending")])
    )
    label_model = _fit_label_model(lfs, patterns)

    fraction = min(max_sample_rows / max(texts_df.count(), 1), 1)
    sample_df = texts_df.where(is_sampled(fraction, "text"))
    weights = _fit_classifier(sample_df, lfs, label_model, max_sample_rows)
    return ToxicityModel(lfs, label_model, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, without a shuffle.

    A null or empty text is scored like any text on which no labeling function fires. Duplicate
    rows and other columns are preserved; an existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", model.score(docs.sparkSession, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``. The schema is unchanged."""
    return docs.where(model.score(docs.sparkSession, text_column) < threshold)


def _fit_label_model(lfs: LabelingFunctions, patterns: pa.Table) -> LabelModel:
    """Fit the label model to ``patterns``, the row counts per label and vote combination.

    The size of that table is bounded for a given number of labeling functions.
    """
    votes = _deserialize_matrix(patterns["votes"], np.uint8, len(lfs.names))
    counts = patterns["count"].to_numpy().astype(float)
    has_label = patterns["label"].is_valid().to_numpy()
    is_dense = votes[:, [name.startswith("dense ") for name in lfs.names]].any(axis=1)
    seed_labels = np.where(
        has_label, patterns["label"].fill_null(0).to_numpy(), is_dense
    ).astype(float)
    if has_label.any():
        # Give labelled and unlabelled rows equal total weight so a large corpus cannot dominate.
        counts[~has_label] *= counts[has_label].sum() / counts[~has_label].sum()
        return LabelModel.fit(votes, counts, seed_labels, has_label)
    # With no human labels to identify the toxic class, use the seed labels as pseudo-labels.
    indices = np.tile(np.arange(len(votes)), 2)
    has_label = np.repeat([False, True], len(votes))
    return LabelModel.fit(
        votes[indices], counts[indices], seed_labels[indices], has_label
    )


def _fit_classifier(
    sample_df: DataFrame, lfs: LabelingFunctions, label_model: LabelModel, max_rows: int
) -> np.ndarray:
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            map(_serialize_matrix, lfs.examine(texts)), ["votes", "features"]
        )

    featurized = sliced_udf(
        sample_df.sparkSession, featurize, "votes binary, features binary"
    )("text")
    rows = (
        sample_df.select(featurized.alias("row"))
        .groupBy("row.votes", "row.features")
        .count()
    )
    rows = rows.orderBy(xxhash64("features")).limit(max_rows).toArrow()

    prior = np.zeros(lfs.examine(pa.array([""]))[1].shape[1])
    prior[0] = _PRIOR_LOGIT
    posteriors = label_model.posterior(
        _deserialize_matrix(rows["votes"], np.uint8, len(lfs.names))
    )
    features = _deserialize_matrix(rows["features"], np.float32, len(prior)).astype(
        float
    )
    return fit_logistic(features, posteriors, rows["count"].to_numpy(), prior, _RIDGE)


def _serialize_matrix(matrix: np.ndarray) -> pa.Array:
    return binary_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _deserialize_matrix(
    rows: pa.ChunkedArray, dtype: type, num_columns: int
) -> np.ndarray:
    return flatten_bytes(rows.combine_chunks())[0].view(dtype).reshape(-1, num_columns)
