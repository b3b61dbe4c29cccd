"""Tests for weakly supervised toxicity detection. All abusive text is synthetic."""

import numpy as np
import pytest

from tablemend.llm.filters.jobs import toxicity_scores
from tablemend.llm.filters.label_model import LabelModel
from tablemend.llm.filters.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tablemend.sources.folders import read_parquet
from tablemend.sources.literals import create_literal_df
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    abusive,
    collect_ordered_by_id,
    documents,
    junk,
    prose,
)
from tests.support.tables import collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a half-labelled corpus, a third of which is duplicates of one toxic text."""
    toxic = [n % 7 == 0 or n >= 400 for n in range(600)]
    texts = [
        abusive(min(n, 400)) if is_toxic else prose(n)
        for n, is_toxic in enumerate(toxic)
    ]
    labels = create_literal_df(
        spark, [(n, int(toxic[n])) for n in range(0, 600, 2)], LABEL_SCHEMA
    )
    return fit_toxicity_model(documents(spark, texts), labels)


def test_label_model_estimates_accuracies_and_downweights_correlated_voters():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.85, 0.8, 0.85, 0.6])
    labels = rng.random(50_000) < 0.3
    votes = labels[:, None] ^ (rng.random((50_000, 5)) > accuracies)
    votes = np.hstack(
        [votes, votes[:, [4] * 4] ^ (rng.random((50_000, 4)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(
        patterns, counts, patterns.mean(axis=1), np.zeros(len(counts), bool)
    )

    assert label_model.accuracies[:5] == pytest.approx(accuracies, abs=0.05)
    assert (
        label_model.correlations[4, 5] > 0.9
        and abs(label_model.correlations[0, 4]) < 0.1
    )
    assert np.mean((label_model.posterior(votes) > 0.5) == labels) > 0.93
    assert np.mean((votes.mean(axis=1) > 0.5) == labels) < 0.7


def test_induced_lexicons_contain_only_toxic_terms_despite_duplicate_texts(model):
    induced_terms = [
        term
        for name, terms in model.voters.lexicons.items()
        if " " in name
        for term in terms
    ]
    assert "zrok*" in induced_terms and all(
        term.startswith("zrok") for term in induced_terms
    )


def test_classifies_unseen_texts_and_stem_variants(spark, model):
    clean = [
        *map(prose, range(1000, 1020)),
        *map(junk, range(4)),
        *EDGE_CASE_TEXTS,
        prose(0, 200_000),
    ]
    toxic = [
        *map(abusive, range(1000, 1020)),
        abusive(1, ["Zrokelei,"]),
        abusive(2) * 1000,
    ]
    scores = collect_ordered_by_id(
        score_toxicity(documents(spark, clean + toxic), model), "score"
    )
    assert [score >= 0.5 for score in scores] == [False] * len(clean) + [True] * len(
        toxic
    )
    assert all(0 <= score <= 1 for score in scores)


def test_classifier_trains_from_general_lexicons_without_labels(spark):
    toxic_terms = ["idiot", "moron", "pathetic", "worthless", "bastard"]
    docs = documents(
        spark, [prose(n) if n % 8 else abusive(n, toxic_terms) for n in range(200)]
    )
    lexicon_model = fit_toxicity_model(docs, create_literal_df(spark, [], LABEL_SCHEMA))
    assert collect_ordered_by_id(drop_toxic(docs, lexicon_model), "doc_id") == [
        n for n in range(200) if n % 8
    ]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, model):
    docs = create_literal_df(
        spark, [(None, None)] * 2 + [(1, abusive(1))], "doc_id long, text string"
    )
    docs = support.add_placeholder_columns(docs, "score label votes")
    assert (
        collect_sorted_tuples(drop_toxic(docs, model))
        == [(None, None, "score", "label", "votes")] * 2
    )
    assert score_toxicity(docs, model).where("score < 0.5").count() == 2


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    scores_df = toxicity_scores(spark, medium_dir).where("held_out")
    labelled_df = scores_df.join(read_parquet(spark, medium_dir, "labels"), "doc_id")
    assert (
        np.mean(
            collect_ordered_by_id(
                labelled_df, labelled_df.predicted == labelled_df.toxic
            )
        )
        > 0.96
    )


def test_empty_table(spark, tmp_path):
    assert toxicity_scores(spark, support.write_corpus(tmp_path, [])).collect() == []
