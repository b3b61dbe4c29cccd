"""Tests that the quality classifier learns passage-level attention from document-level labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablemend.llm.filters.gated_attention import (
    forward,
    initialize_weights,
    compute_gradients,
)
from tablemend.llm.filters.jobs import quality_scores
from tablemend.llm.filters.passages import extract_passage_features
from tablemend.llm.filters.quality_classifier import fit_quality_model, score_quality
from tablemend.llm.filters.training import sample_labelled_documents
from tablemend.sources.folders import read_parquet
from tablemend.sources.literals import create_literal_df
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    junk,
    prose,
)
from tests.support.tables import collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


def make_text_with_bad_passage(seed, passages_before, passages_after):
    return " ".join(
        [
            prose(seed, 64 * passages_before),
            junk(4 * seed + 1, 64),
            prose(-seed, 64 * passages_after),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        prose(n, 384) if n % 2 else make_text_with_bad_passage(n, n % 5, 5 - n % 5)
        for n in range(200)
    ]
    labels = create_literal_df(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    return fit_quality_model(documents(spark, texts), labels, max_sample_bytes=400_000)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = initialize_weights(5, rng)._replace(head=rng.normal(size=32))
    bags = (rng.normal(size=(9, 5)), np.array([0, 1, 4, 9]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - forward(weights, *bags).scores)).mean()

    for weight, gradient in zip(weights, compute_gradients(weights, *bags, labels)):
        delta = 1e-7 * rng.normal(size=weight.shape)
        loss_before = compute_loss()
        weight += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_attention_locates_bad_passage_even_at_end_of_long_text(spark, model):
    texts = [
        prose(500, 1280),
        make_text_with_bad_passage(501, 2, 3),
        make_text_with_bad_passage(502, 19, 0),
    ]
    clean, short_bad, long_bad = (
        score_quality(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert clean.score > 0.9 and short_bad.score < 0.1 and long_bad.score < 0.3
    assert (np.argmax(short_bad.attention), np.argmax(long_bad.attention)) == (2, 19)


def test_passage_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], prose(0), "", junk(3), " "]
    unbatched_features = [
        extract_passage_features(pa.array([text]))[0] for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], np.vstack(unbatched_features)
    )


def test_handles_edge_case_and_long_texts_duplicate_rows_and_extra_columns(
    spark, model
):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(0, 256_000)])
    docs = support.add_placeholder_columns(docs.union(docs), "score result")
    scored = collect_sorted_tuples(
        score_quality(docs, model), "doc_id", "score", "attention", "result"
    )
    assert scored[::2] == scored[1::2] and scored[0][1:] == scored[2][1:]
    assert all(
        0 <= score <= 1 and sum(weights) == pytest.approx(1)
        for _, score, weights, _ in scored
    )
    assert len(scored[-1][2]) == 4000 and scored[-1][3] == "result"


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = create_literal_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c")], "doc_id long, text string"
    )
    labels = create_literal_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (3, 7), (None, 1)], LABEL_SCHEMA
    )
    sample = sample_labelled_documents(docs, labels, 9, "doc_id", "text")
    assert collect_sorted_tuples(sample, "label", "text") == [(0, ""), (1, "a")]
    assert sample_labelled_documents(docs, labels, 1, "doc_id", "text").count() == 1


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    held_out_ids = [n for n in range(40) if zlib.crc32(str(n).encode()) % 5 == 0]
    folder = support.write_corpus(
        tmp_path, [*map(prose, range(40))], [(n, 0, 0) for n in held_out_ids]
    )
    scores = quality_scores(spark, folder)
    assert collect_sorted_tuples(scores) == [
        (n, n in held_out_ids, 0.5, 1) for n in range(40)
    ]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    scores = quality_scores(spark, medium_dir).where("held_out")
    labelled = scores.join(read_parquet(spark, medium_dir, "labels"), "doc_id")
    assert (
        np.mean(collect_ordered_by_id(labelled, labelled.predicted == labelled.quality))
        > 0.97
    )


def test_empty_table(spark, tmp_path):
    assert quality_scores(spark, support.write_corpus(tmp_path, [])).collect() == []
