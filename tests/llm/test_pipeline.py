"""Tests that each corpus pipeline stage takes effect. The toxic text and PII are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablemend.sources.folders import read_parquet
from tablemend.sources.scratch import materialize
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, abusive, junk, prose
from tests.support.tables import collect_sorted_tuples

CLEAN_TEXTS = [*(prose(seed, 100 + 5 * seed) for seed in range(80)), prose(80, 60_000)]
PII_TEXT = f"{prose(81)} a.b@example.com {prose(82)}"
DUPLICATE_TEXTS = [CLEAN_TEXTS[70], CLEAN_TEXTS[71].replace(" ", "  ", 3)]
TOXIC_TEXTS = [abusive(seed) for seed in range(100, 120)]
REJECTED_TEXTS = [*map(junk, range(8)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    texts = [*CLEAN_TEXTS, PII_TEXT, *DUPLICATE_TEXTS, *TOXIC_TEXTS, *REJECTED_TEXTS]
    labels = [
        (doc_id, None, int(text in TOXIC_TEXTS)) for doc_id, text in enumerate(texts)
    ]
    langs = [None if doc_id % 20 == 0 else "en" for doc_id in range(len(texts))]
    return support.write_corpus(tmp_path_factory.mktemp("corpus"), texts, labels, langs)


def test_each_stage_cleans_expected_documents_and_preserves_extra_columns(
    spark, corpus_dir
):
    input_docs = read_parquet(spark, corpus_dir, "documents")
    input_docs = input_docs.union(input_docs.where("doc_id = 3")).replace(
        5, None, "doc_id"
    )
    input_docs = support.add_placeholder_columns(
        input_docs, "kept score spans identity given_text id label start"
    )
    duplicates = [CLEAN_TEXTS[3], *DUPLICATE_TEXTS]
    masked_text = PII_TEXT.replace("a.b@example.com", "<EMAIL>")
    remaining_by_stage = [
        [PII_TEXT, *duplicates, *TOXIC_TEXTS],
        [PII_TEXT, *duplicates],
        [PII_TEXT],
        [masked_text],
    ]

    docs = input_docs
    for (_, stage), remaining_texts in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        expected = sorted(
            (text, len(text), "kept", "given_text")
            for text in CLEAN_TEXTS + remaining_texts
        )
        assert (
            collect_sorted_tuples(docs, "text", "n_chars", "kept", "given_text")
            == expected
        )
    first_pieces = corpus_pipeline.pack(spark, docs, corpus_dir).where("start = 0")
    assert collect_sorted_tuples(first_pieces, "doc_id") == collect_sorted_tuples(
        docs, "doc_id"
    )


def test_packed_token_ids_match_clean_and_masked_texts(spark, corpus_dir):
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "start", "token_ids"
    ):
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(support.vocabulary_path("word_bpe_49k.json"))
    texts = [*CLEAN_TEXTS, PII_TEXT.replace("a.b@example.com", "<EMAIL>")]
    assert ids_by_doc == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in enumerate(texts)
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_null_and_empty_texts(spark, tmp_path, name, stage):
    folder = support.write_corpus(tmp_path, [None, ""])
    result = stage(spark, read_parquet(spark, folder, "documents"), folder)
    assert len(result.collect()) == {"quality_rules": 0, "simhash_near_dedup": 1}.get(
        name, 2
    )


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, support.write_corpus(tmp_path, [])).collect() == []
    )
