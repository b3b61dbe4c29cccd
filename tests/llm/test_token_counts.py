"""Tests that the transducer's token counts match the tokenizers library."""

import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from tablemend.llm.arrays import flatten_bytes
from tablemend.llm.tokens.counting import TokenCounter, count_tokens, read_merges
from tablemend.llm.tokens.jobs import token_counts
from tablemend.llm.tokens.pretokens import SPLIT_PATTERN, find_pretoken_starts
from tablemend.llm.tokens.state_maps import (
    StateMaps,
    prefix_scan,
    cumulative_token_counts,
)
from tablemend.llm.tokens.transducer import CountingTransducer
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_fuzz_texts,
    vocabulary_path,
)
from tests.support.tables import collect_sorted_tuples

VOCABULARY_FILE = "byte_bpe_50k.json"


@cache
def compiled():
    return read_merges(Path(vocabulary_path(VOCABULARY_FILE)).read_text())


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_pretoken_starts_match_split_pattern():
    texts = generate_fuzz_texts(3000) + EDGE_CASE_TEXTS[1:]
    pretokens = [
        pretoken.encode()
        for text in texts
        for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]
    expected = [
        offset == 0 for pretoken in pretokens for offset in range(len(pretoken))
    ]
    assert find_pretoken_starts(*flatten_bytes(pa.array(texts))).tolist() == expected


@pytest.mark.parametrize("chunk_bytes", [5, 32, 128])
def test_counts_are_independent_of_chunk_boundaries(chunk_bytes):
    texts = generate_fuzz_texts(2000) + EDGE_CASE_TEXTS[1:]
    counts = TokenCounter(*compiled(), chunk_bytes).count(pa.array(texts))
    assert counts.tolist() == reference_token_counts(texts)


def test_prefix_scan_matches_sequential_evaluation():
    rng = np.random.default_rng(0)
    maps = StateMaps(rng.integers(0, 4, (37, 4)), rng.integers(-2, 9, (37, 4)))
    scanned = prefix_scan(maps)
    for entry_state in range(4):
        state, total = entry_state, 0
        for chunk in range(37):
            state, total = maps.exits[chunk, state], total + maps.counts[chunk, state]
            assert (
                scanned.exits[chunk, entry_state],
                scanned.counts[chunk, entry_state],
            ) == (state, total)


def test_state_table_reset_mid_word_preserves_count():
    word = "".join(random.Random(0).choices("abcdeinst", k=64 * 5000))
    chunks = np.frombuffer(word.encode(), np.uint8).astype(np.uint16).reshape(-1, 64)
    totals = cumulative_token_counts(
        CountingTransducer(compiled()[0], max_states=10), chunks
    )
    assert [totals[-1]] == reference_token_counts([word])


def test_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "x" + "a" * 1_500_001, "=" * 700_003, "abc" * 200_000]
    texts.append(support.prose(0, 200_000))
    counts_df = count_tokens(documents(spark, texts), vocabulary_path(VOCABULARY_FILE))
    assert collect_ordered_by_id(counts_df, "n_tokens") == reference_token_counts(texts)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = spark.sql(
        "VALUES (null, 'a b', 7, 'x'), (null, 'a b', 7, 'x') t(doc_id, text, N_Tokens, `a.b`)"
    )
    assert (
        collect_sorted_tuples(count_tokens(docs, vocabulary_path(VOCABULARY_FILE)))
        == [(None, "a b", 2, "x")] * 2
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT 0 AS doc_id, cast(x'61ff62' AS string) AS text")
    assert collect_ordered_by_id(
        count_tokens(docs, vocabulary_path(VOCABULARY_FILE)), "n_tokens"
    ) == reference_token_counts(["a�b"])


def test_empty_table(spark):
    assert (
        count_tokens(documents(spark, []), vocabulary_path(VOCABULARY_FILE)).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), vocabulary_path("word_bpe_49k.json"))


def test_job_reports_byte_count_token_count_and_over_limit_flag(spark, small_dir):
    texts = support.read_texts_by_id(small_dir)
    assert collect_sorted_tuples(token_counts(spark, small_dir)) == [
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in zip(
            texts.items(), reference_token_counts(texts.values())
        )
    ]
