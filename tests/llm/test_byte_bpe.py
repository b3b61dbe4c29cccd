"""Tests that rank-queue BPE encoding matches tiktoken and decoding restores the original bytes."""

import base64
import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tablemend.llm.arrays import list_column
from tablemend.llm.tokens.byte_bpe import ByteBpe, Codec
from tablemend.llm.tokens.jobs import bpe_round_trip
from tablemend.llm.tokens.pretokens import SPLIT_PATTERN
from tablemend.llm.tokens.rank_queue import RankQueue
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_fuzz_texts,
    vocabulary_path,
)
from tests.support.tables import collect_sorted_tuples

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def build_reference_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_of_file(name):
    lines = map(str.split, Path(vocabulary_path(name)).read_text().splitlines())
    return build_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, vocabulary_path(VOCABULARY_FILE))


def test_rank_queue_pops_lowest_rank_with_all_positions():
    rng = random.Random(0)
    queue = RankQueue(300_000)
    expected = {}
    for position in range(5000):
        rank = rng.choice([0, 63, 64, 4096, 299_999, rng.randrange(300_000)])
        queue.push(rank, np.array([position]))
        expected.setdefault(rank, []).append(position)
        while expected and rng.random() < 0.4:
            rank, positions = queue.pop()
            assert (rank, positions.tolist()) == (
                min(expected),
                expected.pop(min(expected)),
            )
        assert bool(queue) == bool(expected)


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)

    def generate_word(max_length):
        return "".join(rng.choices("abc", k=rng.randint(2, max_length)))

    tokens = [bytes([byte]) for byte in range(256)]
    tokens += dict.fromkeys(generate_word(5).encode() for _ in range(80))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [generate_word(max_length) for max_length in [5, 40] * 150]
    codec = Codec(ranks)
    for batch in (texts[:100], texts):
        actual = list_column(*codec.encode(pa.array(batch)))
        assert actual.to_pylist() == [
            *map(build_reference_encoding(ranks).encode_ordinary, batch)
        ]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_round_trips_edge_case_and_long_texts(spark, name):
    long_word = "".join(random.Random(0).choices("abcdeinst", k=300_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(500),
        "a" * 500_001,
        long_word,
        support.prose(0, 100_000),
    ]
    bpe = ByteBpe(spark, vocabulary_path(name))
    decoded = bpe.decode(bpe.encode(documents(spark, texts)))
    assert collect_sorted_tuples(decoded, "doc_id", "token_ids", "decoded") == [
        (
            doc_id,
            library_of_file(name).encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_unknown_and_null_ids_decode_to_replacement_characters(spark, bpe):
    encoded = spark.sql(
        "VALUES (0, array(64, -1, null, 50256, 999999, 65)), (1, null) t(doc_id, ids)"
    )
    decoded = bpe.decode(encoded, "ids")
    assert collect_ordered_by_id(decoded, "decoded") == ["a����b".encode(), b""]


def test_preserves_duplicate_rows_and_null_ids_and_overwrites_output_columns(
    spark, bpe
):
    docs = spark.sql(
        "VALUES (null, 'a', 1, 2), (null, 'a', 1, 2) t(doc_id, text, token_ids, decoded)"
    )
    decoded = bpe.decode(bpe.encode(docs, packed=True))
    assert collect_sorted_tuples(decoded) == [(None, "a", b"\x40\0\0\0", b"a")] * 2


def test_empty_table(spark, bpe):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_job_digests_match_tiktoken(spark, small_dir):
    expected = []
    for doc_id, text in support.read_texts_by_id(small_dir).items():
        ids = np.array(library_of_file(VOCABULARY_FILE).encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_tuples(bpe_round_trip(spark, small_dir)) == expected
