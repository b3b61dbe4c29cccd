"""Tests that packing follows the sum-of-squares heuristic, keeps all tokens and limits padding."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablemend.llm.tokens.jobs import packed_pieces
from tablemend.llm.tokens.packing import assemble_sequences, pack_documents
from tablemend.llm.tokens.sum_of_squares import Piece, SumOfSquaresPacker
from tablemend.llm.tokens.word_cache import WordCache, build_encoder
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    vocabulary_path,
)
from tests.support.tables import collect_sorted_tuples

VOCABULARY_FILE = "word_bpe_49k.json"


@cache
def library(name):
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(text, name=VOCABULARY_FILE):
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpacked(packed):
    return np.frombuffer(packed, "<u4").tolist()


def pack_sizes(sizes, capacity, max_open, min_gap):
    pieces = (
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    )
    return list(SumOfSquaresPacker(capacity, max_open, min_gap).pack(pieces))


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    sizes, fill_levels = random.Random(0).choices(range(1, 30), k=400), []
    for size in sizes:

        def score_placement(level):
            level_counts = (
                Counter(fill_levels) - Counter([level]) + Counter([level + size])
            )
            return (
                sum(count**2 for fill, count in level_counts.items() if fill < 30),
                -level,
                level_counts,
            )

        fill_levels = list(
            min(
                score_placement(fill) for fill in {0, *fill_levels} if fill + size <= 30
            )[2].elements()
        )
    sequences = pack_sizes(sizes, capacity=30, max_open=400, min_gap=30)
    assert sorted(
        sum(len(piece.ids) for piece in sequence) for sequence in sequences
    ) == sorted(fill_levels)
    assert sum(map(len, sequences)) == len(sizes)


def test_splits_documents_to_fill_gaps_when_no_two_fit_together():
    sequences = pack_sizes([55] * 200, capacity=100, max_open=8, min_gap=4)
    assert [sum(len(piece.ids) for piece in sequence) for sequence in sequences] == [
        100
    ] * 110


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = build_encoder(Path(vocabulary_path(name)).read_text())
    assert isinstance(encoder, WordCache) == (name == VOCABULARY_FILE)
    for texts in (
        generate_fuzz_texts(2000),
        [""],
        EDGE_CASE_TEXTS[1:],
        generate_fuzz_texts(500, seed=1),
    ):
        actual = map(unpacked, encoder(pa.array(texts)).to_pylist())
        assert list(actual) == [reference_token_ids(text, name) for text in texts]


def test_word_cache_resets_when_full():
    cache = WordCache(
        build_encoder(Path(vocabulary_path(VOCABULARY_FILE)).read_text()), max_bytes=200
    )
    for text in map(support.prose, range(4)):
        assert unpacked(cache(pa.array([text]))[0].as_py()) == reference_token_ids(text)


def test_pieces_reconstruct_token_ids_of_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(300), support.prose(0, 100_000)]
    pieces = pack_documents(
        documents(spark, texts), vocabulary_path(VOCABULARY_FILE), 1, capacity=64
    ).collect()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += unpacked(piece.token_ids)
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    assert max(sequence_lengths(pieces)) == 64


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = documents(spark, generate_fuzz_texts(200)).coalesce(1)
    ascending_result, descending_result = (
        collect_sorted_tuples(
            pack_documents(df, vocabulary_path(VOCABULARY_FILE), 1, capacity=64)
        )
        for df in (docs, docs.sortWithinPartitions(docs.doc_id.desc()))
    )
    assert ascending_result == descending_result


def test_packs_duplicate_rows_and_null_ids_and_ignores_extra_columns(spark):
    docs = spark.sql("VALUES (7, 'a'), (7, 'a'), (null, null) t(doc_id, text)")
    docs = support.add_placeholder_columns(
        docs, "id start length offset partition sequence_id"
    )
    pieces = pack_documents(docs, vocabulary_path(VOCABULARY_FILE), 1)
    assert collect_sorted_tuples(pieces, "doc_id", "start", "length") == [
        (None, 0, 1),
        (7, 0, 2),
        (7, 0, 2),
    ]


def test_empty_table(spark):
    pieces = pack_documents(documents(spark, []), vocabulary_path(VOCABULARY_FILE), 1)
    assert pieces.collect() == assemble_sequences(pieces).collect() == []


@pytest.mark.parametrize("text, padding", [("a b c", 0), ("a b", 13)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, text, padding
):
    pieces = pack_documents(
        documents(spark, [text]), vocabulary_path(VOCABULARY_FILE), 1, capacity=16
    )
    (sequence,) = assemble_sequences(pieces, capacity=16, pad_id=9).collect()
    assert unpacked(sequence.token_ids) == [
        *reference_token_ids(text),
        1,
        *[9] * padding,
    ]
    assert sequence.piece_lengths == [len(reference_token_ids(text)) + 1]


def test_job_checksums_match_and_padding_is_under_one_percent(spark, medium_dir):
    pieces = packed_pieces(spark, medium_dir).collect()
    texts = support.read_texts_by_id(medium_dir)
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.99 * 2048 * len(lengths)
    )
    assert max(lengths) == 2048
