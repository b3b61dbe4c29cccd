"""Exact token counts from a tokenizer compiled to a finite-state transducer."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablemend.llm.arrays import flatten_bytes, flatten_lists, lengths_to_offsets
from tablemend.llm.columns import text_or_empty
from tablemend.llm.tokens.pretokens import find_pretoken_starts
from tablemend.llm.tokens.state_maps import cumulative_token_counts
from tablemend.llm.tokens.transducer import RESTART, CountingTransducer
from tablemend.llm.workers import cache_per_worker, sliced_udf
from tablemend.sources import files

# A byte-level vocabulary maps these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    chunk_bytes: int = 128,
) -> DataFrame:
    """Add ``n_tokens``, the token count that the ``tokenizers`` library would produce.

    ``tokenizer_path`` is that library's JSON file for a plain byte-level BPE; other tokenizers
    raise ``ValueError``. No special tokens are added, and each one in the text counts as one token.
    Token ids are never materialized, no shuffle is needed, and ``chunk_bytes`` does not affect
    the counts.

    A null or empty text has 0 tokens. Runtime is linear in text length, even if the text is a
    single word. Duplicate rows and other columns are preserved; an existing ``n_tokens`` column
    is overwritten.
    """
    spark = docs.sparkSession
    merges, special_tokens = read_merges(files.read_text(spark, tokenizer_path))
    get_counter = cache_per_worker(
        spark, TokenCounter, merges, special_tokens, chunk_bytes
    )
    count_udf = sliced_udf(
        spark, lambda texts: pa.array(get_counter().count(texts)), "long"
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty(text_column)))


class TokenCounter:
    """Counts tokens by splitting texts into fixed-size chunks and scanning their state maps."""

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        special_tokens: list[str],
        chunk_bytes: int,
    ):
        self._transducer = CountingTransducer(merges)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"
        self._width = chunk_bytes

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, segment_offsets = flatten_lists(
            pc.split_pattern_regex(texts, self._special)
        )
        data, offsets = flatten_bytes(segments)
        symbols = data + find_pretoken_starts(data, offsets) * np.uint16(RESTART)

        # Pad each text to a multiple of the chunk size. Each padding symbol counts as one token.
        bounds = offsets[segment_offsets]
        padding = -np.diff(bounds) % self._width
        chunks = np.insert(symbols, np.repeat(bounds[1:], padding), RESTART).reshape(
            -1, self._width
        )
        totals = cumulative_token_counts(self._transducer, chunks)
        ordinary_counts = (
            np.diff(totals[(bounds + lengths_to_offsets(padding)) // self._width])
            - padding
        )
        return ordinary_counts + np.diff(segment_offsets) - 1


def read_merges(tokenizer_json: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Validate that a tokenizer can be compiled, and return its merges and special tokens."""
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer.get("normalizer")
        or any(model.get(option) for option in unsupported)
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only a plain byte-level BPE can be compiled")

    byte_map = dict(enumerate(_NON_PRINTABLE_BYTES, 0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_map).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    vocab = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if left not in vocab or right not in vocab or left + right in vocab:
            raise ValueError("each merge must make a new token out of earlier ones")
        vocab.add(left + right)
    return merges, [token["content"] for token in added_tokens]
