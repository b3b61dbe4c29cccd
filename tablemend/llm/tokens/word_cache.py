"""Encode text with the ``tokenizers`` library, caching results per word where possible."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablemend.llm.arrays import (
    ID_TYPE,
    MemoizedArrowFunction,
    binary_column,
    distinct_values,
    flatten_bytes,
    lengths_to_offsets,
    slices,
)

# Config for a word-level BPE that ignores case and whitespace and splits punctuation from words.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# ``tokenizers`` uses about 100 bytes of memory per input byte in a call.
_BYTES_PER_CALL = 100_000

# Maps each text to its binary-packed token IDs, without adding special tokens.
Encoder = Callable[[pa.Array], pa.Array]


def build_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from any tokenizer JSON. Word caching does not affect the token IDs."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    encoder = partial(_encode_each, tokenizer)
    return WordCache(encoder) if _encodes_word_by_word(config) else encoder


class WordCache:
    """An encoder that caches token IDs per word, up to ``max_bytes``."""

    def __init__(self, encoder: Encoder, max_bytes: int = 64_000_000):
        self._look_up = MemoizedArrowFunction(encoder, max_bytes)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = _split_words(texts)
        uniques, indices = distinct_values(words)
        normalized = pc.if_else(
            pc.utf8_is_alpha(uniques), pc.ascii_lower(uniques), uniques
        )
        data, byte_offsets = flatten_bytes(self._look_up(normalized).take(indices))
        return binary_column(data, byte_offsets[word_offsets])


def _encodes_word_by_word(config: dict) -> bool:
    pretokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        (config.get("normalizer") or {}).get("normalizers") == WORD_NORMALIZERS
        and pretokenizers[:1] == [WORD_SPLITTER]
        and all(
            pretokenizer["type"] == "ByteLevel" for pretokenizer in pretokenizers[1:]
        )
        and not config["model"].get("dropout")
        and all(_is_bracketed(token["content"]) for token in config["added_tokens"])
    )


def _is_bracketed(token: str) -> bool:
    """Return whether a special token matches ``<|name|>`` and so is not split or lowercased."""
    return token[:2] + token[-2:] == "<||>" and token[2:-2].isalpha()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on spaces and newlines, and between an ASCII letter and common punctuation."""
    data, offsets = flatten_bytes(texts)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = (data - ord("!") <= ord("/") - ord("!")) & (data != ord("'"))
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = is_space[:-1] | is_letter[:-1] & is_punctuation[1:]
    is_start[offsets] = True
    mask = np.append(~is_space, True)
    words = binary_column(data[~is_space], np.flatnonzero(is_start[mask])).view(
        pa.large_string()
    )
    return words, np.searchsorted(np.flatnonzero(is_start & mask), offsets)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    batches = [pa.array([], pa.large_binary())]
    for rows in slices(texts, _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        batches.append(binary_column(ids, lengths_to_offsets(list(map(len, id_lists)))))
    return pa.concat_arrays(batches)
