"""Byte-level BPE encoding and decoding with a ranks file in ``tiktoken`` format."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablemend.functions.names import column
from tablemend.llm.arrays import (
    ID_TYPE,
    MemoizedArrowFunction,
    binary_column,
    distinct_values,
    flatten_bytes,
    flatten_lists,
    list_column,
)
from tablemend.llm.columns import text_or_empty
from tablemend.llm.tokens.pretokens import find_pretoken_starts
from tablemend.llm.tokens.rank_queue import MergeTable, merge_pretokens
from tablemend.llm.workers import MEGABYTE, cache_per_worker, sliced_udf
from tablemend.sources import files

# The merge queue processes each rank once per slice of texts, so larger slices need fewer steps.
_SLICE_BYTES = 6 * MEGABYTE

_CACHE_BYTES = 32 * MEGABYTE


class ByteBpe:
    """BPE tokenizer loaded from a file with one base64 token and its rank (token id) per line.

    Neither method shuffles. Duplicate rows and other columns are preserved; an existing output
    column is overwritten. An empty DataFrame produces an empty result.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        lines = filter(
            None, map(str.split, files.read_text(spark, ranks_path).splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"every byte must be a token of {ranks_path}")
        self._codec = cache_per_worker(spark, Codec, ranks)

    def encode(
        self, docs: DataFrame, text_column: str = "text", packed: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` by encoding each match of ``pretokens.SPLIT_PATTERN`` in the text.

        The column is an array or, if ``packed``, a binary of little-endian uint32 values, which is
        cheaper to store and transfer. There are no special tokens. A null or empty text has no
        ids. Runtime is near linear in text length, even if the text is a single word.
        """
        get_codec = self._codec
        to_arrow, return_type = (
            (binary_column, "binary") if packed else (list_column, "array<int>")
        )
        encode_udf = sliced_udf(
            docs.sparkSession,
            lambda texts: to_arrow(*get_codec().encode(texts)),
            return_type,
            _SLICE_BYTES,
        )
        return docs.withColumn("token_ids", encode_udf(text_or_empty(text_column)))

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add ``decoded``, the bytes decoded from token ids in either array or packed format.

        Null or empty input decodes to empty bytes. A null or unknown id decodes to U+FFFD.
        """
        get_codec = self._codec
        decode_udf = sliced_udf(
            df.sparkSession, lambda ids: get_codec().decode(ids), "binary"
        )
        return df.withColumn("decoded", decode_udf(column(ids_column)))


class Codec:
    """Worker-side BPE encoder and decoder that caches merged pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts into flattened token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        boundaries = np.flatnonzero(
            np.append(find_pretoken_starts(data, offsets), True)
        )
        unique_pretokens, indices = distinct_values(binary_column(data, boundaries))
        ids, id_offsets = flatten_lists(self._merged(unique_pretokens).take(indices))
        return ids.to_numpy(), id_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode a batch of token id lists or packed ids into bytes."""
        if pa.types.is_nested(encoded.type):
            flat_ids, offsets = flatten_lists(encoded)
            ids = flat_ids.fill_null(-1).to_numpy()
        else:
            data, offsets = flatten_bytes(encoded)
            ids = data.view(ID_TYPE)
            offsets = offsets // ID_TYPE.itemsize
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, byte_offsets = flatten_bytes(self._tokens.take(lookup_ids))
        return binary_column(data, byte_offsets[offsets])

    @cached_property
    def _merged(self) -> MemoizedArrowFunction:
        return MemoizedArrowFunction(
            partial(merge_pretokens, MergeTable(self._ranks)), _CACHE_BYTES
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, followed by the replacement character for unknown ids."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        fallback = "\ufffd".encode()
        tokens = [
            id_to_token.get(rank, fallback) for rank in range(max(id_to_token) + 2)
        ]
        return pa.array(tokens, pa.large_binary())
