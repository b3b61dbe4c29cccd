"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tablemend.functions.names import column
from tablemend.llm.arrays import ID_TYPE, slices
from tablemend.llm.columns import text_or_empty
from tablemend.llm.tokens.sum_of_squares import Piece, SumOfSquaresPacker, Window
from tablemend.llm.tokens.word_cache import Encoder, build_encoder
from tablemend.llm.workers import MEGABYTE, cache_per_worker
from tablemend.sources import files

PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

_SLICE_BYTES = 6 * MEGABYTE
_PIECES_PER_BATCH = 1000

# Low bits of a sequence ID that hold its index in the partition. High bits hold the partition ID.
_SEQUENCE_BITS = 33


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_open: int = 2048,
    min_gap: int = 16,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, returning one row per document piece.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``eos_id``. Output rows contain ``id_column``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and
    ``token_ids`` as little-endian unsigned 32-bit integers.

    Long documents are split into full sequences, and the remainder is placed by sum-of-squares
    bin packing. A document is split further only to fill a gap of at least ``min_gap`` in a
    sequence that must be closed because ``max_open`` is exceeded or the input ends. All but one
    sequence per partition therefore have fewer than ``min_gap`` unused positions. Partitions are
    packed locally, without a shuffle, and in document ID order so task retries are deterministic.

    Null or empty text encodes to just ``eos_id``. Every row is treated as a document, including
    duplicates and rows with a null ID. Other columns are ignored, and empty input yields no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, build_encoder, files.read_text(spark, tokenizer_path)
    )
    input_df = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    id_field = StructField(id_column, input_df.schema["id"].dataType)
    schema = StructType([id_field, *StructType.fromDDL(PIECE_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in islice(batches, 1):
            documents = _tokenize_batches(
                chain([first_batch], batches), get_encoder(), eos_id
            )
            windows = SumOfSquaresPacker(capacity, max_open, min_gap).pack(documents)
            rows = _piece_rows(
                windows, first_batch["partition"][0].as_py() << _SEQUENCE_BITS
            )
            for batch_rows in batched(rows, _PIECES_PER_BATCH):
                yield pa.record_batch(list(zip(*batch_rows)), arrow_schema)

    sorted_df = input_df.sortWithinPartitions("id", "text").withColumn(
        "partition", spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output into ``token_ids`` and ``piece_lengths`` per sequence.

    A sequence is padded to ``capacity`` with ``pad_id``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    length = when(bit_count("used") == 1, col("used")).otherwise(capacity).cast("int")
    padded = rpad(
        ids, length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    for batch in batches:
        for row_slice in slices(batch["text"], _SLICE_BYTES):
            for doc_id, encoded in zip(
                batch["id"][row_slice], encoder(batch["text"][row_slice])
            ):
                ids = np.frombuffer(encoded.as_py() + eos_bytes, ID_TYPE)
                yield Piece(doc_id.as_py(), len(ids), 0, ids)


def _piece_rows(windows: Iterable[Window], first_sequence_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for doc_id, document_length, start, ids in window:
            yield doc_id, start, len(
                ids
            ), document_length, sequence_id, offset, ids.tobytes()
            offset += len(ids)
