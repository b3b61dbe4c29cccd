"""The token jobs on a folder that holds ``documents.parquet``.

Vocabulary files are looked up in ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2

from tablemend.llm.arrays import ID_TYPE
from tablemend.llm.columns import text_or_empty
from tablemend.llm.tokens.byte_bpe import ByteBpe
from tablemend.llm.tokens.counting import count_tokens
from tablemend.llm.tokens.packing import pack_documents
from tablemend.sources import files
from tablemend.sources.folders import read_parquet

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over a token limit."""
    docs = read_parquet(spark, data_dir, "documents")
    return count_tokens(
        docs, vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both outputs."""
    bpe = ByteBpe(spark, vocabulary_path(ENCODING_RANKS, tokenizer_dir))
    encoded_df = bpe.encode(read_parquet(spark, data_dir, "documents"), packed=True)
    return bpe.decode(encoded_df).select(
        "doc_id",
        (length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences, and return each piece with its position and checksum."""
    docs = read_parquet(spark, data_dir, "documents")
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, capacity).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a vocabulary file's path. ``TOKENIZER_DIR`` is local unless it has a URI scheme."""
    if tokenizer_dir is None:
        env_dir = os.environ["TOKENIZER_DIR"]
        tokenizer_dir = (
            env_dir if "://" in env_dir else f"file://{os.path.abspath(env_dir)}"
        )
    return files.child(tokenizer_dir, name)
