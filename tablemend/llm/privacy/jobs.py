"""The personal data job on a folder that holds ``documents.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tablemend.llm.privacy.kinds import BASE_KINDS
from tablemend.llm.privacy.personal_data import find_personal_data
from tablemend.llm.privacy.span_model import fit_span_model
from tablemend.sources.folders import read_parquet


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""
    docs = read_parquet(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind_name: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind_name)).cast(
            "long"
        )

    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_base_spans(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
