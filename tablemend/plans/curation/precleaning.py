"""Normalize the text, spellings, dates and timestamps of a raw export before cleaning."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    initcap,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tablemend.dataset import Dataset
from tablemend.functions.text import (
    normalize_nfc,
    is_mixed_case,
    sentence_case,
    clean_name,
    clean_text,
    word_sequence_key,
)
from tablemend.functions.times import parse_record_time
from tablemend.operators import salted
from tablemend.operators.edits import changed_cells, forget_given, remember_given
from tablemend.operators.joins import union_all
from tablemend.operators.repairs import keep_max_by
from tablemend.plans.curation.menu_dates import parse_menu_date
from tablemend.session import run_together
from tablemend.sources.csv_text import missing_to_null
from tablemend.sources.folders import load_dataset, write_parquet_dataset
from tablemend.sources.schemas import TIMESTAMP_COLUMNS
from tablemend.sources.scratch import materialize, output_folder

# Maps each name column to the case conversion applied to all-uppercase or all-lowercase values.
NAME_COLUMNS = {"sponsor": initcap, "venue": lower, "name": sentence_case}
FREE_TEXT_COLUMNS = ("notes", "description")

_NORMALIZED_COLUMNS = ("date", *TIMESTAMP_COLUMNS, *NAME_COLUMNS, *FREE_TEXT_COLUMNS)


def preclean_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the raw tables, write them as input for cleaning, and return every changed cell.

    Duplicate rows are removed, and no other rows are dropped. Text is trimmed, and missing-value
    placeholders become null. Names that differ only in case, spacing or punctuation are mapped to
    their most frequent spelling. Dates become ``YYYY-MM-DD`` and timestamps
    ``YYYY-MM-DD HH:MM:SS UTC``; unparseable values are left for the audit to report.
    """
    folder = output_folder(spark, data_dir, output_dir)
    data = load_dataset(spark, data_dir)
    normalized_dfs = run_together(
        spark, [partial(_normalize_table, df) for df in data.values()]
    )
    tables = {
        table: forget_given(df).distinct() for table, df in zip(data, normalized_dfs)
    }
    tables["tidied_cells"] = union_all(
        map(changed_cells, normalized_dfs, data)
    ).distinct()
    return write_parquet_dataset(spark, Dataset(tables), folder)["tidied_cells"]


def _normalize_table(rows: DataFrame) -> DataFrame:
    columns = [
        name
        for name, dtype in rows.dtypes
        if name in _NORMALIZED_COLUMNS and dtype == "string"
    ]
    rows = remember_given(rows, columns).withColumns(
        {name: _normalize_value(name) for name in columns}
    )
    name_columns = [name for name in columns if name in NAME_COLUMNS]
    return (
        _standardize_spellings(materialize(rows, "tidied"), name_columns)
        if name_columns
        else rows
    )


def _standardize_spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    result = rows
    for col_name in columns:
        canonical = _get_canonical_spellings(rows, col_name, NAME_COLUMNS[col_name])
        result, materialized = (
            df.withColumn("_key", word_sequence_key(col_name)) for df in (result, rows)
        )
        result = salted.lookup(result, canonical, ["_key"], "left", materialized)
        result = result.withColumn(col_name, coalesce("_usual", col_name)).drop(
            "_key", "_usual"
        )
    return materialize(result, "unified")


def _normalize_value(col_name: str) -> Column:
    if col_name in NAME_COLUMNS:
        return missing_to_null(clean_name(normalize_nfc(col_name)))
    if col_name in FREE_TEXT_COLUMNS:
        return missing_to_null(clean_text(normalize_nfc(col_name)))
    if col_name in TIMESTAMP_COLUMNS:
        formatted = concat(
            parse_record_time(trim(col_name)).cast("string"), lit(" UTC")
        )
    else:
        formatted = parse_menu_date(col_name).cast("string")
    return coalesce(formatted, missing_to_null(trim(col_name)))


def _get_canonical_spellings(
    rows: DataFrame, col_name: str, case_fn: Callable[[Column], Column]
) -> DataFrame:
    """Pick one spelling per match key, preferring valid case, then most frequent, then shortest."""
    spellings = rows.groupBy(col_name).agg(count_distinct("id").alias("count"))
    spellings = spellings.withColumn("_key", word_sequence_key(col_name)).dropna()
    text = col(col_name)
    has_valid_case = is_mixed_case(text) | (text == case_fn(text))
    canonical = keep_max_by(
        spellings, ["_key"], struct(has_valid_case, "count", -length(text), text)
    )
    return canonical.select(
        "_key", when(has_valid_case, text).otherwise(case_fn(text)).alias("_usual")
    )
