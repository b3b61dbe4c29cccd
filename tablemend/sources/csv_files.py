"""Read and write CSV tables (single files or folders of part files) in the ``csv_text`` dialect.

Spark's built-in reader and writer handle parsing and serialization. Records may span lines, so
each file is read by a single task. Large tables should be delivered as many part files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from tablemend.errors import MalformedCsvError
from tablemend.functions.missing import replace_nan_with_null
from tablemend.functions.names import column
from tablemend.operators import salted
from tablemend.operators.joins import lookup
from tablemend.sources import csv_text, files
from tablemend.sources.scratch import materialize

# A table with more undeclared columns than this is read a second time with a wider schema.
_TYPICAL_EXTRA_COLUMN_COUNT = 24

# Cap the rows per part file, since each file is read back by a single task.
_ROWS_PER_PART_FILE = 500_000

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV table, casting the columns in ``column_types`` and leaving the rest as strings.

    Each part file is mapped by its own header. Raises ``MalformedCsvError`` if there is no header,
    a record has more fields than its header, or a malformed quote has merged records.
    """
    records_df, header_lines_df = _read_validated_records(
        spark, path, len(column_types) + _TYPICAL_EXTRA_COLUMN_COUNT
    )
    mapping = csv_text.ColumnMapping(column_types)
    header_names = transform("fields", lambda name: coalesce(name, lit("")))
    headers_df = mapping.read_headers(
        lookup(records_df, header_lines_df, ["piece", "line"]), header_names
    )
    headers_df = materialize(
        headers_df.selectExpr("piece", "line AS top", "header", "layout"), "headers"
    )
    parsed_df = mapping.bind(
        salted.lookup(records_df, headers_df, ["piece"]).where("line != top")
    )
    df = materialize(parsed_df.select(*column_types, "other_columns"), "records")
    return csv_text.expand_other_columns(df, csv_text.collect_header_names(headers_df))


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    non_null_columns: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a folder of part files, replacing any existing table, and read it back.

    The files have a header and no index column, and store nulls as empty fields. With
    ``order_by``, rows are sorted across part files in file name order. All values round-trip,
    except that NaN and the strings in ``csv_text.NULL_MARKERS`` become null. String columns
    listed in ``non_null_columns`` are exempt from that conversion.
    """
    df = replace_nan_with_null(df)
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    formatted_df = df.withColumns(
        {name: column(name).cast("string") for name in timestamp_columns}
    )
    output_df = formatted_df.orderBy(*order_by) if order_by else formatted_df
    with files.replacing(df.sparkSession, path) as target:
        output_df.write.options(
            header=True, maxRecordsPerFile=_ROWS_PER_PART_FILE, **_CSV_OPTIONS
        ).csv(target)

    # The column order of these files is known, so it is safe to read them by position.
    reader = df.sparkSession.read.options(header=True, **_CSV_OPTIONS).schema(
        formatted_df.schema
    )
    return reader.csv(path).withColumns(
        {name: column(name).cast("timestamp_ntz") for name in timestamp_columns}
        | {name: csv_text.missing_to_null(name) for name in string_columns}
        | {
            name: coalesce(column(name), lit(""))
            for name in string_columns
            if name in non_null_columns
        }
    )


def _read_validated_records(
    spark: SparkSession, path: str, max_fields: int
) -> tuple[DataFrame, DataFrame]:
    """Validate a CSV table and return its records and the header ``line`` of each part file."""
    while True:
        records_df = materialize(_records(spark, path, max_fields), "fields")
        file_stats_df = records_df.groupBy("piece").agg(
            F.min("line").alias("line"),
            expr("min_by(field_count, line) AS width"),
            expr("max(field_count) AS widest"),
            expr("bool_or(run_together) AS run_together"),
        )
        # Materialize so the planner knows this table is small and broadcasts it to avoid a shuffle.
        file_stats_df = materialize(file_stats_df, "pieces")
        aggregates = (
            F.max("width"),
            expr("bool_or(widest > width)"),
            bool_or("run_together"),
        )
        max_header_fields, has_extra_fields, has_merged_records = file_stats_df.agg(
            *aggregates
        ).first()
        if max_header_fields is None:
            raise MalformedCsvError(path, csv_text.EMPTY_FILE)
        if has_merged_records:
            raise MalformedCsvError(path, csv_text.BROKEN_QUOTE)
        if has_extra_fields:
            raise MalformedCsvError(path, csv_text.TOO_MANY_FIELDS)
        if max_header_fields <= max_fields:
            return records_df, file_stats_df.select("piece", "line")
        max_fields = max_header_fields


def _records(spark: SparkSession, path: str, max_fields: int) -> DataFrame:
    """Read each record's ``fields``, which are complete if there are at most ``max_fields``.

    Spark's reader cannot distinguish an empty field from a missing one, and does not report
    unclosed quotes. The schema therefore has one extra field, so that records count as malformed
    and their raw text is returned in the corrupt record column.
    """
    field_names = [f"field_{index}" for index in range(max_fields + 1)]
    reader = spark.read.options(columnNameOfCorruptRecord="source", **_CSV_OPTIONS)
    df = reader.schema(
        ", ".join(f"{name} string" for name in [*field_names, "source"])
    ).csv(path)
    df = df.select(
        xxhash64("_metadata.file_path").alias("piece"),
        monotonically_increasing_id().alias("line"),
        array(*field_names).alias("fields"),
        regexp_replace("source", r"\A\x{FEFF}?\n*+", "").alias("text"),
    )
    df = df.where("text IS DISTINCT FROM ''")
    df = df.withColumn("raw", csv_text.split_raw_fields(col("text")))
    df = df.withColumn(
        "field_count", coalesce(array_size("raw"), lit(len(field_names)))
    )

    # Splitting lines on LF preserves a quoted CRLF but leaves a CR on an unquoted last field.
    last_field = element_at("raw", -1)
    fields_without_cr = array_append(
        F.slice("fields", 1, col("field_count") - 1), last_field
    )
    fields = when(~last_field.startswith('"'), fields_without_cr).otherwise(
        F.slice("fields", 1, "field_count")
    )
    has_merged_records = csv_text.has_unquoted_newline(col("text")).alias(
        "run_together"
    )
    return df.select(
        "piece", "line", "field_count", fields.alias("fields"), has_merged_records
    )
