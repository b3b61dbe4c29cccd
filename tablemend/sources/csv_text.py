"""Parse a column of CSV text into records and typed fields using built-in expressions.

Spark's CSV reader maps fields by position, uses one header for all files, and cannot read from a
column. This module maps each file by its own header, so mixed column orders load in one scan.

The dialect: comma-delimited; LF or CRLF line endings; quoted fields that may contain commas, line
breaks and doubled quotes; no escape character. A byte-order mark and empty lines are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_max,
    array_position,
    array_size,
    avg,
    concat,
    expr,
    get,
    isnull,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tablemend.functions.missing import any_of
from tablemend.functions.names import ColumnLike, column, quoted
from tablemend.functions.numbers import parse_as_type
from tablemend.sources.schemas import COLUMN_TYPES

# Strings that are read as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Reasons for rejecting a file.
EMPTY_FILE = "empty_file"
TOO_MANY_FIELDS = "too_many_fields"
BROKEN_QUOTE = "broken_quote"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n)'
_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_UNQUOTED_LINE_PATTERN}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_VALID_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def has_unquoted_newline(record: Column) -> Column:
    """Check whether a record spans lines outside of well-formed quotes."""
    return record.contains("\n") & ~record.rlike(
        rf"^{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
    )


def missing_to_null(text: ColumnLike) -> Column:
    """Replace ``NULL_MARKERS`` with null, leaving other strings unchanged."""
    text = column(text)
    return when(~text.isin(*NULL_MARKERS), text)


@dataclass(frozen=True)
class ColumnMapping:
    """Maps CSV fields to typed ``columns`` by name. All other fields are kept as strings in a map.

    ``omitted`` is an array of names to exclude from that map. It defaults to those in ``columns``.
    """

    columns: Mapping[str, str]
    omitted: Column | None = None

    def read_headers(self, files_df: DataFrame, header: Column) -> DataFrame:
        """Add each file's ``header``, an array of names, and the ``layout`` that ``bind`` needs."""

        def get_header_indices(names: Column) -> Column:
            return transform(
                names, lambda name: array_position("header", name).cast("int") - 1
            )

        declared_names = lit(list(self.columns)).cast("array<string>")
        omitted_names = declared_names if self.omitted is None else self.omitted
        other_names = array_except("header", array_append(omitted_names, ""))
        layout = struct(
            get_header_indices(declared_names).alias("places"),
            other_names.alias("other_names"),
            get_header_indices(other_names).alias("other_places"),
        )
        return files_df.withColumn("header", header).withColumn("layout", layout)

    def file_records(
        self, files_df: DataFrame, content_column: str = "content"
    ) -> DataFrame:
        """Explode each file into one row per record without a shuffle, keeping its other columns.

        Adds the columns from ``read_headers``, ``refusal`` (the file-level rejection reason, or
        null), ``record_no``, ``record_text`` and ``fields``. Every file also gets a header row
        with ``record_no`` 0, so that files without records still appear in the output.
        """
        records = regexp_extract_all(column(content_column), lit(_RECORD_PATTERN), 1)
        files_df = files_df.withColumn("_records", records).drop(content_column)
        files_df = files_df.withColumn("_fields", transform("_records", _fields))
        max_field_count = array_max(transform("_fields", size))
        rejection_reason = when(isnull("header"), EMPTY_FILE).when(
            max_field_count > size("header"), TOO_MANY_FIELDS
        )
        return (
            self.read_headers(files_df, get("_fields", 0))
            .withColumn("refusal", rejection_reason)
            .selectExpr(
                "*",
                "posexplode_outer(arrays_zip(_records, _fields)) AS (_place, _record)",
            )
            .selectExpr(
                "* EXCEPT (_records, _fields, _place, _record)",
                "coalesce(_place, 0L) AS record_no",
                "_record._records AS record_text",
                "_record._fields AS fields",
            )
        )

    def bind(self, records_df: DataFrame) -> DataFrame:
        """Parse each row's ``fields`` into the typed ``columns``, using its ``layout``.

        Also adds the ``other_columns`` map, ``field_count``, and ``bad_value``, which flags rows
        where a field is present but cannot be parsed as its declared type.
        """
        raw_names = {name: f"_text_{index}" for index, name in enumerate(self.columns)}
        raw_columns = {
            raw_name: expr(f"get(fields, layout.places[{index}])")
            for index, raw_name in enumerate(raw_names.values())
        }
        parsed_columns = {
            name: _parse_value(raw_names[name], dtype)
            for name, dtype in self.columns.items()
        }
        other_values = transform(
            "layout.other_places", lambda index: missing_to_null(get("fields", index))
        )
        parsed_columns["other_columns"] = map_from_arrays(
            "layout.other_names", other_values
        )
        has_parse_error = any_of(
            expr(
                f"{quoted(name)} IS NULL AND coalesce({raw_name}, '') NOT IN {NULL_MARKERS}"
            )
            for name, raw_name in raw_names.items()
        )
        return (
            records_df.withColumns(raw_columns)
            .withColumns(parsed_columns)
            .withColumns(
                {"field_count": array_size("fields"), "bad_value": has_parse_error}
            )
            .drop("layout", "fields", *raw_columns)
        )


def collect_header_names(files_df: DataFrame) -> list[str]:
    """Collect the distinct non-empty ``header`` names of all files, ordered by average position."""
    names_df = files_df.select(posexplode("header").alias("place", "name"))
    positions_df = (
        names_df.where("name != ''").groupBy("name").agg(avg("place").alias("place"))
    )
    return [name for _, name in sorted(positions_df.select("place", "name").collect())]


def expand_other_columns(
    df: DataFrame, header: Sequence[str], leading_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten the ``other_columns`` map so that each name in ``header`` has its own column.

    ``leading_columns`` come first. Spark resolves names case-insensitively, so underscores are
    appended to a name that would collide with another. Known columns are never renamed.
    """
    typed_names = [
        name for name in df.columns if name not in (*leading_columns, "other_columns")
    ]
    known_names = {*typed_names, *(name for name in header if name in COLUMN_TYPES)}
    used_names = {name.lower() for name in [*leading_columns, *known_names]}
    output_columns = [column(name) for name in leading_columns]
    for name in dict.fromkeys([*header, *typed_names]):
        unique_name = name
        while name not in known_names and unique_name.lower() in used_names:
            unique_name += "_"
        used_names.add(unique_name.lower())
        value = (
            column(name)
            if name in typed_names
            else try_element_at("other_columns", lit(name))
        )
        output_columns.append(value.alias(unique_name))
    return df.select(*output_columns)


def _parse_value(column_name: str, dtype: str) -> Column:
    return (
        missing_to_null(column_name)
        if dtype == "string"
        else parse_as_type(column_name, dtype)
    )


def _fields(record: Column) -> Column:
    unquoted = transform(split_raw_fields(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
