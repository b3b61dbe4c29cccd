"""Parse a table's record time columns into UTC timestamps, in strict or lenient mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from tablemend.errors import MalformedTimeError
from tablemend.functions.missing import any_of
from tablemend.functions.names import column
from tablemend.functions.times import to_utc_ntz, is_malformed_time, parse_record_time

MALFORMED_TIME_MESSAGE = "malformed record time"


def to_utc_instant(rows: DataFrame, col_name: str) -> Column:
    """Convert a string or timestamp column to UTC. Malformed strings become null."""
    dtype = dict(rows.dtypes)[col_name]
    if dtype == "string":
        return parse_record_time(col_name)
    if dtype == "timestamp":
        return to_utc_ntz(col_name)
    return column(col_name).cast("timestamp_ntz")


def has_malformed_time(rows: DataFrame, names: Sequence[str]) -> Column:
    """Return a predicate for rows with a malformed timestamp string in any named column."""
    return any_of(is_malformed_time(name) for name in _text_columns(rows, names))


def parse_times(
    rows: DataFrame, names: Sequence[str], strict: bool = True
) -> DataFrame:
    """Convert the named columns to UTC timestamps.

    If ``strict``, a malformed string fails the Spark job that reads it; otherwise it becomes null.
    Spark short-circuits a comparison whose first operand is null, so a null timestamp also
    triggers validation of the row's other time columns.
    """
    timestamps = {name: to_utc_instant(rows, name) for name in names}
    if strict and _text_columns(rows, names):
        malformed = _first_malformed(rows, names)
        message = concat(lit(f"{MALFORMED_TIME_MESSAGE}: "), malformed)
        error_expr = when(malformed.isNotNull(), raise_error(message))
        timestamps = {
            name: coalesce(value, error_expr) for name, value in timestamps.items()
        }
    return rows.withColumns(timestamps)


def require_wellformed_times(rows: DataFrame, names: Sequence[str]) -> None:
    """Eagerly scan the named columns and raise ``MalformedTimeError`` on any malformed string.

    Strict parsing is lazy and misses rows that a join filters out first. Call this when a job must
    fail before writing any output.
    """
    if not _text_columns(rows, names):
        return
    malformed_df = rows.select(_first_malformed(rows, names).alias("text"))
    count, example = malformed_df.agg(F.count("text"), F.min("text")).first()
    if count:
        raise MalformedTimeError(
            f"{MALFORMED_TIME_MESSAGE} in {count} rows, such as {example!r}"
        )


def _text_columns(rows: DataFrame, names: Sequence[str]) -> list[str]:
    dtypes = dict(rows.dtypes)
    return [name for name in names if dtypes[name] == "string"]


def _first_malformed(rows: DataFrame, names: Sequence[str]) -> Column:
    return coalesce(
        *(
            when(parse_record_time(name).isNull(), column(name))
            for name in _text_columns(rows, names)
        )
    )
