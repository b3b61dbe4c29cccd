"""Helpers for record timestamps: UTC row creation and update times, ingested as strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    substring,
    substring_index,
    try_to_timestamp,
    unix_micros,
    when,
)

from tablemend.functions.names import ColumnLike, column

# A date and time with an optional UTC suffix.
RECORD_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?: UTC|Z|\+00:00)?\z"
)


def parse_record_time(text: ColumnLike) -> Column:
    """Parse a record timestamp as a UTC ``timestamp_ntz``. Return null if it is invalid."""
    text = column(text)
    local_part = substring_index(text, " UTC", 1)
    return when(text.rlike(RECORD_TIME_PATTERN), local_part.try_cast("timestamp_ntz"))


def parse_timestamp(text: ColumnLike, pattern: str) -> Column:
    """Parse like ``parse_record_time``, but with a Spark datetime pattern.

    UTC is assumed if the pattern has no time zone field.
    """
    text = column(text)
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = concat(text, lit("|Z"))
        pattern = f"{pattern}|X"
    return to_utc_ntz(try_to_timestamp(text, lit(pattern)))


def to_utc_ntz(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    since_epoch = unix_micros(column(timestamp)) * expr("INTERVAL 1 MICROSECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def is_malformed_time(text: ColumnLike) -> Column:
    """Return true for an unparseable record timestamp. Null counts as missing, not malformed."""
    return column(text).isNotNull() & parse_record_time(text).isNull()


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return (column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "long"
    )


def format_year(timestamp: ColumnLike) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY``."""
    return substring(column(timestamp).cast("date").cast("string"), 1, 4)


def format_year_month(timestamp: ColumnLike) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM``."""
    return substring(column(timestamp).cast("date").cast("string"), 1, 7)
