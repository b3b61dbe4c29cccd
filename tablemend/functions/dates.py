"""Parsing of manually entered dates. These expressions never raise on malformed text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    when,
)

from tablemend.functions.names import ColumnLike, column
from tablemend.functions.times import parse_timestamp

# Date range of a 64-bit nanosecond timestamp. Years outside it are treated as typos.
SUPPORTED_DATE_RANGE = (date(1677, 9, 22), date(2262, 4, 11))

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Regex patterns for the recognised date formats, keyed by format name.
DATE_FORMATS = {
    "iso": r"^(\d{4})-(\d\d)-(\d\d)\z",
    "slashes": r"^(\d\d)/(\d\d)/(\d{4})\z",
    "spelled": rf"(?i)^(\d\d?) ({'|'.join(MONTH_NAMES)}) (\d{{4}})\z",
    "year": r"^(\d{4})\z",
}


def is_supported_date(value: ColumnLike) -> Column:
    """Return whether a date is within ``SUPPORTED_DATE_RANGE``."""
    min_date, max_date = (
        lit(bound.isoformat()).cast("date") for bound in SUPPORTED_DATE_RANGE
    )
    return column(value).between(min_date, max_date)


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date. Return null if it is invalid or out of range."""
    text = column(text)
    in_range = text.between(*(bound.isoformat() for bound in SUPPORTED_DATE_RANGE))
    return when(in_range & text.rlike(DATE_FORMATS["iso"]), text.try_cast("date"))


def date_form(text: ColumnLike) -> Column:
    """Return the name of the format in ``DATE_FORMATS`` that fully matches ``text``, or null."""
    text = column(text)
    return coalesce(
        *(when(text.rlike(regex), name) for name, regex in DATE_FORMATS.items())
    )


def parse_date_any_format(text: ColumnLike) -> Column:
    """Parse a Gregorian date in any of ``DATE_FORMATS``. A bare year defaults to 1 January."""
    text = column(text)

    def extract(fmt: str, group: int) -> Column:
        return regexp_extract(text, DATE_FORMATS[fmt], group)

    month = array_position(lit(MONTH_NAMES), lower(extract("spelled", 2))).cast(
        "string"
    )
    ymd_by_format = {
        "iso": text,
        "slashes": regexp_replace(text, DATE_FORMATS["slashes"], "$3-$1-$2"),
        "spelled": concat_ws("-", extract("spelled", 3), month, extract("spelled", 1)),
        "year": concat(text, lit("-01-01")),
    }
    parsed_date = coalesce(
        *(
            when(text.rlike(DATE_FORMATS[fmt]), value)
            for fmt, value in ymd_by_format.items()
        )
    ).try_cast("date")
    return when(F.year(parsed_date) > 0, parsed_date)


def parse_date(text: ColumnLike, fmt: str) -> Column:
    """Parse a date using a ``DATE_FORMATS`` key or a Spark datetime pattern.

    Return null if the date is invalid or outside ``SUPPORTED_DATE_RANGE``.
    """
    text = column(text)
    if fmt in DATE_FORMATS:
        parsed_date = when(text.rlike(DATE_FORMATS[fmt]), parse_date_any_format(text))
    else:
        parsed_date = parse_timestamp(text, fmt).cast("date")
    return when(is_supported_date(parsed_date), parsed_date)


def floor_to_decade(year: ColumnLike) -> Column:
    """Round a year down to a multiple of ten."""
    year = column(year)
    return year - pmod(year, lit(10))
