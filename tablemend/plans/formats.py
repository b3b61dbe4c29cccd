"""Support for additional menu date and record timestamp formats that an export may declare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, trim

from tablemend.dataset import Dataset
from tablemend.functions.dates import parse_date, parse_iso_date
from tablemend.functions.times import parse_record_time, parse_timestamp
from tablemend.sources.schemas import TIMESTAMP_COLUMNS


def standardize_datetime_formats(
    data: Dataset, date_formats: Sequence[str] = (), time_formats: Sequence[str] = ()
) -> Dataset:
    """Convert dates and timestamps from the declared formats to the standard format.

    A date format is a key of ``dates.DATE_FORMATS`` or a Spark pattern such as ``dd.MM.yyyy``; a
    time format is always a pattern. The standard format is tried first, then each declared format
    in order. Values that match none are left unchanged, to be ignored or rejected downstream as
    usual.
    """

    def standardize_menus() -> DataFrame:
        parsed_dates = (parse_date(trim("date"), fmt) for fmt in date_formats)
        return _reformat_columns(
            data["menu"], {"date": [parse_iso_date("date"), *parsed_dates]}
        )

    def standardize_items() -> DataFrame:
        parse_exprs = {
            name: [
                parse_record_time(name),
                *(parse_timestamp(name, fmt) for fmt in time_formats),
            ]
            for name in TIMESTAMP_COLUMNS
        }
        return _reformat_columns(data["menu_item"], parse_exprs)

    standardized = data.replace(menu=standardize_menus) if date_formats else data
    return (
        standardized.replace(menu_item=standardize_items)
        if time_formats
        else standardized
    )


def _reformat_columns(df: DataFrame, parse_exprs: dict[str, list[Column]]) -> DataFrame:
    string_columns = [
        name for name, dtype in df.dtypes if name in parse_exprs and dtype == "string"
    ]
    return df.withColumns(
        {
            name: coalesce(coalesce(*parse_exprs[name]).cast("string"), name)
            for name in string_columns
        }
    )
