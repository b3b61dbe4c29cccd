"""Helpers for column names that come from data, such as CSV headers with dots or spaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def quoted(name: str) -> str:
    """Escape ``name`` as a backtick-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnLike) -> Column:
    """Convert a literal column name to a Column. A Column is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def make_unique_name(existing_names: Iterable[str], candidate: str) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
