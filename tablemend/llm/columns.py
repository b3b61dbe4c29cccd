"""Built-in expressions that the corpus operators share."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    concat_ws,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from tablemend.functions.names import ColumnLike, column, make_unique_name

# What separates words besides the blank: U+0009 to U+000D.
_BREAKS = "\t\n\v\f\r"


def text_or_empty(text: ColumnLike) -> Column:
    """The text as valid UTF-8, with null as the empty text."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def typed_literal(value: object, data_type: str) -> Column:
    """Nested lists and dicts as one literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def find_matches(text: Column, pattern: str | Column) -> Column:
    """All leftmost matches of a pattern that do not overlap."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space. This is twice as fast as a pattern."""
    for character in _BREAKS:
        text = replace(text, lit(character), lit(" "))
    return array_remove(split(text, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """The integers from 0 to below ``count``; none if it is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingle(words: Column, start: Column, length: int) -> Column:
    """The words from index ``start``, ``length`` of them or as many as are left, space-joined."""
    return concat_ws(" ", *(get(words, start + step) for step in range(length)))


def inclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Each element combined with all before it, in a logarithmic number of passes."""

    def widen(totals: Column, reach: Column) -> Column:
        def widened(total: Column, at: Column) -> Column:
            return when(at >= reach, combine(totals[at - reach], total)).otherwise(
                total
            )

        return transform(totals, widened)

    passes = index_range(F.length(F.bin(size(values))))
    return aggregate(
        transform(passes, lambda n: F.pow(2, n).cast("int")), values, widen
    )


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """``rows`` with the fields of the struct ``result``, which replace columns of the same name."""
    name = make_unique_name(rows.columns, "result")
    rows = rows.withColumn(name, result)
    return (
        rows.drop(*rows.schema[name].dataType.names).select("*", f"{name}.*").drop(name)
    )
