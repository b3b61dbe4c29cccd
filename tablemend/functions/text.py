"""Clean manually entered names for display, or normalize them into keys for matching variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substr,
    substring,
    trim,
    upper,
)

from tablemend.functions.names import ColumnLike, column


def words(text: ColumnLike) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(column(text)), lit(r"[\p{L}\p{Nd}]+"), 0)


def sorted_distinct_words(text: ColumnLike) -> Column:
    """Return the distinct words in ``text`` as a sorted array."""
    return sort_array(array_distinct(words(text)))


def word_set_key(text: ColumnLike) -> Column:
    """Build a key that ignores case, punctuation, spacing and word order; null if no words."""
    return nullif(array_join(sorted_distinct_words(text), " "), lit(""))


def word_sequence_key(text: ColumnLike) -> Column:
    """Build a key that ignores case, punctuation and spacing.

    Word order and combining marks are preserved.
    """
    tokens = regexp_extract_all(lower(column(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return nullif(array_join(tokens, " "), lit(""))


def normalized_text_key(text: ColumnLike) -> Column:
    """Lowercase and trim text, collapsing spaces, tabs and line breaks. Return null if empty."""
    single_spaced = regexp_replace(lower(column(text)), r"[ \t\r\n]+", " ")
    return nullif(trim(single_spaced), lit(""))


def normalize_nfc(text: ColumnLike) -> Column:
    """Normalize text to Unicode NFC with a pandas UDF, since Spark has no built-in for it."""
    return pandas_udf(lambda series: series.str.normalize("NFC"), "string")(
        column(text)
    )


def clean_text(text: ColumnLike) -> Column:
    """Trim surrounding whitespace from free text and normalize line endings to LF."""
    trimmed = regexp_replace(column(text), r"(?U)\A\s++|(?<!\s)\s++\z", "")
    return regexp_replace(trimmed, r"\r\n?", "\n")


def clean_name(text: ColumnLike) -> Column:
    """Collapse whitespace in a name and strip uncertainty markers: ``[Inn?]`` becomes ``Inn``."""
    single_spaced = trim(regexp_replace(column(text), r"(?U)\s+", " "))
    return regexp_replace(single_spaced, r"^\[ ?([^\[\]]*?)[ ?]*\]\z", "$1")


def is_mixed_case(text: ColumnLike) -> Column:
    """Return whether text has both upper- and lowercase letters, a sign of intentional casing."""
    text = column(text)
    return (text != upper(text)) & (text != lower(text))


def sentence_case(text: ColumnLike) -> Column:
    """Uppercase the first character and lowercase the rest."""
    text = column(text)
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
