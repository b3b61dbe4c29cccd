"""Detection and redaction of PII spans in text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tablemend.functions.missing import is_not_true
from tablemend.functions.names import column
from tablemend.llm.columns import (
    typed_literal,
    let,
    find_matches,
    inclusive_scan,
    text_or_empty,
)
from tablemend.llm.privacy.candidates import candidates
from tablemend.llm.privacy.kinds import KINDS
from tablemend.llm.privacy.span_model import SpanModel

# Indexing into a UTF-8 string is O(n), so long texts are split into blocks.
_BLOCK_CHARACTERS = 512


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add ``spans``, an array of structs with ``kind``, ``start``, exclusive ``end`` and ``base``.

    Offsets are zero-based code points, and spans are sorted in ``KINDS`` order, then by start. All
    base spans are included, even if they overlap. Any other candidate is included if ``model``
    accepts it and it is not contained in another span. No shuffle is needed.

    A null or empty text has no spans. Runtime is near linear in text length, even with long
    character runs or many spans. Duplicate rows and other columns are preserved; an existing
    ``spans`` column is overwritten.
    """

    def build_spans(text: Column) -> Column:
        keyed_spans = transform(
            _detect_spans(text, model), lambda s: struct(s.kind, s.start, s.alias("s"))
        )
        return transform(
            sort_array(keyed_spans).s,
            lambda span: span.withField("kind", _kind_name(span)),
        )

    return docs.withColumn("spans", let(text_or_empty(text_column), build_spans))


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a mask for its kind, such as ``<EMAIL>``.

    Overlapping spans are fully redacted. Texts without spans, including nulls, are unchanged.
    Duplicate rows and other columns are preserved.
    """

    def redact(text: Column) -> Column:
        return let(
            _detect_spans(text, model),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans)),
        )

    redacted = let(text_or_empty(text_column), redact)
    return docs.withColumn(text_column, coalesce(redacted, column(text_column)))


def _detect_spans(text: Column, model: SpanModel) -> Column:
    """Return base spans and non-nested accepted candidates, sorted by start, then longest first."""

    def sort_key(span: Column) -> Column:
        return struct(
            span.start, -span.end, ~span.base, span.dropFields("signals").alias("span")
        )

    def drop_nested(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda s, i: s.base | is_not_true(s.end <= get(max_ends, i - 1))
            )

        return let(_running_max_ends(spans), filter_by_end)

    accepted = F.filter(candidates(text), lambda span: span.base | model.accepts(span))
    return let(sort_array(transform(accepted, sort_key)).span, drop_nested)


def _running_max_ends(spans: Column) -> Column:
    """Return the inclusive running maximum of the spans' end offsets."""
    return inclusive_scan(spans.end, greatest)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            mask = concat(lit("<"), upper(_kind_name(span)), lit(">"))
            gap = when(
                start < span.start, _substring_from_blocks(blocks, start, span.start)
            )
            return concat_ws("", gap, when(span.end > start, mask))

        tail = substr(text, array_max(max_ends) + 1)
        return concat(array_join(transform(spans, build_segment), ""), tail)

    return let(
        find_matches(text, f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"),
        lambda blocks: let(
            _running_max_ends(spans), lambda ends: build_masked_text(blocks, ends)
        ),
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first, last = (
        floor(offset / _BLOCK_CHARACTERS).cast("int") for offset in (start, end - 1)
    )
    joined_blocks = array_join(
        transform(sequence(first, last), lambda i: blocks[i]), ""
    )
    return substr(joined_blocks, start % _BLOCK_CHARACTERS + 1, end - start)


def _kind_name(span: Column) -> Column:
    return typed_literal([kind.name for kind in KINDS], "array<string>")[span.kind]
