"""Extraction of candidate PII spans, with their votes and features, as one array expression."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    flatten,
    length,
    lit,
    lower,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tablemend.functions.missing import holds
from tablemend.llm.columns import let, find_matches, inclusive_scan
from tablemend.llm.privacy.kinds import KINDS, PiiKind, VoteRule

LABELERS = ("shape", "gazetteer", "context")

# Regex features the span classifier uses besides the votes, for the span and its left context.
SPAN_FEATURES = (r"^.{16}", r"[0-9]", r"\p{Lu}", r"[ -]")
CONTEXT_FEATURES = (r"""[=:][ "']*$""", r"(^|[.!?\n])\s*$")

_CONTEXT_CHARACTERS = 32


def candidates(text: Column) -> Column:
    """Return an array of structs with ``start``, ``end``, ``kind``, ``base`` and ``signals``.

    ``kind`` is an index into ``KINDS``. ``signals`` holds a vote (1, -1 or 0) from each of the
    ``LABELERS``, followed by the 0/1 features.
    """
    hints = list(dict.fromkeys(kind.hint for kind in KINDS))
    has_hint = array(*(text.rlike(hint) if hint else lit(True) for hint in hints))

    def find_all_candidates(has_hint: Column) -> Column:
        candidates_by_kind = [
            when(
                has_hint[hints.index(kind.hint)],
                _find_candidates_of_kind(text, index, kind),
            )
            for index, kind in enumerate(KINDS)
        ]
        return flatten(array_compact(array(*candidates_by_kind)))

    return let(has_hint, find_all_candidates)


def _find_candidates_of_kind(text: Column, kind_index: int, kind: PiiKind) -> Column:
    """Return the candidates of one PII kind, or null if there are none.

    Spark does not expose match offsets, so they come from a running sum of match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            span = matches[i]
            left_context = lower(right(gaps[i], lit(_CONTEXT_CHARACTERS)))
            return struct(
                (end - length(span)).alias("start"),
                end.alias("end"),
                lit(kind_index).alias("kind"),
                (holds(kind.validate(span)) if kind.validate else lit(False)).alias(
                    "base"
                ),
                let(
                    left_context, lambda context: _extract_signals(kind, span, context)
                ).alias("signals"),
            )

        lengths = transform(matches, lambda span, i: length(gaps[i]) + length(span))
        return transform(inclusive_scan(lengths, add), build_candidate)

    def locate_if_nonempty(matches: Column) -> Column:
        gaps = split(text, kind.pattern)
        return when(
            size(matches) > 0, let(gaps, lambda gaps: locate_matches(matches, gaps))
        )

    return let(find_matches(text, kind.pattern), locate_if_nonempty)


def _extract_signals(kind: PiiKind, span: Column, context: Column) -> Column:
    def matches_gazetteer(entries: str) -> Column:
        return lower(span).rlike(
            rf"(?<!\p{{L}})({'|'.join(entries.split())})(?!\p{{L}})"
        )

    def apply_rule(rule: VoteRule, matcher: Callable[[str], Column]) -> Column:
        vote = lit(0)
        for condition, value in ((rule.contra, -1), (rule.pro, 1)):
            if condition is not None:
                is_met = condition(span) if callable(condition) else matcher(condition)
                vote = when(is_met, value).otherwise(vote)
        return vote

    return array(
        apply_rule(kind.shape, lambda pattern: span.rlike(f"^(?:{pattern})")),
        apply_rule(kind.gazetteer, matches_gazetteer),
        apply_rule(kind.context, context.rlike),
        *(span.rlike(pattern).cast("int") for pattern in SPAN_FEATURES),
        *(context.rlike(pattern).cast("int") for pattern in CONTEXT_FEATURES),
    )
