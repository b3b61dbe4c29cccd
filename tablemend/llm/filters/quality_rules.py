"""Quality rules that reject texts whose character or word frequencies match no language profile."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_min,
    greatest,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tablemend.functions.missing import holds, null_to_zero
from tablemend.functions.names import column
from tablemend.llm.columns import typed_literal, let, text_or_empty, with_struct_fields
from tablemend.llm.filters.language_references import LanguageProfile
from tablemend.llm.filters.text_statistics import (
    base_counts,
    class_shares,
    jensen_shannon_distance,
    extract_letter_words,
    total,
    word_counts,
)

_PROFILES_TYPE = """array<struct<
    language: string, class_shares: array<double>, words: array<string>, word_shares: array<double>
>>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet. Below ``min_words``, its histograms are unreliable.

    The sum of the squared character class and word distances must not exceed
    ``max_distance**2 + noise / n_words``. The noise term allows for the higher sampling variance
    of short texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 0.25
    noise: float = 6.0


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add the ``text_statistics.base_counts`` fields, ``base_failed``, the distances and ``kept``.

    ``base_failed`` flags texts that are too short or too repetitive. ``class_distance`` and
    ``word_distance`` are the Jensen-Shannon distances to the profile of ``nearest_language``,
    regardless of the declared language. ``kept`` is true if the text meets all ``thresholds``.
    If the optional ``language_column`` names a language without a profile, the word distance is
    excluded from that check. Uses only built-in expressions and needs no shuffle.

    A null or empty text has counts of 0 and fails the base rules. Ties between languages are
    broken by name. With no profiles, the distances are null and only the base rules apply.
    Existing columns with the same names as the added ones are overwritten; all other columns and
    duplicate rows are preserved.
    """
    return with_struct_fields(
        docs, _quality_result(docs, profiles, thresholds, text_column, language_column)
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input schema."""
    # With a plain predicate, Spark would infer an extra null check and evaluate every text twice.
    return docs.where(
        holds(
            _quality_result(
                docs, profiles, thresholds, text_column, language_column
            ).kept
        )
    )


def _quality_result(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
    text_column: str,
    language_column: str,
) -> Column:
    declared_lang = (
        column(language_column) if language_column in docs.columns else lit(None)
    )
    has_no_profile = ~declared_lang.cast("string").isin(
        [profile.language for profile in profiles]
    )

    def apply_thresholds(counts: Column, nearest: Column) -> Column:
        is_repetitive = (
            100 * counts.n_repeat_words > thresholds.max_repeat_percent * counts.n_words
        )
        base_failed = (counts.n_words < thresholds.min_words) | is_repetitive
        max_sq_distance = thresholds.max_distance**2 + try_divide(
            lit(thresholds.noise), counts.n_words
        )
        word_distance = when(has_no_profile, 0.0).otherwise(nearest.word_distance)
        is_outlier = holds(
            nearest.class_distance**2 + word_distance**2 > max_sq_distance
        )
        new_fields = {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_outlier),
            "nearest_language": nearest.language,
            "class_distance": nearest.class_distance,
            "word_distance": nearest.word_distance,
        }
        for name, value in new_fields.items():
            counts = counts.withField(name, value)
        return counts

    def evaluate_text(text: Column) -> Column:
        metrics = struct(
            base_counts(text).alias("counts"),
            _nearest_profile_distances(text, profiles).alias("near"),
        )
        return let(metrics, lambda m: apply_thresholds(m.counts, m.near))

    return let(text_or_empty(text_column), evaluate_text)


def _nearest_profile_distances(
    text: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    profile_array = typed_literal(
        [profile._asdict() for profile in profiles], _PROFILES_TYPE
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def build_histograms(words: Column) -> Column:
        return struct(
            class_shares(text).alias("classes"),
            word_counts(words, vocabulary).alias("counts"),
            greatest(size(words), lit(1)).alias("size"),
        )

    def compute_distances(stats: Column, profile: Column) -> Column:
        word_freqs = transform(
            profile.words, lambda word: null_to_zero(stats.counts[word]) / stats.size
        )
        word_distributions = map(_with_remainder, (word_freqs, profile.word_shares))
        distances = struct(
            profile.language,
            jensen_shannon_distance(stats.classes, profile.class_shares).alias(
                "class_distance"
            ),
            jensen_shannon_distance(*word_distributions).alias("word_distance"),
        )
        return let(
            distances,
            lambda d: struct(d.class_distance + d.word_distance, d.alias("d")),
        )

    return let(
        let(extract_letter_words(text), build_histograms),
        lambda stats: array_min(
            transform(profile_array, lambda profile: compute_distances(stats, profile))
        ).d,
    )


def _with_remainder(shares: Column) -> Column:
    """Append the combined relative frequency of all other words to those of the common words."""
    return let(
        shares, lambda freqs: array_append(freqs, greatest(1 - total(freqs), lit(0.0)))
    )
