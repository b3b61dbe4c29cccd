"""Character and word frequency profiles for each language in a corpus.

Profiles use medians, which are robust to low-quality text and large groups of duplicates, so they
can be fitted on the same corpus that is being filtered.
"""

from __future__ import annotations

from collections import defaultdict
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log1p,
    log2,
    map_from_entries,
    octet_length,
    row_number,
    struct,
    when,
)

from tablemend.functions.names import column
from tablemend.llm.columns import let, text_or_empty
from tablemend.llm.filters.text_statistics import (
    CHARACTER_CLASSES,
    class_shares,
    extract_letter_words,
)
from tablemend.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

# Maximum length of a common word. Function words, which distinguish prose from lists, are short.
_FUNCTION_WORD_LETTERS = 5

# Texts are bucketed by length, which keeps near-duplicates together.
_NUM_BUCKETS = 9


class LanguageProfile(NamedTuple):
    """Typical relative frequencies of a language's character classes and common ``words``."""

    language: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def fit_language_profiles(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    common_words: int = 20,
    min_documents: int = 10,
    max_languages: int = 200,
) -> list[LanguageProfile]:
    """Fit profiles for the top ``max_languages`` languages by document count.

    Languages with fewer than ``min_documents`` documents are skipped. All texts are used except
    null and empty ones. Texts with a null language are grouped under ``UNDETERMINED_LANGUAGE``.
    Empty input returns no profiles.
    """
    language = coalesce(
        column(language_column).cast("string"), lit(UNDETERMINED_LANGUAGE)
    )
    texts = docs.where(column(text_column) != "")
    texts = texts.select(
        language.alias("language"), text_or_empty(text_column).alias("text")
    )

    # Round the frequencies so that an exact median needs only about a thousand counters.
    medians = [
        F.median(F.round(col("shares")[i], 3))
        for i in range(len(CHARACTER_CLASSES) + 2)
    ]
    text_freqs = texts.select(
        "language", let(col("text"), class_shares).alias("shares")
    )
    stats = text_freqs.groupBy("language").agg(
        array(*medians), count("*").alias("documents")
    )
    stats = stats.where(col("documents") >= min_documents)
    top_languages = stats.orderBy(desc("documents"), "language").limit(max_languages)
    class_freqs = {lang: freqs for lang, freqs, _ in top_languages.collect()}

    word_freqs = _compute_common_word_frequencies(
        texts.where(col("language").isin(*class_freqs)), 2 * common_words
    )
    profiles = []
    for lang, freqs in class_freqs.items():
        top_words = sorted(
            word_freqs[lang], key=lambda word: (-word_freqs[lang][word], word)
        )[:common_words]
        normalized = [freq / (sum(freqs) or 1) for freq in freqs]
        profiles.append(
            LanguageProfile(
                lang, normalized, top_words, [word_freqs[lang][w] for w in top_words]
            )
        )
    return profiles


def _compute_common_word_frequencies(
    texts: DataFrame, num_words: int
) -> dict[str, dict[str, float]]:
    """Return ``num_words`` common words per language with their median frequency across buckets."""
    bucket = (floor(_NUM_BUCKETS * log2(octet_length("text"))) % _NUM_BUCKETS).alias(
        "lot"
    )
    words = texts.select("language", bucket, "text")
    words = words.select(
        "language", "lot", explode(extract_letter_words(col("text"))).alias("word")
    )
    short_word = when(length("word") <= _FUNCTION_WORD_LETTERS, col("word")).alias(
        "word"
    )
    counts = materialize(
        words.groupBy("language", "lot", short_word).count(), "word-counts"
    )

    bucket_sizes = defaultdict(dict)
    for lang, bucket_id, size in (
        counts.groupBy("language", "lot").sum("count").collect()
    ):
        bucket_sizes[lang][bucket_id] = size

    by_word = counts.where("word IS NOT NULL").groupBy("language", "word")
    by_word = by_word.agg(
        map_from_entries(collect_list(struct("lot", "count"))).alias("by_lot"),
        F.round(F.sum(log1p("count")), 6).alias("spread"),
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("spread"), "word")
    )
    median_freqs = defaultdict(dict)
    for row in (
        by_word.withColumn("place", rank).where(col("place") <= num_words).collect()
    ):
        sizes = bucket_sizes[row.language].items()
        median_freqs[row.language][row.word] = median(
            row.by_lot.get(i, 0) / size for i, size in sizes
        )
    return median_freqs
