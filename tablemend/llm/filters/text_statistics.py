"""Per-text counts and histograms, computed with built-in expressions that need no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tablemend.llm.columns import index_range, let, find_matches, shingle, split_words

SYMBOL = r"[#*$%&|<>]"

# Lowercase or caseless letters, uppercase letters, prose punctuation, digits and whitespace.
# Histograms add a leading bin for spaces and a trailing bin for all other characters. Java matches
# a plain range much faster than a union of Unicode properties, so a to z are tried first.
CHARACTER_CLASSES = (
    r"(?:[a-z]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}])",
    r"[\p{Lu}\p{Lt}]",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}]""",
    r"\p{N}",
    r"[\s\p{Z}]",
)

_NON_LETTER_PATTERN = r"(?=[^a-z ])[^\p{L}\p{M}]"

_WINDOW_WORDS = 3


def base_counts(text: Column) -> Column:
    """Return a struct of basic counts for a text.

    The fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. A duplicate line is a non-blank line equal to an earlier one. A repeated
    word is part of a trigram that occurs more than once in the text.
    """

    def compute_counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        fields = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": size(find_matches(text, SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(split_words(text), compute_counts)


def class_shares(text: Column) -> Column:
    """Return the relative frequency of each character class, or all zeros for an empty text."""

    def compute_remaining_lengths(remaining: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return array(F.length(remaining))
        stripped = regexp_replace(remaining, f"{patterns[0]}++", "")
        tail_lengths = let(
            stripped, lambda s: compute_remaining_lengths(s, patterns[1:])
        )
        return array_prepend(tail_lengths, F.length(remaining))

    def to_frequencies(lengths: Column) -> Column:
        def to_frequency(length: Column, index: Column) -> Column:
            num_removed = length - coalesce(get(lengths, index + 1), lit(0))
            return num_removed / greatest(lengths[0], lit(1))

        return transform(lengths, to_frequency)

    without_spaces = replace(text, lit(" "))
    lengths = let(
        without_spaces, lambda s: compute_remaining_lengths(s, CHARACTER_CLASSES)
    )
    return let(array_prepend(lengths, F.length(text)), to_frequencies)


def extract_letter_words(text: Column) -> Column:
    """Tokenize a text into lowercase runs of letters and combining marks."""
    return array_remove(
        split(regexp_replace(lower(text), _NON_LETTER_PATTERN, " "), " "), ""
    )


def word_counts(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a map from each ``vocabulary`` word found in ``words`` to its occurrence count."""

    def count_matches(matches: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return struct(word, size(matches) - size(array_remove(matches, word)))

        return map_from_entries(transform(array_distinct(matches), build_entry))

    return let(F.filter(words, lambda word: word.isin(*vocabulary)), count_matches)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance of two distributions, from 0 (equal) to 1 (disjoint)."""

    def divergence_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = zip_with(
        left, right, lambda p, q: divergence_term(p, q) + divergence_term(q, p)
    )
    return sqrt(greatest(total(terms), lit(0.0)))


def total(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by a short hash first, so only candidate duplicates are sorted as strings.
    """

    def pack_hash_and_index(index: Column) -> Column:
        ngram = (words[index + offset] for offset in range(_WINDOW_WORDS))
        return shiftleft(xxhash64(*ngram), 32) + index

    def resolve_ngram(entry: Column) -> Column:
        index = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            shingle(words, index, _WINDOW_WORDS).alias("window"), index.alias("at")
        )

    entries = transform(
        index_range(size(words) - _WINDOW_WORDS + 1), pack_hash_and_index
    )
    candidates = _filter_to_duplicate_keys(entries, lambda entry: shiftright(entry, 32))
    duplicates = _filter_to_duplicate_keys(
        transform(candidates, resolve_ngram), lambda entry: entry.window
    )
    covered_positions = transform(
        duplicates, lambda entry: sequence(entry.at, entry.at + _WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` is not unique. ``key`` must be their primary sort key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(get(ordered, index - 1)), key(get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(sort_array(entries), filter_adjacent_duplicates)
