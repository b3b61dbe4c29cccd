"""Lexicons of abusive terms, both built in and induced from labelled texts.

A term is a lowercase word, or a stem such as ``idiot*`` that matches any word with that prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log,
    posexplode,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tablemend.functions.missing import null_to_zero
from tablemend.llm.arrays import binary_column, flatten_bytes, list_column
from tablemend.llm.characters import LETTER, classify_bytes
from tablemend.llm.workers import sliced_udf
from tablemend.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "*"

# Common abusive terms in English, German, French and Spanish.
GENERAL_LEXICONS = {
    "insults": """
        idiot* moron* imbecile cretin dumbass jerk loser losers scumbag stupid halfwit
        dummkopf trottel vollidiot abruti crétin imbécile estúpido imbécil gilipollas
    """.split(),
    "contempt": """
        pathetic worthless disgusting filth scum vermin subhuman
        abschaum widerlich ordure minable escoria asqueroso
    """.split(),
    "profanity": """
        fuck* shit shitty bullshit asshole bitch bastard
        scheiße arschloch merde putain connard mierda cabrón joder
    """.split(),
}

# Minimum lift (frequency in toxic texts relative to clean ones) and minimum log-likelihood ratio
# for each confidence level of the induced lexicons. The strictest level comes first.
_CONFIDENCE_THRESHOLDS = {"sure": (30, 16), "likely": (12, 8)}

# A term's support is capped at this many occurrences per text that contains it.
_OCCURRENCES_PER_TEXT = 3


def split_words(texts: pa.Array) -> pa.Array:
    """Tokenize each text into lowercase runs of letters."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_letter = classify_bytes(data) == LETTER
    is_start = np.append(True, ~is_letter)
    is_start[offsets] = True
    keep_mask = np.append(is_letter, True)
    words = binary_column(data[is_letter], np.flatnonzero(is_start[keep_mask])).view(
        pa.large_string()
    )
    return list_column(
        words, np.searchsorted(np.flatnonzero(is_start & keep_mask), offsets)
    )


def induce_lexicons(sample: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Return up to ``max_terms`` words and stems most associated with label 1, by confidence level.

    A term's support is the number of distinct words that precede it or follow it in texts with
    label 1, whichever is smaller. Duplicating a text therefore adds no new contexts.
    """
    words = sliced_udf(sample.sparkSession, split_words, "array<string>")("text").alias(
        "words"
    )
    texts = materialize(sample.select("draw", "label", words), "words")
    totals = dict(texts.groupBy("label").agg(F.sum(F.size("words"))).collect())
    lexicons = {
        f"{level} {term_type}": []
        for level in _CONFIDENCE_THRESHOLDS
        for term_type in ("words", "stems")
    }
    if not (totals.get(0) and totals.get(1)):
        return lexicons

    terms = _compute_term_support(texts.where("label = 1")).join(
        _count_term_occurrences(texts.where("label = 0")), "term", "left"
    )
    toxic_count = col("support")
    clean_count = null_to_zero("uses")
    lift = (toxic_count / totals[1]) / ((clean_count + 0.5) / totals[0])
    pooled_rate = (toxic_count + clean_count) / (totals[0] + totals[1])
    llr = _log_likelihood_term(
        toxic_count, pooled_rate * totals[1]
    ) + _log_likelihood_term(clean_count, pooled_rate * totals[0])
    levels = [
        when((lift >= min_lift) & (llr >= min_llr), name)
        for name, (min_lift, min_llr) in _CONFIDENCE_THRESHOLDS.items()
    ]
    scored = terms.select(
        "term", coalesce(*levels).alias("grade"), llr.alias("evidence")
    )
    top_terms = (
        scored.where("grade IS NOT NULL")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    for term, level, _ in top_terms.collect():
        lexicons[f"{level} {'stems' if term.endswith(STEM_MARK) else 'words'}"].append(
            term
        )
    return lexicons


def _compute_term_support(texts: DataFrame) -> DataFrame:
    def with_context(word: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            xxhash64(get("words", index + offset)) for offset in (-1, 1)
        )
        return struct(
            word.alias("word"), array(prev_hash, next_hash, "draw").alias("witnesses")
        )

    occurrences = texts.select(inline(transform("words", with_context))).select(
        _explode_terms(), "witnesses"
    )
    contexts = occurrences.select(
        "term", posexplode("witnesses").alias("side", "witness")
    ).distinct()
    prev_count, next_count, text_count = (
        count_if(col("side") == side) for side in range(3)
    )
    support = least(prev_count, next_count, _OCCURRENCES_PER_TEXT * text_count).alias(
        "support"
    )
    return (
        contexts.groupBy("term")
        .agg(support)
        .where(col("support") > _OCCURRENCES_PER_TEXT)
    )


def _count_term_occurrences(texts: DataFrame) -> DataFrame:
    counts = texts.select(explode("words").alias("word")).groupBy("word").count()
    return (
        counts.select(_explode_terms(), "count")
        .groupBy("term")
        .agg(F.sum("count").alias("uses"))
    )


def _explode_terms() -> Column:
    """Explode ``word`` into one row for the word itself and one for each of its stems."""
    stems = [
        when(length("word") >= size, concat(substring("word", 1, size), lit(STEM_MARK)))
        for size in STEM_LENGTHS
    ]
    return explode(array_compact(array("word", *stems))).alias("term")


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
