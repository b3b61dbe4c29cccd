"""Lexicon and regex labeling functions and feature extraction for toxicity, run on executors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemend.llm.arrays import distinct_values, flatten_lists, offsets_to_row_indices
from tablemend.llm.filters.lexicons import STEM_LENGTHS, STEM_MARK, split_words

# Phrases and typography that are common in abusive text.
PATTERNS = {
    "name calling": r"(?i)\byou(?:'re| are) (?:such |nothing but |just )an? ",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|hate) (?:you|yourself)\b",
    "masked swearing": r"(?i)\b[a-z]{1,2}[*#@$]{1,3}[a-z]{1,4}\b",
    "shouting": r"(?:\b[A-Z]{3,}[ !,.]+){4}",
    "exclaiming": r"![!?]",
}

# Minimum hit count and hits per word for a lexicon's "dense" labeling function to fire.
_DENSE_HITS, _DENSE_SHARE = 2, 0.004

# The density feature saturates at this hit rate, and shorter texts count as this many words.
_FULL_SHARE, _MIN_WORDS = 0.02, 100


class LabelingFunctions:
    """Two labeling functions per lexicon (any hit and dense hits), plus one per regex pattern."""

    def __init__(self, lexicons: Mapping[str, Sequence[str]]):
        self.lexicons = dict(lexicons)
        self.terms = sorted(set().union(*lexicons.values()))
        self.names = [
            *(f"{mode} {name}" for mode in ("any", "dense") for name in lexicons),
            *PATTERNS,
        ]
        self._members = np.array(
            [np.isin(self.terms, lexicon) for lexicon in lexicons.values()], float
        ).T

    def examine(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 0/1 vote matrix and the linear model's feature matrix, one row per text.

        The features are an intercept, the text length, the density of each lexicon, the votes,
        and a presence indicator for each term.
        """
        term_counts, word_counts = self._count_terms(texts)
        lexicon_hits = term_counts @ self._members
        hit_rates = lexicon_hits / np.maximum(word_counts, _MIN_WORDS)[:, None]
        matches = (
            pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
        )
        is_dense = (lexicon_hits >= _DENSE_HITS) & (hit_rates >= _DENSE_SHARE)
        votes = np.column_stack([lexicon_hits > 0, is_dense, *matches]).astype(np.uint8)
        length = np.round(np.log2(1 + word_counts)) / 10
        densities = np.minimum(hit_rates / _FULL_SHARE, 1)
        features = np.column_stack(
            [np.ones(len(texts)), length, densities, votes, term_counts > 0]
        )
        return votes, features.astype(np.float32)

    def _count_terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the term counts and the word count of each text.

        A word counts towards both its exact term and its shortest matching stem.
        """
        words, offsets = flatten_lists(split_words(texts))
        vocab, vocab_indices = distinct_values(words)
        stems = [term[:-1] if term.endswith(STEM_MARK) else None for term in self.terms]
        terms, stems = (pa.array(values, vocab.type) for values in (self.terms, stems))
        stem_matches = (
            pc.index_in(pc.utf8_slice_codeunits(vocab, 0, n), stems)
            for n in STEM_LENGTHS
        )

        counts = np.zeros((len(texts), len(terms)), np.float32)
        row_ids = offsets_to_row_indices(offsets)
        for matches in (pc.index_in(vocab, terms), pc.coalesce(*stem_matches)):
            term_ids = matches.fill_null(-1).to_numpy()[vocab_indices]
            np.add.at(counts, (row_ids[term_ids >= 0], term_ids[term_ids >= 0]), 1)
        return counts, np.diff(offsets)
