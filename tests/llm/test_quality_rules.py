"""Tests that the quality rules count exactly, keep prose and reject out-of-distribution text."""

import math

import pytest

from tablemend.llm.filters.jobs import quality_verdicts
from tablemend.llm.filters.language_references import (
    LanguageProfile,
    fit_language_profiles,
)
from tablemend.llm.filters.quality_rules import drop_low_quality, evaluate_quality
from tablemend.llm.sql import BASE_COUNTS_SQL
from tablemend.sources.literals import create_literal_df
from tests.llm import support
from tests.llm.support import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    junk,
    prose,
)
from tests.support.plans import recorded_frames
from tests.support.tables import assert_matches_sql, collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


@pytest.fixture(scope="module")
def references(spark):
    """Fit language profiles on a corpus with some junk and one-third near-duplicate spam."""
    rows = [
        (lang, prose(seed, 60 + 9 * seed, lang))
        for lang in ("en", "de")
        for seed in range(60)
    ]
    rows += [("en", junk(seed)) for seed in range(8)] + [(None, None), ("xx", junk(1))]
    rows += [
        (lang, "BUY NOW " * 900 + str(n)) for lang in ("en", "de") for n in range(32)
    ]
    return fit_language_profiles(
        create_literal_df(spark, rows, "lang string, text string"), common_words=12
    )


def test_base_counts_match_sql_on_edge_case_and_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(8)),
        *support.generate_fuzz_texts(200),
        "a a a",
        "a a a a",
    ]
    texts += [prose(0, 150_000), "same line\n" * 50_000, prose(1, 49), prose(1, 50)]
    folder = support.write_corpus(tmp_path, texts, langs=[None] * len(texts))
    assert_matches_sql(
        quality_verdicts(spark, folder).select(BASE_COLUMNS), folder, BASE_COUNTS_SQL
    )


def test_job_matches_sql_on_sample_data_without_python_operators(spark, small_dir):
    with recorded_frames() as frames:
        verdicts = quality_verdicts(spark, small_dir)
    assert not any(map(support.python_operators, [*frames, verdicts]))
    assert_matches_sql(verdicts.select(BASE_COLUMNS), small_dir, BASE_COUNTS_SQL)


def test_language_profiles_are_robust_to_junk_and_near_duplicates(references):
    assert {profile.language: set(profile.words) for profile in references} == {
        lang: set(words) for lang, words in COMMON_WORDS.items()
    }


def test_keeps_unseen_prose_and_rejects_unseen_junk(spark, references):
    clean_texts = [
        prose(1000 + n, n, lang)
        for lang in ("en", "de")
        for n in (50, 60, 80, 200, 5000)
    ]
    verdicts = evaluate_quality(
        documents(spark, clean_texts + [junk(n) for n in range(100, 112)]), references
    )
    assert collect_ordered_by_id(verdicts, "kept") == [True] * 10 + [False] * 12
    assert (
        collect_ordered_by_id(verdicts, "nearest_language")[:10]
        == ["en"] * 5 + ["de"] * 5
    )
    assert verdicts.where("NOT kept AND NOT base_failed").count() >= 9


def test_language_without_profile_is_evaluated_on_character_classes_only(
    spark, references
):
    rows = [
        (0, "de", prose(0, lang="de")),
        (1, "de", junk(1)),
        (2, "en", prose(0, lang="de")),
    ]
    docs = create_literal_df(spark, rows, "doc_id long, lang string, text string")
    english_profiles = [profile for profile in references if profile.language == "en"]
    assert collect_ordered_by_id(evaluate_quality(docs, english_profiles), "kept") == [
        True,
        False,
        False,
    ]


def test_uses_jensen_shannon_distance_and_breaks_ties_by_language_name(spark):
    def compute_js_distance(left, right):
        pairs = [*zip(left, right), *zip(right, left)]
        return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)

    class_frequencies = [0.2, 0.6, 0.1, 0.1, 0, 0, 0]
    tied_profiles = [
        LanguageProfile(name, class_frequencies, ["ab", "c"], [0.1, 0.2])
        for name in "yx"
    ]
    row = evaluate_quality(documents(spark, ["Ab ab, é1#"]), tied_profiles).first()
    assert row.nearest_language == "x"
    assert row.class_distance == pytest.approx(
        compute_js_distance([0.2, 0.4, 0.1, 0.1, 0.1, 0, 0.1], class_frequencies)
    )
    assert row.word_distance == pytest.approx(
        compute_js_distance([2 / 3, 0, 1 / 3], [0.1, 0.2, 0.7])
    )


def test_falls_back_to_base_rules_without_language_profiles(spark):
    verdicts = evaluate_quality(documents(spark, [None, junk(1)]), [])
    assert collect_sorted_tuples(verdicts, "kept", "word_distance") == [
        (False, None),
        (True, None),
    ]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, references):
    docs = create_literal_df(
        spark, [(None, prose(0))] * 2 + [(1, None)], "doc_id long, text string"
    )
    docs = support.add_placeholder_columns(docs, "result Kept words")
    assert (
        collect_sorted_tuples(drop_low_quality(docs, references))
        == collect_sorted_tuples(docs)[:2]
    )
    assert collect_sorted_tuples(
        evaluate_quality(docs, references), "doc_id", "result", "kept"
    ) == [
        (None, "result", True),
        (None, "result", True),
        (1, "result", False),
    ]


def test_empty_table(spark, tmp_path):
    assert quality_verdicts(spark, support.write_corpus(tmp_path, [])).collect() == []
