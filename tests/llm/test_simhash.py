"""Tests that SimHash clusters match a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import takewhile

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, right

from tablemend.llm.duplicates.gray_index import link_fingerprints
from tablemend.llm.duplicates.jobs import near_duplicate_texts
from tablemend.llm.duplicates.simhash import drop_near_duplicates, cluster_by_simhash
from tablemend.sources.folders import read_parquet
from tablemend.sources.literals import create_literal_df
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    label_connected_components,
)
from tests.support.plans import (
    get_physical_plan,
    recorded_frames,
    find_unscalable_operators,
)
from tests.support.tables import collect_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    return label_connected_components(
        np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    )


def test_job_matches_brute_force_on_edge_case_long_and_near_duplicate_texts(
    spark, tmp_path
):
    variants = [
        prose(seed, 600) + " x" * extra for seed in range(12) for extra in range(4)
    ]
    texts = [*EDGE_CASE_TEXTS, *variants, variants[0].upper(), prose(99, 70_000)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = reference_groups(fingerprints, 2)
    assert any(
        fingerprints[doc_id] != fingerprints[group]
        for doc_id, group in enumerate(groups)
    )
    assert collect_sorted_tuples(
        near_duplicate_texts(spark, support.write_corpus(tmp_path, texts))
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in enumerate(groups)
    ]


@pytest.mark.parametrize(
    "max_distance, segment_rows", [(0, 64), (2, 3), (2, 2048), (5, 50)]
)
def test_index_components_match_brute_force(
    spark, many_partitions, max_distance, segment_rows
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    for i in range(1200):
        # A third of the fingerprints form a dense cluster around one value; the rest form chains.
        base = fingerprints[5] if i < 500 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = np.unique(np.array(fingerprints, np.uint64).view(np.int64))

    fingerprints_df = create_literal_df(spark, zip(signed.tolist()), "fingerprint long")
    edges = link_fingerprints(fingerprints_df, max_distance, segment_rows).toArrow()
    adjacency = np.zeros((len(signed), len(signed)), bool)
    adjacency[
        tuple(np.searchsorted(signed, edges[column]) for column in ("node", "root"))
    ] = True
    assert label_connected_components(adjacency | adjacency.T) == reference_groups(
        signed.view(np.uint64), max_distance
    )


@pytest.fixture
def odd_rows(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (4, "A  b"),
        (4, "c"),
        (None, "c"),
        (None, "d"),
        (9, None),
        (8, ""),
    ]
    docs = create_literal_df(spark, rows, "doc_id long, text string")
    return support.add_placeholder_columns(
        docs, "id node identity fingerprint component_id"
    )


def test_assigns_components_to_duplicate_rows_and_null_ids(odd_rows):
    assert collect_sorted_tuples(
        cluster_by_simhash(odd_rows), "doc_id", "component_id"
    ) == [
        (None, None),
        (None, 4),
        *[(4, 4)] * 4,
        (8, 8),
        (9, 8),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(odd_rows):
    deduped_df = drop_near_duplicates(odd_rows)
    assert deduped_df.columns == odd_rows.columns
    assert collect_sorted_tuples(
        deduped_df, "doc_id", right("text", lit(1)), "identity"
    ) == [
        (doc_id, suffix, "identity")
        for doc_id, suffix in [(None, "c"), (None, "d"), (4, "b"), (8, "")]
    ]


def test_texts_are_shuffled_once_and_every_join_has_keys(spark, configure, small_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with recorded_frames() as dfs:
        deduped_df = drop_near_duplicates(read_parquet(spark, small_dir, "documents"))
    assert not any(
        find_unscalable_operators(get_physical_plan(df)) for df in [*dfs, deduped_df]
    )
    nodes_above_scan = takewhile(
        lambda node: "FileScan" not in node[1], get_physical_plan(deduped_df)
    )
    assert sum(operator.startswith("Exchange") for _, operator in nodes_above_scan) == 1


def test_empty_table(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []
