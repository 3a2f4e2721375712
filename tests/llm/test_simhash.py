"""Tests for SimHash, the Gray-order index and connected components against brute-force references."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from dockline.llm import queries
from dockline.llm.components import connected_components
from dockline.llm.gray_index import GrayIndex, gray_rank
from dockline.llm.simhash import (
    SimilarityConfig,
    fingerprint_components,
    near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, read_sample_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            frozenset({fingerprint}).union(*matching_groups)
        ]
    return set(groups)


def brute_force_group_assignments(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for group in reference_groups(fingerprint for _, fingerprint in doc_fingerprints):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return Counter(
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    )


def generate_clustered_fingerprints(seed, count):
    """Generate fingerprints, most of which are within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return sorted(set(fingerprints))


def collect_groups(components_df):
    groups = {}
    for node, component in components_df.collect():
        groups.setdefault(component, set()).add(node % 2**64)
    return set(map(frozenset, groups.values()))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("max_distance", [0, 4, 9])
def test_close_pairs_match_brute_force_per_shard(max_distance):
    fingerprints = np.array(generate_clustered_fingerprints(1, 1500) * 2, np.uint64)
    shards = np.minimum(np.random.default_rng(1).geometric(0.5, len(fingerprints)), 12)
    batches = GrayIndex(fingerprints, shards).close_pairs(max_distance)
    actual = sorted(
        sorted(pair)
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    )
    is_close = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ) & (shards[:, None] == shards)
    assert actual == np.argwhere(np.triu(is_close, 1)).tolist()


@pytest.mark.parametrize("shard_size", [40, 10_000])
def test_splitting_oversized_shards_preserves_components(harsh_spark, shard_size):
    fingerprints = generate_clustered_fingerprints(2, 700)
    fingerprints_df = harsh_spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    components_df = fingerprint_components(
        fingerprints_df, SimilarityConfig(shard_size=shard_size)
    )
    assert collect_groups(components_df) == {
        group for group in reference_groups(fingerprints) if len(group) > 1
    }


def test_each_long_chain_forms_one_component(harsh_spark):
    edges_df = (
        harsh_spark.range(3000)
        .filter("id != 1000")
        .selectExpr("explode(array(id, id + 1)) AS node", "id AS leader")
    )
    assert collect_groups(connected_components(edges_df)) == {
        frozenset(range(1001)),
        frozenset(range(1001, 3001)),
    }


def test_query_matches_brute_force(spark, sample_dir):
    rows = queries.simhash_components(spark, sample_dir).collect()
    assert {len(row.fingerprint) for row in rows} == {16}
    actual = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    )
    assert actual == brute_force_group_assignments(read_sample_rows(sample_dir))


def test_handles_edge_case_rows(odd_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == brute_force_group_assignments(EDGE_CASE_ROWS)
    deduplicated_df = remove_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    blank_duplicates = {(2, ""), EDGE_CASE_ROWS[2], (None, None)}
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - blank_duplicates
    )


def test_handles_empty_input(no_docs):
    assert remove_near_duplicates(no_docs).count() == 0
