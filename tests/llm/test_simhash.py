from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from growthmart.llm import jobs, simhash
from growthmart.llm.vantage_trees import find_close_pairs, route_points, build_tree
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    min_component_ids,
    with_clashing_columns,
    words_of,
)


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows, max_distance):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    ids = [row[0] for row in rows]
    return list(zip(ids, fingerprints, min_component_ids(ids, pairs)))


def generate_clustered_points(seed, num_clusters, cluster_size):
    rng = np.random.default_rng(seed)
    points = np.repeat(rng.integers(0, 2**64, num_clusters, np.uint64), cluster_size)
    for _ in range(3):
        points ^= np.uint64(1) << rng.integers(0, 24, len(points), np.uint64)
    return np.unique(points)


def generate_near_duplicates():
    """Generate chains of texts that differ by one word per step, plus exact duplicates making up a third of the rows."""
    rows = []
    for seed in range(12):
        words = generate_text(100 + seed, 400).split()
        for step in range(15):
            words[step * 20] = f"edit{step}"
            rows.append((1000 - len(rows), " ".join(words)))
    return rows + [(doc_id, generate_text(7)) for doc_id in range(90)]


@pytest.mark.parametrize("reach", [0, 2, 5])
@pytest.mark.parametrize(
    "points",
    [
        generate_clustered_points(1, 300, 10),
        generate_clustered_points(2, 1, 5000),
        np.arange(2048, dtype=np.uint64),
    ],
)
def test_tree_finds_exactly_the_pairs_within_hamming_distance(points, reach):
    actual = {
        pair
        for left, right in find_close_pairs(points, reach)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == set(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= reach, 1)
            ),
        )
    )


def test_tree_prunes_most_comparisons():
    points = generate_clustered_points(3, 20_000, 1)
    leaves = np.concatenate(
        [
            leaf_ids
            for _, leaf_ids in route_points(build_tree(points, 2, 256), points, 2)
        ]
    )
    assert (np.bincount(leaves) ** 2).sum() < 0.06 * len(points) ** 2


def test_tree_built_from_sample_splits_dense_cluster_and_colocates_close_pairs():
    points = np.concatenate(
        [generate_clustered_points(4, 3000, 1), generate_clustered_points(5, 1, 3000)]
    )
    shards = defaultdict(set)
    for routed_points, leaves in route_points(
        build_tree(points[::10], 2, 40), points, 2
    ):
        for point, leaf in zip(routed_points, leaves):
            shards[point].add(leaf)
    assert max(
        Counter(leaf for leaf_ids in shards.values() for leaf in leaf_ids).values()
    ) < 0.25 * len(points)
    assert all(
        shards[a] & shards[b]
        for a, b in points[np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 2)]
    )


def test_groups_match_brute_force_across_many_shards(cluster):
    rows = generate_near_duplicates() + make_edge_case_rows()
    actual = simhash.find_near_duplicate_groups(
        with_clashing_columns(create_documents_df(cluster, rows)), shard_size=8
    ).collect()
    assert Counter((a, b % 2**64, c) for a, b, c in actual) == Counter(
        reference_groups(rows, 2)
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = generate_near_duplicates() + make_edge_case_rows()
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.names == docs_df.schema.names
    group_ids = {group_id for *_, group_id in reference_groups(rows, 2)}
    # Two different texts share a doc_id, so they form two groups with the same group ID.
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*group_ids, 9011]
    )


def test_shingles_span_slice_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_BYTES", 3)
    for text in (
        "a",
        "Aa  Bb",
        "aaaa bbbb cccc",
        "É  \n\n  b c d e f",
        generate_text(8),
    ):
        assert simhash.fingerprint(
            text.encode(), 3, 42
        ) % 2**64 == reference_fingerprint(text)


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)], 2
    )
    actual = jobs.simhash_groups(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in expected
    )
