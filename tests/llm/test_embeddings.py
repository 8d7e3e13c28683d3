from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from growthmart.llm import jobs
from growthmart.llm.embeddings import assign_cells, find_near_duplicate_vectors
from tests.llm.corpus import read_sample_rows, min_component_ids, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_groups(rows, min_cosine=0.93):
    buckets, edges = defaultdict(list), []
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            buckets[label, len(vector)].append(i)
    for members in buckets.values():
        points = np.array([rows[i][1] for i in members], np.float32).astype(float)
        norms = np.linalg.norm(points, axis=1)
        is_similar = np.triu(
            points @ points.T / np.outer(norms, norms) >= min_cosine, 1
        )
        edges += [
            (members[left], members[right]) for left, right in np.argwhere(is_similar)
        ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    groups = min_component_ids(ids, edges)
    return Counter(
        (vec_id, degrees[i], groups[i], vec_id is not None and vec_id == groups[i])
        for i, vec_id in enumerate(ids)
    )


def generate_unit_vectors(rng, count, dimensions):
    points = rng.normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(("dimensions", "cell_size"), [(6, 16), (24, 100)])
def test_near_duplicates_match_brute_force_across_cells_and_tiles(
    cluster, dimensions, cell_size
):
    """Use skewed data: a third of the rows are near duplicates of one vector, a sixth exact duplicates of another."""
    rng = np.random.default_rng(dimensions)
    base_vectors = generate_unit_vectors(rng, 600, dimensions)
    points = [
        *base_vectors,
        *(base_vectors[0] + rng.normal(size=(400, dimensions)) * 0.05),
        *[base_vectors[1]] * 200,
    ]
    ids = rng.permutation(len(points)).tolist()
    rows = [(ids[i], point.tolist(), int(i % 7 == 0)) for i, point in enumerate(points)]
    result = find_near_duplicate_vectors(
        cluster.createDataFrame(rows, VECTORS_SCHEMA), cell_size=cell_size
    )
    assert Counter(map(tuple, result.collect())) == reference_groups(rows)


def test_pivots_prune_most_cells():
    rng = np.random.default_rng(0)
    _, replicas, _ = assign_cells(
        generate_unit_vectors(rng, 2000, 4),
        generate_unit_vectors(rng, 100, 4),
        reach=0.2,
    )
    assert 0 < len(replicas) < 0.05 * 2000 * 100


def test_handles_edge_case_vectors(spark):
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0],
        [1.0, -0.0],
    ]
    vectors += [[1e-30, 0.0], [3e38, 1e37], [1.0, 0.0, 0.0], [-1.0, 0.0]]
    rows = [(i, vector, 1) for i, vector in enumerate(vectors * 2)]
    rows += [
        (50, [1.0, 0.0], None),
        (51, [1.0, 0.0], None),
        (None, [1.0, 0.1], 1),
        *[(60, [0.0, 1.0], 2)] * 2,
    ]
    result = find_near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    )
    assert Counter(map(tuple, result.collect())) == reference_groups(rows)


def test_cosine_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        (3, [1.0, 0.0], 0),
        (2, [3.0, 4.0], 0),
        (1, [0.0, 1.0], 0),
        (4, [0.59, -0.81], 0),
    ]
    result = find_near_duplicate_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA), min_cosine=0.6
    )
    assert sorted(result.collect()) == [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir, "embeddings")]
    assert Counter(
        map(tuple, jobs.embedding_groups(spark, sample_dir).collect())
    ) == reference_groups(rows)
