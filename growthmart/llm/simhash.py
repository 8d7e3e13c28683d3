"""Near-duplicate detection based on the Hamming distance between 64-bit SimHash fingerprints.

Fingerprints are deduplicated first, so any number of copies becomes a single point. The top levels of a
vantage-point tree, built from a bounded sample, partition the distinct fingerprints into overlapping shards.
Each shard builds the rest of the tree and runs an exact pair search, so the sample only affects shard balance.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct
from xxhash import xxh64_digest

from growthmart.llm.batches import SLICE_BYTES, python_values, with_arrow_columns
from growthmart.llm.documents import (
    ROW_KEY_COLUMNS,
    hash_sample,
    to_keyed_rows,
    tiebreak_hash,
    row_key,
)
from growthmart.llm.linking import UnionFind, with_component_leaders
from growthmart.llm.vantage_trees import (
    BITS,
    VantageTree,
    find_close_pairs,
    route_points,
    build_tree,
)
from growthmart.operators.joins import skew_aware_join
from growthmart.sources.scratch import stage

SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 500_000

_WHITESPACE = re.compile(rb"\s")


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Add ``fingerprint``, the SimHash of the full ``text`` as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, after ASCII lowercasing. A text
    shorter than ``shingle_words`` is treated as one shingle. Null texts and texts with no words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text or b"", shingle_words, seed)
                for text in python_values(texts)
            ]
        ]

    return with_arrow_columns(
        docs, [col("text").cast("binary")], "fingerprint long", compute_fingerprints
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 20_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, so all texts with no words share
    a group. Duplicate rows are preserved. Rows with a null id are grouped normally, and ``component_id`` is
    null only if every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance, shard_size)
    component_ids = groups.select(
        col("node").alias("fingerprint"), col("leader.doc_id").alias("component_id")
    )
    joined = skew_aware_join(
        fingerprints,
        component_ids,
        ["fingerprint"],
        spread_by=ROW_KEY_COLUMNS,
        unique=True,
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 20_000,
) -> DataFrame:
    """Keep only the row with the smallest id, with all its columns, in each group from `find_near_duplicate_groups`.

    Ties are broken by hashing the row values, so the result is deterministic.
    """
    groups = _cluster_fingerprints(
        _stage_fingerprints(docs, shingle_words), max_distance, shard_size
    )
    leader_keys = (
        groups.filter(col("first") == col("leader"))
        .select("leader.*")
        .select(*ROW_KEY_COLUMNS)
    )
    # Duplicate rows are combined map-side before a single shuffle, whose partitioning the join reuses.
    distinct_docs = (
        to_keyed_rows(docs)
        .groupBy(ROW_KEY_COLUMNS)
        .agg(min_by("row", tiebreak_hash(col("row"))).alias("row"))
    )
    return distinct_docs.join(leader_keys, ROW_KEY_COLUMNS, "left_semi").select("row.*")


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``(high, low)`` edges between the distinct fingerprints in ``node``.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    Shards hold about ``shard_size`` fingerprints, and grow beyond that once the sample reaches `MAX_SAMPLE`.
    """
    points = nodes.select("node")
    num_points = points.count()
    sample_size = min(num_points * SAMPLE_PER_SHARD // shard_size, MAX_SAMPLE)
    sample = (
        hash_sample(points, col("node"), sample_size, num_points)
        .toArrow()["node"]
        .to_numpy()
    )
    tree = build_tree(sample.view(np.uint64), max_distance, SAMPLE_PER_SHARD)
    sharded_points = points.mapInArrow(
        partial(_route_to_shards, tree, max_distance), "shard long, node long"
    )
    return sharded_points.groupBy("shard").applyInArrow(
        lambda shard: _find_shard_edges(shard, max_distance), "high long, low long"
    )


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer."""
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(seed))), np.uint8
        )
        bits = np.unpackbits(hashes).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _iter_shingle_batches(text: bytes, length: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in batches to avoid holding all the words of a large text in memory."""
    words, word_count, start = [], 0, 0
    while start < len(text):
        separator = _WHITESPACE.search(text, start + SLICE_BYTES)
        end = separator.end() if separator else len(text)
        new_words = text[start:end].lower().split()
        words = words[max(len(words) - length + 1, 0) :] + new_words
        yield map(b" ".join, zip(*[words[offset:] for offset in range(length)]))
        word_count = word_count + len(new_words)
        start = end
    if 0 < word_count < length:
        yield [b" ".join(words)]


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage(
        with_fingerprints(
            docs.select("doc_id", *row_key(), "text"), shingle_words
        ).drop("text")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct fingerprint as ``node``, with its ``first`` row and its component's ``leader`` row."""
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY_COLUMNS
    )
    nodes = stage(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min(sort_key).alias("first")
        )
    )
    return with_component_leaders(
        nodes, find_near_duplicate_edges(nodes, max_distance, shard_size)
    )


def _route_to_shards(
    tree: VantageTree, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for nodes, shard_ids in route_points(
            tree, batch["node"].to_numpy().view(np.uint64), reach
        ):
            yield pa.record_batch({"shard": shard_ids, "node": nodes.view(np.int64)})


def _find_shard_edges(shard: pa.Table, reach: int) -> pa.Table:
    nodes = np.sort(shard["node"].to_numpy())
    union_find = UnionFind(len(nodes))
    for left, right in find_close_pairs(nodes.view(np.uint64), reach):
        union_find.link(left, right)
    roots = nodes[union_find.roots()]
    return pa.table({"high": nodes[roots != nodes], "low": roots[roots != nodes]})
