"""Near-duplicate vector detection using an exact range join on cosine similarity.

On the unit sphere, a cosine threshold is equivalent to a Euclidean search radius (``reach``). Pivots partition
each label's vectors into Voronoi cells, and vectors are replicated to neighbouring cells that the triangle
inequality cannot prune. Cells are joined independently, with oversized cells split into tiles of bounded size.

Identical vectors are deduplicated first, and each tile emits link counts and a spanning forest instead of pairs.
Pruning effectiveness depends on the data: no exact method prunes much on uniformly distributed high-dimensional
vectors, where the cost approaches that of a block nested-loop self-join per label.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from growthmart.llm.documents import hash_sample
from growthmart.llm.linking import UnionFind, with_component_leaders
from growthmart.operators.joins import skew_aware_join
from growthmart.operators.sizing import get_shuffle_partitions
from growthmart.sources.scratch import stage

# Capped because every task holds all pivots. Past the cap, cells exceed their target size and are tiled.
MAX_PIVOTS = 8192
# The square root amplifies rounding error for distances near 0, so every bound is widened by this tolerance.
_TOLERANCE = 1e-6
_MAX_PRODUCTS_PER_BATCH = 2**20
_VECTOR_SPACE_COLUMNS = ["label", "dimensions"]
_CELL_COLUMNS = [*_VECTOR_SPACE_COLUMNS, "cell"]


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, cell_size: int = 2048
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Rows are linked if they share a label and dimension count, and their double-precision cosine similarity is
    at least ``min_cosine``. ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum
    id in the connected component, and ``kept`` flags the row with that id. A row has no links if its label is
    null or its vector is null, empty, zero, or has a null or non-finite element. Duplicate rows link to each
    other. A row with a null id is linked normally but never kept. Other columns are ignored.
    """
    input_df = vectors.select("vec_id", "label", "embedding")
    valid_df = input_df.filter(_is_valid_vector())
    deduped_df = valid_df.groupBy("label", "embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    nodes = stage(
        deduped_df.withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size("embedding")}
        )
    )

    tiles = _assign_tiles(
        stage(_build_cell_members(nodes, min_cosine, cell_size)), cell_size
    )
    by_tile = tiles.repartition(
        get_shuffle_partitions(tiles), *_CELL_COLUMNS, "row", "column"
    ).groupBy(*_CELL_COLUMNS, "row", "column")
    matches = stage(
        by_tile.applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "node long, root long, links long",
        )
    )

    edges = matches.filter(col("node") != col("root")).select(
        col("node").alias("high"), col("root").alias("low")
    )
    with_leaders = with_component_leaders(
        nodes.select(
            "node", "first", "copies", "label", _embedding_digest().alias("content")
        ),
        edges,
    )
    with_counts = with_leaders.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    node_results = stage(
        with_counts.select("label", "content", n_links.alias("n_links"), "leader")
    )

    keyed_df = stage(
        input_df.select(
            "vec_id",
            "label",
            when(_is_valid_vector(), _embedding_digest()).alias("content"),
        )
    )
    component_id = coalesce("leader", "vec_id").cast("long")
    return skew_aware_join(
        keyed_df,
        node_results,
        ["label", "content"],
        "left",
        spread_by=["vec_id"],
        unique=True,
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each unit vector's home cell, followed by the point indices and target cells of all replicas.

    If ``y`` has nearest pivot ``q`` and is within ``reach`` of ``x``, whose nearest pivot is ``p``, the triangle
    inequality gives ``d(x, q) <= d(x, p) + 2 reach``. Remaining cells are also pruned if their bisecting hyperplane
    is beyond ``reach``. Replication between two cells goes in one direction only, so no pair is compared in both.
    """
    cosines = points @ pivots.T
    home_cells = cosines.argmax(axis=1)
    distances = _cosine_to_euclidean(cosines)
    cell_offsets = np.arange(len(pivots)) - home_cells[:, None]
    can_replicate = np.where(cell_offsets % 2 == 0, cell_offsets > 0, cell_offsets < 0)
    point_idx, cell_idx = np.nonzero(
        can_replicate
        & (distances <= distances.min(axis=1, keepdims=True) + 2 * reach + _TOLERANCE)
    )
    pivot_distances = _cosine_to_euclidean(
        (pivots[home_cells] @ pivots.T)[point_idx, cell_idx]
    )
    in_range = (
        cosines[point_idx, home_cells[point_idx]] - cosines[point_idx, cell_idx]
        <= reach * pivot_distances + _TOLERANCE
    )
    return home_cells, point_idx[in_range], cell_idx[in_range]


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _embedding_digest() -> Column:
    """Hash the embedding into a key for joining results back to input rows. Adding 0 normalizes -0.0 to 0.0."""
    return unhex(
        sha2(
            array_join(
                transform("embedding", lambda value: (value + 0).cast("string")), ","
            ),
            256,
        )
    )


def _build_cell_members(
    nodes: DataFrame, min_cosine: float, cell_size: int
) -> DataFrame:
    """Return one row per vector for its ``home`` cell, plus one for each cell it is replicated to.

    Pivots are sampled uniformly, so each label's share is proportional to its size. A label with none forms one cell.
    """
    points = nodes.select(
        *_VECTOR_SPACE_COLUMNS,
        "node",
        "copies",
        "embedding",
        xxhash64(*_VECTOR_SPACE_COLUMNS).alias("space"),
    )
    num_points = points.count()
    sample = hash_sample(
        points, col("embedding"), min(num_points // cell_size, MAX_PIVOTS), num_points
    )
    samples_by_space = defaultdict(list)
    for space, embedding in sample.select("space", "embedding").collect():
        samples_by_space[space].append(embedding)
    pivots = {
        space: _l2_normalize(np.array(embeddings, np.float64))
        for space, embeddings in samples_by_space.items()
    }
    schema = points.select(
        "*", lit(0).cast("long").alias("cell"), lit(True).alias("home")
    ).schema
    return points.mapInArrow(
        partial(_route_to_cells, pivots, float(_cosine_to_euclidean(min_cosine))),
        schema,
    ).drop("space")


def _route_to_cells(
    pivots: dict[int, np.ndarray], reach: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def with_cell_columns(
        rows: pa.RecordBatch, cells: np.ndarray, is_home: bool
    ) -> pa.RecordBatch:
        return rows.append_column("cell", pa.array(cells)).append_column(
            "home", pa.repeat(is_home, len(rows))
        )

    for batch in batches:
        spaces = batch["space"].to_numpy()
        has_pivots = np.isin(spaces, np.fromiter(pivots, np.int64))
        yield with_cell_columns(
            batch.filter(~has_pivots), np.zeros((~has_pivots).sum(), np.int64), True
        )
        for space in np.unique(spaces[has_pivots]).tolist():
            rows, chunk_size = (
                batch.filter(spaces == space),
                8 * _MAX_PRODUCTS_PER_BATCH // pivots[space].size + 1,
            )
            for start in range(0, len(rows), chunk_size):
                chunk = rows.slice(start, chunk_size)
                home_cells, replica_idx, replica_cells = assign_cells(
                    _l2_normalize(_to_matrix(chunk["embedding"])), pivots[space], reach
                )
                yield with_cell_columns(chunk, home_cells, True)
                yield with_cell_columns(chunk.take(replica_idx), replica_cells, False)


def _assign_tiles(members: DataFrame, cell_size: int) -> DataFrame:
    """Split each cell into a tile grid, bucketing queries (home vectors) by ``row`` and candidates (all members) by ``column``."""
    grids = members.groupBy(*_CELL_COLUMNS).agg(
        ceil(count_if("home") / (2 * cell_size)).alias("rows"),
        ceil(count("*") / (4 * cell_size)).alias("columns"),
    )
    non_default_grids = stage(grids.filter(col("rows") * col("columns") != 1))
    with_grid = (
        skew_aware_join(
            members, non_default_grids, _CELL_COLUMNS, "left", spread_by=["node"]
        )
        .fillna(1, ["rows", "columns"])
        .filter("rows > 0")
    )

    def build_join_side(
        vectors: DataFrame, is_query: bool, hashed_axis: str, exploded_axis: str
    ) -> DataFrame:
        bucket = pmod(xxhash64("node"), col(f"{hashed_axis}s")).alias(hashed_axis)
        all_buckets = explode(sequence(lit(0), col(f"{exploded_axis}s") - 1)).alias(
            exploded_axis
        )
        return vectors.select(
            *members.columns, lit(is_query).alias("asks"), bucket, all_buckets
        )

    return build_join_side(with_grid.filter("home"), True, "row", "column").unionByName(
        build_join_side(with_grid, False, "column", "row")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched vector's linked row count and the minimum node of its component within the tile."""
    nodes, local_ids = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies, is_home, is_query = (
        tile[name].to_numpy() for name in ("copies", "home", "asks")
    )
    points = _rescale_vectors(_to_matrix(tile["embedding"].combine_chunks()))
    norms = np.linalg.norm(points, axis=1)
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    candidate_matrix = points[candidates].T
    chunk_size = _MAX_PRODUCTS_PER_BATCH // (len(candidates) + 1) + 1
    # Two home vectors appear on both sides of the join, so require query id < candidate id to count the pair once.
    query_id_bounds = np.where(is_home[candidates], local_ids[candidates], len(nodes))

    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        is_match = (
            points[chunk] @ candidate_matrix / np.outer(norms[chunk], norms[candidates])
            >= min_cosine
        )
        is_match &= local_ids[chunk, None] < query_id_bounds
        chunk, is_match = chunk[has_match := is_match.any(axis=1)], is_match[has_match]
        link_counts[local_ids[chunk]] += is_match @ copies[candidates]
        link_counts[local_ids[candidates]] += copies[chunk] @ is_match
        roots = union_find.roots()[local_ids]
        left, right = np.nonzero(is_match & (roots[chunk, None] != roots[candidates]))
        union_find.link(local_ids[chunk[left]], local_ids[candidates[right]])
    return pa.table(
        {"node": nodes, "root": nodes[union_find.roots()], "links": link_counts}
    ).filter(link_counts > 0)


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _rescale_vectors(points: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = _rescale_vectors(points)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
