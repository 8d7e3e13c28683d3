"""Connected components, in a number of iterations logarithmic in the length of the longest path.

Each iteration applies the alternating large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each task also runs union-find on its local edges,
which resolves short paths immediately.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from growthmart.operators.joins import skew_aware_join
from growthmart.operators.sizing import coalesce_small_files
from growthmart.sources.scratch import stage

# Number of Arrow batches that a task merges at a time: two million edges at the default batch size.
_MAX_BUFFERED_BATCHES = 200


def with_connected_components(
    nodes: DataFrame, attributes: DataFrame, node_col: str
) -> DataFrame:
    """Add ``group_id`` (the smallest ``node_col`` in the component) and ``group_size`` to every row of ``nodes``.

    Two nodes share an edge when their rows in ``attributes`` are equal and non-null in all other columns.
    Each connected component forms a group. ``nodes`` must have one row per node.
    """
    attribute_cols = [name for name in attributes.columns if name != node_col]
    stars = contract_to_stars(
        _build_attribute_edges(attributes, node_col, attribute_cols)
    )
    sizes = stars.groupBy("low").agg((count("*") + 1).alias("group_size"))
    members = skew_aware_join(stars, sizes, ["low"], spread_by=["high"]).unionByName(
        sizes.withColumn("high", col("low"))
    )
    return nodes.join(
        members.withColumnRenamed("high", node_col), node_col, "left"
    ).select(
        *nodes.columns,
        coalesce("low", node_col).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_attribute_edges(
    attributes: DataFrame, node_col: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Link each node to the smallest node with equal attributes, giving all-pairs connectivity with one edge per row."""
    min_nodes = attributes.groupBy(*attribute_cols).agg(
        F.min(node_col).alias("low"), count("*").alias("holders")
    )
    joined = skew_aware_join(
        attributes,
        min_nodes.filter(col("holders") > 1),
        attribute_cols,
        spread_by=[node_col],
    )
    return (
        joined.select(col(node_col).alias("high"), "low")
        .filter(col("high") != col("low"))
        .distinct()
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract ``(high, low)`` edges until every node points directly to the smallest node in its component.

    A leaf, whose only edge points to a smaller node, inherits that node's root. Leaves are usually nearly all
    of the nodes and are excluded from the recursion, so each iteration processes only the unresolved subgraph.
    """
    edges = stage(_merge_within_tasks(coalesce_small_files(stage(edges))))
    non_star_nodes = stage(_find_non_star_nodes(edges))
    if non_star_nodes.isEmpty():
        return edges
    core, leaves = (
        skew_aware_join(edges, non_star_nodes, ["high"], how, spread_by=["low"])
        for how in ("left_semi", "left_anti")
    )
    stars = contract_to_stars(_small_star(stage(_large_star(stage(core)))))
    return stage(_follow_pointers(leaves, stars).unionByName(stars))


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right`` and return updated ``roots``, mapping each node to the smallest in its component."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return, as column ``high``, the nodes that point to a smaller node and have more than one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "high"))
    degrees = endpoints.groupBy("high").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).select("high")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _follow_pointers(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with its parent, if any. Each node must have at most one parent."""
    joined = skew_aware_join(
        edges,
        parents.toDF("low", "onward"),
        ["low"],
        "left",
        spread_by=["high"],
        unique=True,
    )
    return joined.select("high", coalesce("onward", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    return _follow_pointers(edges, _find_min_neighbours(edges))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(
        edges, _find_min_neighbours(edges), ["high"], spread_by=["low"]
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _merge_within_tasks(edges: DataFrame) -> DataFrame:
    """Contract each task's buffered edges to stars with a local union-find. This never increases the edge count."""

    def contract_batches(buffered: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            [batch[col_name] for col_name in ("high", "low") for batch in buffered]
        )
        node_ids = pc.unique(endpoints).sort()
        high, low = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
        roots = union_roots(np.arange(len(node_ids)), high, low)
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        return pa.record_batch(
            [node_ids.take(non_roots), node_ids.take(roots[non_roots])],
            names=["high", "low"],
        )

    return edges.mapInArrow(
        lambda batches: map(contract_batches, batched(batches, _MAX_BUFFERED_BATCHES)),
        edges.schema,
    )
