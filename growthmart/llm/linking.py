"""Build corpus-wide connected components from task-local matches without shuffling every matched pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from growthmart.operators.components import contract_to_stars, union_roots
from growthmart.operators.joins import skew_aware_join
from growthmart.sources.scratch import stage


class UnionFind:
    """Union-find over nodes ``0`` to ``size - 1``. Buffers about one edge per node, regardless of how many are added."""

    def __init__(self, size: int) -> None:
        self._root = np.arange(size)
        self._pairs: list[np.ndarray] = []
        self._held = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each node in ``left`` with the corresponding node in ``right``."""
        roots_differ = self._root[left] != self._root[right]
        self._pairs.append(np.stack([left[roots_differ], right[roots_differ]]))
        self._held += int(roots_differ.sum())
        if self._held > len(self._root):
            self.roots()

    def roots(self) -> np.ndarray:
        """Flush buffered edges and return the minimum node id in each node's component."""
        if self._pairs:
            self._root = union_roots(self._root, *np.concatenate(self._pairs, axis=1))
            self._pairs, self._held = [], 0
        return self._root


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` value in the connected component of each ``node``.

    ``edges`` has the columns ``high`` and ``low``. The result is staged for joining back to the input rows.
    """
    roots = contract_to_stars(edges).select(col("high").alias("node"), "low")
    with_roots = stage(
        nodes.join(roots, "node", "left").select(
            *nodes.columns, coalesce("low", "node").alias("root")
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), count("*").alias("nodes")
    )
    multi_node_components = components.filter(col("nodes") > 1).drop("nodes")
    with_leaders = skew_aware_join(
        with_roots,
        multi_node_components,
        ["root"],
        "left",
        spread_by=["node"],
        unique=True,
    )
    return stage(
        with_leaders.select(*nodes.columns, coalesce("leader", "first").alias("leader"))
    )
