"""Iterative neighbour averaging, where nodes are neighbours if they share a site.

At a regular site, such as the corner where three villages meet, neighbour pairs are enumerated as edges.
A hot site, such as a placeholder coordinate or a heavily duplicated polygon, would make the edge count
quadratic. Nodes with the same set of hot sites therefore form a *pool*, whose values are aggregated once and
passed to every node that shares one of those sites. Every neighbour still counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from growthmart.operators.joins import HotKeys, skew_aware_join
from growthmart.sources.scratch import stage

# A site with more nodes than this is hot. The threshold affects only the plan, never the result.
HOT_SITE_THRESHOLD = 8
PASSES_PER_STAGING = 4


def propagate_values(
    nodes: DataFrame,
    sites: DataFrame,
    node_col: str,
    start: Column,
    update: Callable[[Column], Column],
    passes: int,
) -> DataFrame:
    """Add a ``value`` column, initialised to ``start`` and synchronously set to ``update(mean)`` ``passes`` times.

    ``mean`` is the mean of the neighbours' previous values, or null for a node without neighbours. Both
    expressions may reference the columns of ``nodes``, which has one row per ``node_col`` (a string column).
    ``sites`` contains ``node_col`` plus the columns that together identify a site.
    """
    # Nodes and pools are both sources of values. The prefix prevents node IDs from colliding with pool hashes.
    node_key = concat(lit("node "), col(node_col))
    shared_sites = _find_shared_sites(
        sites.withColumn("_node", node_key).drop(node_col)
    )
    keyed_nodes = nodes.withColumn("_node", node_key)
    has_pools = not shared_sites.filter("_crowded").isEmpty()
    edges = _direct_neighbour_weights(shared_sites)
    if has_pools:
        pools = _build_pools(shared_sites)
        keyed_nodes = keyed_nodes.join(pools.drop("_sites"), "_node", "left")
        edges = _add_pooled_neighbour_weights(edges, pools)
    edges = stage(edges.join(keyed_nodes, "_node"))
    hot_keys = HotKeys.measure(edges, ["_source"])

    mean = try_divide(
        F.sum(col("_weight") * col("_total")), F.sum(col("_weight") * col("_count"))
    )
    agg_exprs = [
        mean.alias("_mean"),
        *[first(name).alias(name) for name in keyed_nodes.columns if name != "_node"],
    ]
    next_value = update(col("_mean"))
    values = keyed_nodes.withColumn("value", start)
    for iteration in range(1, passes + 1):
        messages = hot_keys.join(
            edges, _aggregate_sources(values, has_pools), "inner", spread_by=["_node"]
        )
        values = (
            messages.groupBy("_node").agg(*agg_exprs).withColumn("value", next_value)
        )
        if iteration % PASSES_PER_STAGING == 0:
            values = stage(values)

    isolated_value = update(lit(None).cast("double")) if passes else start
    propagated = values.select(node_col, struct("value").alias("_reached"))
    value = when(col("_reached").isNull(), isolated_value).otherwise(
        col("_reached.value")
    )
    return nodes.join(propagated, node_col, "left").select(
        *nodes.columns, value.alias("value")
    )


def _aggregate_sources(values: DataFrame, has_pools: bool) -> DataFrame:
    """Return ``(_source, _total, _count)`` for every node, and for every pool if there are any."""
    if not has_pools:
        return values.select("_node", "value", lit(1)).toDF(
            "_source", "_total", "_count"
        )
    source_values = values.select(
        explode(array_compact(array("_node", "_pool"))).alias("_source"), "value"
    )
    return source_values.groupBy("_source").agg(
        F.sum("value").alias("_total"), count("*").alias("_count")
    )


def _find_shared_sites(sites: DataFrame) -> DataFrame:
    """Return ``(_node, _site, _crowded)`` for sites shared by multiple nodes. ``_crowded`` flags hot sites."""
    site_cols = [name for name in sites.columns if name != "_node"]
    node_sites = sites.distinct()
    site_counts = node_sites.groupBy(*site_cols).count().filter(col("count") > 1)
    shared_sites = skew_aware_join(
        node_sites, site_counts, site_cols, spread_by=["_node"], keys_like=sites
    )
    is_hot_site = col("count") > HOT_SITE_THRESHOLD
    return stage(
        shared_sites.select(
            "_node", struct(*site_cols).alias("_site"), is_hot_site.alias("_crowded")
        )
    )


def _build_pools(shared_sites: DataFrame) -> DataFrame:
    """Return ``(_node, _sites, _pool)`` for nodes with hot sites. Each array is bounded by the node's site count."""
    hot_sites = (
        shared_sites.filter("_crowded")
        .groupBy("_node")
        .agg(sort_array(collect_list("_site")).alias("_sites"))
    )
    return stage(hot_sites.withColumn("_pool", sha2(to_json("_sites"), 256)))


def _direct_neighbour_weights(shared_sites: DataFrame) -> DataFrame:
    """Return the distinct ``(_source, _node, _weight)`` edges between nodes that share a regular site."""
    nodes_by_site = (
        shared_sites.filter(~col("_crowded"))
        .groupBy("_site")
        .agg(collect_list("_node").alias("_nodes"))
    )
    return (
        nodes_by_site.select(explode("_nodes").alias("_source"), "_nodes")
        .select(
            "_source", explode(array_remove("_nodes", col("_source"))).alias("_node")
        )
        .distinct()
        .withColumn("_weight", lit(1))
    )


def _add_pooled_neighbour_weights(
    direct_edges: DataFrame, pools: DataFrame
) -> DataFrame:
    """Add edges from adjacent pools, subtract each node's own value, and drop direct edges that a pool covers."""
    node_pools = pools.select("_node", "_pool")
    node_sites = pools.select("_node", "_sites")
    pool_sites = pools.select("_pool", explode("_sites").alias("_site")).distinct()
    pool_pairs = skew_aware_join(
        pool_sites, pool_sites.toDF("_source", "_site"), ["_site"], spread_by=["_pool"]
    )
    adjacent_pools = pool_pairs.select("_pool", "_source").distinct()
    pool_edges = skew_aware_join(
        node_pools, adjacent_pools, ["_pool"], spread_by=["_node"]
    ).select("_source", "_node", lit(1))
    self_corrections = node_pools.select(
        col("_node").alias("_source"), "_node", lit(-1)
    )
    unpooled_edges = (
        direct_edges.join(node_sites, "_node", "left")
        .join(node_sites.toDF("_source", "_source_sites"), "_source", "left")
        .filter(~arrays_overlap("_sites", "_source_sites").eqNullSafe(True))
    )
    return (
        unpooled_edges.select(direct_edges.columns)
        .union(pool_edges)
        .union(self_corrections)
    )
