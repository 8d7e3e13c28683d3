"""Allocate exact block quotas to shards, simulating a full random shuffle from block counts alone.

Each tree node covers a range of shards and stores a block count per source. The counts assigned to its
left child are a multivariate hypergeometric sample: blocks are drawn without replacement up to that
child's capacity. Quotas and shard sizes therefore both stay exact at every level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from growthmart.functions.numeric import integer_divide
from growthmart.llm.expressions import let, total, uniform

# Cap the sources per tree so that node size stays bounded regardless of the total number of sources.
SOURCES_PER_TREE = 256
_LEVELS_PER_STAGE = 5
# By Hoeffding's bound, a sample is more than this factor times sqrt(n) from its mean with probability below 2**-58.
_TAIL_BOUND_FACTOR = 4.5


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source_no``'s ``blocks`` quota into rows of ``shard``, ``source_no``, ``first``, ``blocks``.

    A source's ranges ``[first, first + blocks)`` are disjoint and cover its quota. Shard sizes differ
    by at most one block per `SOURCES_PER_TREE` sources.
    """
    full_quota = struct(
        "source_no",
        lit(0).cast("long").alias("first"),
        col("blocks").cast("long").alias("blocks"),
    )
    trees = quotas.filter(col("blocks") > 0).groupBy(
        integer_divide(col("source_no"), SOURCES_PER_TREE).alias("tree")
    )
    nodes = trees.agg(sort_array(collect_list(full_quota)).alias("held"))
    nodes = nodes.withColumns(
        {"shard": lit(0).cast("long"), "shards": lit(num_shards).cast("long")}
    )
    children = inline(_split_node(seed))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select("tree", children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("tree", "shard")
    return nodes.select(
        ((col("shard") + col("tree")) % num_shards).alias("shard"), inline("held")
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of a ``population``'s ``successes`` appear in ``draws`` draws, deterministically per ``key``.

    Probabilities are computed from the ratio between consecutive outcomes. The Gumbel-max trick then picks
    the outcome with the highest log probability plus Gumbel noise, which requires no normalisation.
    """
    failures = population - successes
    mean = draws / population * successes
    tail_bound = _TAIL_BOUND_FACTOR * sqrt(
        least(successes, failures, draws, population - draws)
    )
    min_count = greatest(lit(0), draws - failures, floor(mean - tail_bound))
    max_count = least(successes, draws, ceil(mean + tail_bound))

    def make_state(log_prob: Column, best: Column) -> Column:
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def score_outcome(log_prob: Column, count: Column) -> Column:
        return struct(
            (log_prob - log(-log(uniform(key, count)))).alias("score"),
            count.alias("count"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        ratio = (
            (successes - count + 1)
            / count
            * (draws - count + 1)
            / (failures - draws + count)
        )
        log_prob = when(acc["best"]["count"] < 0, 0.0).otherwise(
            acc["log_chance"] + log(ratio)
        )
        return let(
            log_prob,
            lambda log_p: make_state(
                log_p, greatest(acc["best"], score_outcome(log_p, count))
            ),
        )

    initial_state = make_state(
        lit(0.0), score_outcome(lit(-math.inf), lit(-1).cast("long"))
    )
    return aggregate(sequence(min_count, max_count), initial_state, update_state)[
        "best"
    ]["count"]


def _split_node(seed: int) -> Column:
    """Return a node's non-empty children. A single-shard node becomes its own right child."""
    quotas = col("held")
    shard = col("shard")
    num_shards = col("shards")
    left_shards = integer_divide(num_shards, 2)

    def make_state(
        remaining_blocks: Column, capacity: Column, left_counts: Column
    ) -> Column:
        return struct(
            remaining_blocks.alias("blocks"),
            capacity.alias("room"),
            left_counts.alias("drawn"),
        )

    def sample_left_count(acc: Column, quota: Column) -> Column:
        key = xxhash64(lit(seed), shard, num_shards, quota["source_no"])
        return let(
            sample_hypergeometric(acc["blocks"], quota["blocks"], acc["room"], key),
            lambda n: make_state(
                acc["blocks"] - quota["blocks"],
                acc["room"] - n,
                array_append(acc["drawn"], n),
            ),
        )

    def slice_quota(quota: Column, offset: Column | int, num_blocks: Column) -> Column:
        return quota.withField("first", quota["first"] + offset).withField(
            "blocks", num_blocks
        )

    def make_node(
        node_quotas: Column, first_shard: Column, shard_count: Column
    ) -> Column:
        non_empty = F.filter(node_quotas, lambda quota: quota["blocks"] > 0)
        return struct(
            non_empty.alias("held"),
            first_shard.alias("shard"),
            shard_count.alias("shards"),
        )

    def make_children(left_counts: Column) -> Column:
        left = zip_with(quotas, left_counts, lambda quota, n: slice_quota(quota, 0, n))
        right = zip_with(
            quotas,
            left_counts,
            lambda quota, n: slice_quota(quota, n, quota["blocks"] - n),
        )
        children = array(
            make_node(left, shard, left_shards),
            make_node(right, shard + left_shards, num_shards - left_shards),
        )
        return F.filter(children, lambda child: size(child["held"]) > 0)

    total_blocks = total(quotas["blocks"])
    left_capacity = integer_divide(
        total_blocks, num_shards
    ) * left_shards + integer_divide(
        total_blocks % num_shards * left_shards, num_shards
    )
    return let(
        aggregate(
            quotas,
            make_state(total_blocks, left_capacity, array().cast("array<long>")),
            sample_left_count,
        )["drawn"],
        make_children,
    )
