"""Test the operators against brute-force results on skewed data, where one key has at least a third of the rows."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from growthmart.operators import medians
from growthmart.operators.components import with_connected_components
from growthmart.operators.copies import with_duplicate_counts
from growthmart.operators.joins import HotKeys, join_on_keys, skew_aware_join
from growthmart.operators.medians import binned_medians, describe_by_group
from growthmart.operators.neighbours import propagate_values
from growthmart.operators.numbering import number_rows, sort_by_id
from growthmart.operators.sizing import fits_broadcast
from growthmart.operators.spelling import fuzzy_join
from growthmart.operators.timeline import SkewAwareWindow
from growthmart.plans.loading.register import fan_out_to_children
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_df


def create_skewed_df(session, num_rows=30_000):
    """Create a DataFrame where half the rows have key 0, a sixth have a null key, and the rest span 500 keys."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 3 != 0, row_id % 1000)
    return session.range(num_rows).select(row_id, key.alias("key"))


def largest_partition_share(df):
    partition_sizes = Counter(
        row["task"] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def wide_cluster(cluster):
    session = cluster.newSession()
    for key in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        session.conf.set(key, cluster.conf.get(key))
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how, null_safe):
    df = create_skewed_df(cluster, 3000)
    lookup_df = create_df(
        cluster,
        [(0, "a"), (0, "b"), (None, "c"), (7, "d"), (5000, "e")],
        "key int, found string",
    )
    salted_df = skew_aware_join(
        df, lookup_df, ["key"], how, spread_by=["id"], null_safe=null_safe
    )
    assert_same_rows(
        collect_rows(salted_df),
        collect_rows(join_on_keys(df, lookup_df, ["key"], how, null_safe)),
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(wide_cluster):
    df = create_skewed_df(wide_cluster)
    lookup_df = wide_cluster.range(1000).toDF("key")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_partition_share(
            skew_aware_join(df, lookup_df, ["key"], "left", spread_by=["id"])
        )
        < 0.15
    )


def test_uniform_keys_are_not_salted(cluster):
    assert HotKeys.measure(cluster.range(50_000), ["id"]).total_pieces == 0


def test_fits_broadcast_requires_size_within_threshold(spark, cluster):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(cluster.range(1000))


def test_row_numbers_follow_sort_order_across_partitions(cluster):
    df = cluster.range(2000).select(xxhash64("id").alias("value")).repartition(7)
    numbered_rows = sorted(number_rows(df, "n", [desc("value")], after=40).collect())
    assert [row.n for row in numbered_rows] == list(range(41, 2041))
    assert [row.value for row in numbered_rows] == sorted(
        (row.value for row in numbered_rows), reverse=True
    )


def test_row_numbers_are_contiguous_with_empty_partitions(cluster):
    df = cluster.range(0, 1000, 1, 10).filter("id BETWEEN 250 AND 420 OR id > 900")
    assert sorted(
        row.n for row in number_rows(df, "n", after=2**40).collect()
    ) == list(range(2**40 + 1, 2**40 + 271))
    assert number_rows(df.filter("id < 0"), "n", ["id"]).collect() == []


def test_row_numbers_are_stable_after_executor_loss(cluster):
    # Recomputing this DataFrame would produce different rows in different partitions.
    nondeterministic_df = (
        cluster.range(500)
        .select(expr("reflect('java.util.UUID', 'randomUUID')").alias("value"))
        .distinct()
    )
    numbered_df = number_rows(nondeterministic_df, "n")
    rows_before = collect_rows(numbered_df)
    spark_env = cluster._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(collect_rows(numbered_df.select("*")), rows_before)
    assert sorted(row["n"] for row in rows_before) == list(range(1, 501))


@pytest.mark.parametrize("days", [1, 400])
def test_skew_aware_window_looks_back_across_hot_key_splits(cluster, days):
    rng = Random(days)
    row_ids = rng.sample(range(-(10**15), 10**15), 3000)
    rows = [
        (
            max(0, rng.randrange(-60, 40)),
            date(2020, 1, 1) + timedelta(rng.randrange(days)),
            row_id,
            rng.random(),
        )
        for row_id in row_ids
    ]
    expected = []
    last_rare_by_key = {}
    high_counts = Counter()
    for key, _, row_id, value in sorted(rows):
        expected.append(
            {
                "serial": row_id,
                "rare": last_rare_by_key.get(key),
                "high": high_counts[key],
            }
        )
        last_rare_by_key[key] = value if value < 0.003 else last_rare_by_key.get(key)
        high_counts[key] += value > 0.5

    df = create_df(cluster, rows, "key int, day date, serial bigint, value double")
    window = SkewAwareWindow(df, "key", "day", "serial")
    result_df = window.with_previous(df, rare=when(col("value") < 0.003, col("value")))
    result_df = window.with_count_before(result_df, high=col("value") > 0.5)
    assert_same_rows(collect_rows(result_df.select("serial", "rare", "high")), expected)


def test_skew_aware_window_splits_hot_key_within_single_day(wide_cluster):
    df = (
        create_skewed_df(wide_cluster)
        .dropna()
        .withColumn("day", lit(date(2022, 10, 5)))
    )
    result_df = SkewAwareWindow(df, "key", "day", "id").with_previous(
        df, before=col("id")
    )
    assert largest_partition_share(result_df) < 0.2


def test_medians_are_exact(cluster):
    rng = Random(3)
    groups = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "single": [-4.5],
        "far apart": [-1e300, 1e-300],
        "tied": [0.0, -0.0, 0.0, 5.0],
        "unbounded": [float("-inf"), 2.0, float("inf")],
        "crowded": [3 + rng.random() / 1e6 for _ in range(500)],
        None: [rng.choice([2.5, rng.gauss(0, 3)]) for _ in range(2001)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    actual = dict(
        binned_medians(
            create_df(cluster, rows, "name string, value double"), ["name"], "value"
        ).collect()
    )
    assert actual == {
        name: statistics.median(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("in_memory_rows", [20, 1000])
def test_describe_by_group_is_correct_for_small_and_large_groups(
    cluster, in_memory_rows
):
    rng = Random(4)
    keys = [rng.choice([None, None, rng.randrange(20)]) for _ in range(900)]
    rows = [(key, rng.gauss(0, 1), rng.choice([None, 1.0, 2.0])) for key in keys]
    values_by_group = defaultdict(list)
    for key, *row_values in rows:
        for column, value in zip("ab", row_values):
            values_by_group[key, column] += [] if value is None else [value]
    expected = [
        dict(
            key=key,
            column=column,
            count=len(values),
            median=statistics.median(values),
            stddev=statistics.stdev(values),
        )
        for (key, column), values in values_by_group.items()
    ]
    df = create_df(cluster, [*rows, (99, 5.0, None)], "key int, a double, b double")
    singleton_stats = {
        "key": 99,
        "column": "a",
        "count": 1,
        "median": 5.0,
        "stddev": None,
    }
    assert_same_rows(
        collect_rows(describe_by_group(df, ["key"], ["a", "b"], in_memory_rows)),
        [*expected, singleton_stats],
    )


def test_connected_components_handle_long_chains_and_large_stars(cluster):
    rng = Random(5)
    nodes = rng.sample(range(-5000, 5000), 1500)
    chain = nodes[:800]
    star = nodes[800:1400]
    isolated = nodes[1400:]
    node_attributes = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_attributes += [(node, "hub") for node in star * 2] + [
        (node, None) for node in isolated
    ]
    result_df = with_connected_components(
        create_df(cluster, [(node,) for node in nodes], "node bigint"),
        create_df(cluster, node_attributes, "node bigint, trait string"),
        "node",
    )
    components = [chain, star, *[[node] for node in isolated]]
    expected = [
        {"node": node, "group_id": min(component), "group_size": len(component)}
        for component in components
        for node in component
    ]
    assert_same_rows(collect_rows(result_df), expected)


def edit_distance(a, b):
    costs = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        previous_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    costs[j] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(cluster, max_edits):
    rng = Random(11)
    left, right = (
        sorted(
            {
                (rng.choice("xy"), "".join(rng.choices("abé", k=rng.randrange(8))))
                for _ in range(150)
            }
        )
        for _ in range(2)
    )
    result_df = fuzzy_join(
        create_df(cluster, left, "area string, a string"),
        create_df(cluster, right, "area string, b string"),
        on=["area"],
        left_text="a",
        right_text="b",
        max_edits=max_edits,
    )
    pairs = [
        {"area": left_area, "a": a, "b": b, "edits": edit_distance(a, b)}
        for left_area, a in left
        for right_area, b in right
        if left_area == right_area
    ]
    assert_same_rows(
        collect_rows(result_df), [pair for pair in pairs if pair["edits"] <= max_edits]
    )


def test_propagate_values_counts_each_neighbour_once_with_skewed_sites(cluster):
    rng = Random(13)
    initial_values = {f"n{i}": rng.random() for i in range(90)}
    node_sites = [
        (node, rng.randrange(120))
        for node in list(initial_values)[:80]
        for _ in range(3)
    ]
    node_sites += [
        (node, hot_site)
        for hot_site in (-1, -2, -3)
        for node in rng.sample(list(initial_values)[:80], 30)
    ]
    nodes_by_site = defaultdict(set)
    for node, site in node_sites:
        nodes_by_site[site].add(node)
    neighbours = {
        node: set().union(*[nodes for nodes in nodes_by_site.values() if node in nodes])
        - {node}
        for node in initial_values
    }
    expected = initial_values
    for _ in range(3):
        expected = {
            n: initial_values[n]
            + (
                statistics.mean(expected[m] for m in neighbours[n])
                if neighbours[n]
                else -1
            )
            for n in initial_values
        }

    result_df = propagate_values(
        create_df(cluster, list(initial_values.items()), "name string, own double"),
        create_df(cluster, node_sites, "name string, site int"),
        "name",
        start=col("own"),
        update=lambda mean: col("own") + coalesce(mean, lit(-1)),
        passes=3,
    )
    assert dict(result_df.select("name", "value").collect()) == pytest.approx(expected)


def test_fan_out_distributes_hot_national_id_across_partitions(wide_cluster):
    children_df = create_skewed_df(wide_cluster, 6000).select(
        col("id").alias("balita_id"), col("key").alias("nik")
    )
    days_df = create_df(
        wide_cluster, [(0, day) for day in range(20)] + [(1, 0)], "nik long, day int"
    )
    joined_df = fan_out_to_children(days_df, children_df)
    assert (
        joined_df.count() == 3000 * 20 + 4 and largest_partition_share(joined_df) < 0.35
    )


def test_large_duplicate_group_is_counted_across_partitions(wide_cluster):
    df = create_skewed_df(wide_cluster).withColumn(
        "value", when(col("id") % 7 == 1, -0.0).otherwise(0.0)
    )
    result_df = with_duplicate_counts(df, "id", ["key"], ["value"], 16)
    input_rows = collect_rows(df)
    ids_by_key = defaultdict(list)
    for row in input_rows:
        ids_by_key[row["key"]].append(row["id"])
    expected = [
        row
        | {"first_id": ids_by_key[row["key"]][0], "copies": len(ids_by_key[row["key"]])}
        for row in input_rows
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert largest_partition_share(result_df) < 0.15


def test_sort_by_id_orders_rows_and_balances_partitions_with_skewed_ids(
    wide_cluster, monkeypatch
):
    monkeypatch.setattr("growthmart.operators.numbering.TASK_BYTES", 100)
    df = (
        wide_cluster.range(3000)
        .select((col("id") * col("id") * col("id")).alias("id"))
        .repartition(5)
    )
    sorted_df = sort_by_id(df, "id", df)
    assert [row["id"] for row in collect_rows(sorted_df)] == [i**3 for i in range(3000)]
    assert largest_partition_share(sorted_df) < 2 / 16


def test_medians_of_unrounded_values_are_exact_after_histogram_refinement(
    cluster, monkeypatch
):
    monkeypatch.setattr(medians, "TASK_BYTES", 0)
    rng = Random(5)
    groups = {
        "narrow": [3 + rng.random() / 1e6 for _ in range(2000)],
        "apart": [-1e300, 5.0],
        None: [1.0, 2.0, 2.0],
    }
    df = create_df(
        cluster,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    actual = dict(binned_medians(df, ["key"], "value").collect())
    assert actual == {key: statistics.median(values) for key, values in groups.items()}
