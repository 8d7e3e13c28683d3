from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from growthmart.llm import jobs
from growthmart.llm.mixing import assign_cyclic_weights, plan_mix
from growthmart.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    words_of,
)

SMALL_SHARDS = {"block_words": 50, "blocks_per_shard": 20}


def make_imbalanced_rows():
    """Build sources of 6,000, 3,000, 100, 500 and 400 words, whose cyclic weights are 5, 2, 1, 5 and 2."""
    sources = ["Z"] * 300 + ["a"] * 150 + ["b"] * 5 + ["é"] * 25 + [None] * 20
    return [(i, generate_text(i, 20), "en", source) for i, source in enumerate(sources)]


def sum_by_key(rows, key, value_fn):
    totals = Counter()
    for row in rows:
        totals[row[key]] += value_fn(row)
    return totals


@pytest.mark.parametrize(
    ("population", "marked", "drawn"),
    [(10, 4, 5), (20, 18, 9), (600, 250, 300), (7, 7, 3)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    sample = sample_hypergeometric(
        *[lit(number).cast("long") for number in (population, marked, drawn)], col("id")
    )
    observed = dict(
        spark.range(10_000).groupBy(sample.alias("found")).count().collect()
    )
    for k in range(drawn + 1):
        probability = (
            math.comb(marked, k)
            * math.comb(population - marked, drawn - k)
            / math.comb(population, drawn)
        )
        assert abs(observed.get(k, 0) - 10_000 * probability) <= 4 * math.sqrt(
            10_000 * probability
        ) + (probability > 0)


def test_split_quotas_preserves_totals_and_balances_shards(spark):
    quotas = {0: 40_000, 1: 1, 2: 0, 3: 777, 4: 19_001}
    splits = split_quotas(
        spark.createDataFrame(quotas.items(), ["source_no", "blocks"]), 37, seed=1
    ).collect()
    sizes = sum_by_key(splits, "shard", lambda split: split.blocks)
    assert (
        sorted(sizes) == list(range(37))
        and max(sizes.values()) - min(sizes.values()) == 1
    )
    for source, quota in quotas.items():
        block_ranges = [
            range(split.first, split.first + split.blocks)
            for split in splits
            if split.source_no == source
        ]
        assert sorted(
            block for block_range in block_ranges for block in block_range
        ) == list(range(quota))
    assert 5 < len({split.blocks for split in splits if split.source_no == 0})


def test_redistributes_capped_targets_and_meets_them_exactly(cluster):
    docs = create_documents_df(cluster, make_imbalanced_rows())
    mix = plan_mix(docs, assign_cyclic_weights(docs), **SMALL_SHARDS)
    usage = mix.usage().collect()
    # The three small sources are capped at three times their size, leaving 7,000 words to split 5:2.
    targets = {"Z": 5000, "a": 2000, "b": 300, "é": 1500, None: 1200}
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert sum_by_key(usage, "source", lambda row: row.taken) == targets
    assert all(row.taken <= 3 * row.size for row in usage)

    positions_by_shard = defaultdict(list)
    for row in mix.placements.collect():
        positions_by_shard[row.shard].append(row.position)
    assert len(positions_by_shard) == 10 and all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )

    reordered = create_documents_df(cluster, make_imbalanced_rows()[::-1], partitions=5)
    assert sorted(
        plan_mix(reordered, assign_cyclic_weights(reordered), **SMALL_SHARDS)
        .usage()
        .collect()
    ) == sorted(usage)


def test_output_matches_plan_and_includes_only_weighted_sources(spark):
    docs = create_documents_df(spark, make_imbalanced_rows())
    weight_by_source = {"a": 2.0, None: 1.0, "b": 0.0, "Z": math.nan, "absent": 9.0}
    weights = spark.createDataFrame(weight_by_source.items(), ["source", "weight"])
    mix = plan_mix(docs, weights, share=0.1983, **SMALL_SHARDS)
    rows = mix.rows(docs).collect()
    assert [row.doc_id for row in rows] == [
        row.doc_id for row in mix.placements.orderBy("shard", "position").collect()
    ]
    assert sum_by_key(rows, "source", lambda row: len(words_of(row.text))) == {
        "a": 1322,
        None: 661,
    }
    assert all(
        generate_text(row.doc_id, 20).startswith(row.text)
        and row.n_chars == len(row.text)
        for row in rows
    )


def test_meets_targets_when_sources_span_multiple_trees(spark):
    docs = create_documents_df(
        spark, [(i, generate_text(i, 10), "en", f"site {i % 600}") for i in range(1800)]
    )
    usage = (
        plan_mix(docs, assign_cyclic_weights(docs), **SMALL_SHARDS).usage().collect()
    )
    targets = {row.source: row.target for row in usage}
    assert len(targets) == 600 and sum_by_key(
        usage, "source", lambda row: row.taken
    ) == pytest.approx(targets, abs=0.5)


def test_whole_document_mix_handles_edge_case_rows(spark):
    docs = with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    mix = plan_mix(docs, assign_cyclic_weights(docs), share=5, whole_documents=True)
    assert Counter(mix.rows(docs).collect()) == Counter(
        [row for row in docs.collect() if words_of(row.text)] * 3
    )
    assert [row.taken - 3 * row.size for row in mix.usage().collect()] == [0] * len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = create_documents_df(spark, rows)
    mix = plan_mix(docs, assign_cyclic_weights(docs))
    assert [row[:5] for row in mix.usage().collect()] == [(1, 0, 0, 0.0, 0)] * len(rows)
    assert mix.rows(docs).collect() == []


def test_job_meets_targets_on_sample_data_without_python_udfs(
    spark, sample_dir, capsys
):
    result = jobs.source_mix(spark, sample_dir)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    usage = result.collect()
    word_counts = {
        row["doc_id"]: len(words_of(row["text"]))
        for row in read_sample_rows(sample_dir)
    }
    assert {row.doc_id: row.size for row in usage} == word_counts
    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    assert sum_by_key(usage, "source", lambda row: row.taken) == pytest.approx(
        targets, abs=0.5
    )
