"""Tests for non-unique ids: different texts that share an id, and heavily duplicated rows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, create_map, lit

from growthmart.llm.documents import row_key
from growthmart.llm.mixing import assign_cyclic_weights, plan_mix
from growthmart.llm.repeats import cap_duplicate_rows, remove_repeats
from growthmart.llm.simhash import drop_near_duplicates
from tests.llm.corpus import create_documents_df, generate_text

# Synthetic texts with the same 32-bit Murmur3 hash.
COLLIDING_TEXTS = ["note number 10606", "note number 262005"]


def test_row_keys_are_unique_when_id_or_text_is_shared(spark):
    same_id = spark.range(10**6).select(
        lit(7).cast("long").alias("doc_id"), concat(lit("n "), "id").alias("text")
    )
    same_text = spark.range(10**6).select(
        col("id").alias("doc_id"), lit("copy").alias("text")
    )
    assert same_id.union(same_text).select(row_key()).distinct().count() == 2 * 10**6


def test_keeps_both_texts_on_id_and_32_bit_hash_collision(spark):
    docs = create_documents_df(spark, [(7, text) for text in COLLIDING_TEXTS])
    assert docs.select(F.hash("text")).distinct().count() == 1
    for result in (
        drop_near_duplicates(docs),
        plan_mix(docs, assign_cyclic_weights(docs)).rows(docs),
    ):
        assert sorted(row.text for row in result.collect()) == COLLIDING_TEXTS


def test_mix_distinguishes_rows_that_differ_only_in_metadata(spark):
    rows = [(7, "one text", lang, "web") for lang in ("en", "de", None, "null")]
    docs = create_documents_df(spark, rows).withColumn(
        "tags", create_map(lit("lang"), "lang")
    )
    mix = plan_mix(docs, assign_cyclic_weights(docs), share=3)
    assert Counter(row[:4] for row in mix.rows(docs).collect()) == Counter(rows * 3)
    with pytest.raises(ValueError, match="planned"):
        mix.rows(docs.drop("tags"))


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(7, "one text", "en", source) for source in ("web", "books", None)]
    results = [
        drop_near_duplicates(
            create_documents_df(spark, ordering, partitions=1)
        ).collect()
        for ordering in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1


def test_mix_samples_duplicate_rows_as_separate_documents(cluster):
    docs = create_documents_df(
        cluster, [(0, "the same")] * 6000 + [(i, f"text {i}") for i in range(1, 6001)]
    )
    mix = plan_mix(
        docs,
        assign_cyclic_weights(docs),
        share=0.25,
        block_words=50,
        blocks_per_shard=20,
    )
    counts_by_id = Counter(row.doc_id for row in mix.rows(docs).collect())
    assert counts_by_id.total() == 3000 and counts_by_id[0] == pytest.approx(
        1500, abs=150
    )
    counts_by_shard = Counter(
        row.shard for row in mix.placements.filter("doc_id = 0").collect()
    )
    assert counts_by_shard == pytest.approx(dict.fromkeys(range(6), 250), abs=60)


def test_drop_near_duplicates_aggregates_duplicate_rows_before_shuffle(cluster, capsys):
    deduped = drop_near_duplicates(
        create_documents_df(
            cluster,
            [(0, generate_text(0))] * 500
            + [(1, generate_text(0)), (2, generate_text(2))],
        )
    )
    deduped.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("LeftSemi") < plan.index("Exchange") < plan.index("partial_min_by")
    )
    assert sorted(row.doc_id for row in deduped.collect()) == [0, 2]


def test_caps_duplicate_rows_at_two_per_task():
    batch = pa.record_batch(
        {
            "key_id": [1, 2, 1, 1],
            "key_text": [0, 0, 5, 0],
            "repeated": [True, False, True, True],
        }
    )
    capped = pa.Table.from_batches(cap_duplicate_rows([batch, batch[2:], batch[2:]]))
    assert Counter((row["key_id"], row["key_text"]) for row in capped.to_pylist()) == {
        (1, 0): 2,
        (2, 0): 1,
        (1, 5): 2,
    }


def test_removes_heavily_duplicated_text_from_all_containing_documents(cluster):
    passage = generate_text(0)
    docs = create_documents_df(
        cluster, [(None, passage)] * 900 + [(1, f"<{passage}>"), (2, generate_text(2))]
    )
    actual = Counter(
        (row.doc_id, row.kept_bytes)
        for row in remove_repeats(docs, shard_bytes=4096).collect()
    )
    assert actual == {
        (None, b""): 900,
        (1, b"<>"): 1,
        (2, generate_text(2).encode()): 1,
    }
