from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from growthmart.llm import jobs, quality
from growthmart.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from growthmart.llm.text_counts import COUNT_COLUMNS, with_text_counts
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    text, words = text or "", words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_text_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "a a a a",
        "a b c",
        "x\nx\r\nx\n \n \nx",
        "a b c d a b c",
        "<b>#1</b> É\x1cZ",
    ]
    texts += [
        "".join(rng.choices("ab \n\t|", k=rng.randint(0, 40))) for _ in range(300)
    ]
    for row in with_text_counts(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    ).collect():
        assert {name: row[name] for name in COUNT_COLUMNS} == reference_counts(row.text)


def test_binomial_tails_and_bounds_are_exact():
    assert binomial_cdf(3, 40, 0.1) == pytest.approx(
        sum(math.comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(4))
    )
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert clopper_pearson_upper_bound(5, 100, 0.025) == pytest.approx(
        0.11283, abs=1e-5
    )
    assert binomial_cdf(0, 0, 0.05) == 1
    assert binomial_cdf(50_000, 1_000_000, 0.05) == pytest.approx(0.5, abs=0.01)


def test_false_rejection_rate_is_bounded_in_every_stratum(cluster):
    """Good and bad texts overlap so much that the unconstrained optimal cutoff would reject 10% of the good ones."""
    row_id = col("id")
    is_good = row_id % 3 == 0
    noise = pmod(xxhash64(row_id, lit("symbols")), lit(1000))
    counts = dict.fromkeys(COUNT_COLUMNS, lit(0)) | {
        "n_words": lit(1000),
        "word_chars": lit(5000),
    }
    counts["n_symbols"] = row_id % 5 * 100 + when(is_good, noise).otherwise(
        900 + noise / 8
    )
    columns = {
        "doc_id": row_id,
        "lang": row_id % 5,
        "text_hash": xxhash64(row_id),
        "quality": is_good.cast("int"),
    }
    population = cluster.range(150_000).withColumns(columns | counts)

    cutoffs = quality.calibrate_cutoffs(population, population.filter(row_id < 30_000))
    assert [row.bound <= 0.05 for row in cutoffs.collect()] == [True] * 5
    holdout = quality.with_quality_flags(population.filter(row_id >= 30_000), cutoffs)
    for row in (
        holdout.groupBy("lang", "quality")
        .agg(avg((~col("kept")).cast("int")).alias("rejected"))
        .collect()
    ):
        assert 0.01 < row.rejected <= 0.05 if row.quality else row.rejected > 0.3


def test_applies_cutoffs_only_in_strata_with_enough_labels(spark):
    clean = [
        (i, generate_text(i), lang, "web")
        for i, lang in enumerate(["en"] * 200 + [None] * 200 + ["xx"] * 20, 100)
    ]
    noisy = [
        (-doc_id, generate_text(doc_id).replace(" ", "$$ "), lang, "web")
        for doc_id, _, lang, _ in clean[::8]
    ]
    label_rows = [(row[0], int(row[0] > 0)) for row in clean + noisy]
    labels = spark.createDataFrame(
        [*label_rows, *label_rows[:50], (None, 1), (9000, None), (9001, 7)],
        LABELS_SCHEMA,
    )
    docs = with_clashing_columns(
        create_documents_df(spark, clean + noisy + make_edge_case_rows())
    )

    filtered = quality.drop_low_quality(docs, labels)
    assert filtered.schema.names == docs.schema.names
    expected = (
        clean
        + [row for row in noisy if row[2] == "xx"]
        + [row for row in make_edge_case_rows() if len(row[1] or "") > 99]
    )
    assert Counter(row[:4] for row in filtered.collect()) == Counter(expected)


def test_calibration_ignores_duplicate_texts(spark):
    docs = create_documents_df(spark, [(i, generate_text(i % 10)) for i in range(400)])
    labels = spark.createDataFrame([(i, 1) for i in range(400)], LABELS_SCHEMA)
    assert quality.calibrate_cutoffs(quality.measure(docs), labels).collect() == []


def test_falls_back_to_inclusive_base_thresholds_without_labels(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        ["x"] * 50 + unique_words,
        ["x"] * 51 + unique_words[:49],
    ]
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    filtered = quality.drop_low_quality(
        create_documents_df(spark, enumerate(map(" ".join, texts))), labels
    )
    assert sorted(row.doc_id for row in filtered.collect()) == [1, 2]
    assert (
        quality.drop_low_quality(create_documents_df(spark, []), labels).collect() == []
    )


def test_job_agrees_with_reference_counts_and_labels_on_sample_data(spark, sample_dir):
    results = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    for row in read_sample_rows(sample_dir):
        actual, expected = results[row["doc_id"]].asDict(), reference_counts(
            row["text"]
        )
        assert all(
            actual[name] == expected[name] for name in actual.keys() & expected.keys()
        )
        assert actual["base_failed"] == (
            expected["n_words"] < max(50, 2 * expected["n_repeat_words"])
        )
    labelled_results = [
        (label["quality"], results[label["doc_id"]])
        for label in read_sample_rows(sample_dir, "labels")
    ]
    confusion = Counter(
        (is_good, result.kept)
        for is_good, result in labelled_results
        if not result.base_failed
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )
