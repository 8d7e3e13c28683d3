"""Tests for secret scanning. All credentials in this module are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from growthmart.llm import jobs
from growthmart.llm.markov import RandomnessModel, generate_labelled_samples
from growthmart.llm.secret_scan import with_secrets
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)

RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RandomnessModel.fit(
        generate_labelled_samples(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_pattern_spans_match_reference(spark, model):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [
        "token=token = abcdefgh",
        "a" * 23,
        "a" * 24,
        "f" * 300_000,
        "😀 secret=abcdef " * 20_000,
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    ).withColumn("secrets", lit(1))
    rows = with_secrets(docs, model).collect()
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    for row in rows:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == reference_spans(row.text)


def test_model_detects_random_tokens_regardless_of_format(spark, model):
    key = "q8Zr3LxV0pT7mKc2Wn9YbHs4"
    digest = "9f86d081884c7d659a2feaa0c55ad015"
    text = f"é getDefaultConnectionTimeout {key} token={digest} password=please_change_me_later"
    spans = with_secrets(create_documents_df(spark, [(1, text)]), model).first().secrets
    matches = [(kind, text[start:end]) for kind, start, end in spans]
    digest_matches = [
        ("assign", f"token={digest}"),
        ("hex", digest),
        ("random", digest),
    ]
    assert matches == [
        ("random", key),
        *digest_matches,
        ("assign", "password=please_change_me_later"),
    ]


def test_assignment_span_starts_at_keyword_but_min_length_applies_to_value(spark):
    text = f"""😀 "Api_Key" : '{"a" * 24}' password=short token=AKIA{"B" * 16}"""
    untrained = RandomnessModel.fit(
        generate_labelled_samples(create_documents_df(spark, []))
    )
    spans = (
        with_secrets(create_documents_df(spark, [(1, text)]), untrained).first().secrets
    )
    assert spans == [
        ("assign", 3, 39),
        ("hex", 15, 39),
        ("assign", 56, 82),
        ("access", 62, 82),
    ]


def test_held_out_accuracy(spark, model):
    """Use real Spark API identifiers as negative examples; none of them appear in the training data."""
    rng = random.Random(1)
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    alphabets = [lower + upper, lower, upper, "abcdef", lower + upper + "+/"]
    keys = [
        "".join(
            rng.choices(rng.choice(alphabets) + string.digits, k=rng.randint(20, 44))
        )
        for _ in range(1000)
    ]
    api_objects = (F, spark, spark.range(0), spark.sparkContext)
    names = {name for obj in api_objects for name in dir(obj) if len(name) >= 16}
    tokens = spark.createDataFrame(
        [(key, True) for key in keys] + [(name, False) for name in names],
        ["token", "key"],
    )
    positive_rates = dict(
        tokens.groupBy("key")
        .agg(avg((model.bits(col("token")) >= 12).cast("int")))
        .collect()
    )
    assert (
        len(names) > 80
        and positive_rates[True] >= 0.95
        and positive_rates[False] <= 0.02
    )


def test_scores_are_log_likelihood_ratios(spark):
    rows = [("a", True)] * 3 + [("b", False)] * 3 + [(None, True), ("a", None)]
    samples = spark.createDataFrame(rows, ["token", "is_random"])
    fitted = RandomnessModel.fit(samples, smoothing=1)
    assert spark.range(1).select(
        [fitted.bits(lit(token)) for token in "abc"]
    ).first() == (2, -2, 0)


def test_model_fits_edge_case_and_empty_corpora(spark):
    for rows in (make_edge_case_rows(), []):
        docs = create_documents_df(spark, rows)
        actual = with_secrets(
            docs, RandomnessModel.fit(generate_labelled_samples(docs))
        ).collect()
        assert [row.secrets for row in actual] == [[]] * len(rows)


def test_job_matches_reference_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    result = jobs.secret_spans(spark, sample_dir)
    result.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    actual = {row.doc_id: row[1:] for row in result.collect()}
    for row in read_sample_rows(sample_dir):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == rule[0] for span in spans) for rule in RULES]
        assert actual[row["doc_id"]][:4] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert set(re.findall(r"\d+:\d+", actual[row["doc_id"]][4])) == set(
            re.findall(r"\d+:\d+", serialized_spans)
        )
