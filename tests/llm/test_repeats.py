from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthmart.llm import jobs
from growthmart.llm.repeats import remove_repeats
from growthmart.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)


def reference_repeat_removal(texts, length):
    """Return the removed spans and remaining bytes for each text by counting every window of ``length`` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                tuple(match.span() for match in re.finditer(b"\1+", removal_mask)),
                kept_bytes,
            )
        )
    return results


def assert_matches_reference(docs, length, **options):
    actual = remove_repeats(docs, length, **options).collect()
    assert Counter(row[:-2] for row in actual) == Counter(map(tuple, docs.collect()))
    assert [
        (tuple(row.removed), row.kept_bytes) for row in actual
    ] == reference_repeat_removal([row.text for row in actual], length)


@settings(max_examples=200, deadline=None)
@given(
    st.binary() | st.lists(st.sampled_from([b"\0", b"ab" * 20, b"\xff"])).map(b"".join),
    st.integers(1, 300),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[i:] for i in suffix_array]
    assert suffixes == sorted(text[i:] for i in range(len(text)))
    expected = [
        min(len(commonprefix(pair)), limit) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@given(
    *[
        st.sets(
            st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3).map(bytes),
            min_size=1,
        )
    ]
    * 2
)
def test_merge_runs_returns_union_and_intersection(left, right):
    entries = sorted(left) + sorted(right)
    merged, shared = merge_runs(
        *[np.frombuffer(b"".join(sorted(run)), "S3") for run in (left, right)]
    )
    assert [entries[i] for i in merged] == sorted(left | right)
    assert sorted(entries[i] for i in shared) == sorted([*left & right] * 2)


def test_handles_length_threshold_document_boundaries_and_edge_cases(spark):
    passage, other_passage, split_passage = (
        generate_text(seed).encode("ascii", "ignore").decode() for seed in (20, 21, 22)
    )
    texts = [
        f"1{passage[:200]}2",
        f"3{passage[:200]}4",
        f"5{other_passage[:199]}6",
        f"7{other_passage[:199]}8",
    ]
    texts += [
        split_passage[:150],
        split_passage[150:300],
        split_passage[:300],
        "x" * 200,
        "y" * 201,
        "né " * 50_000,
        generate_text(23) * 2,
    ]
    assert_matches_reference(
        with_clashing_columns(
            create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
        ),
        200,
    )


@pytest.mark.parametrize("length", [12, 60])
def test_merges_frequent_passage_across_shards(cluster, length):
    rng = random.Random(length)
    shared_passage = generate_text(30)[: length * 2 // 3]
    parts = [
        "".join(rng.choices("ab\0é", k=rng.randint(0, 4)))
        + generate_text(rng.randrange(40), 6)
        for _ in range(1800)
    ]
    texts = [
        prefix + shared_passage * (i % 3 == 0) + suffix
        for i, (prefix, suffix) in enumerate(zip(parts[::2], parts[1::2]))
    ]
    assert_matches_reference(
        create_documents_df(cluster, enumerate(texts)), length, shard_bytes=500
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, reference_repeat_removal([row["text"] for row in rows], 200)
        )
    ]
    assert sorted(jobs.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
