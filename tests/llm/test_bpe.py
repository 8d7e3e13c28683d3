from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from growthmart.llm import bpe, jobs
from growthmart.llm.batches import sizes_to_offsets
from growthmart.llm.merge_trees import MergeTable, merge_words
from growthmart.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
get_tokenizer = cache(Tokenizer)


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def reference_token_ids(name, texts):
    return [
        encoding.ids
        for encoding in library(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference(name, texts):
    ids = get_tokenizer(name).encode(pa.array(texts, pa.string()))
    expected = reference_token_ids(name, texts)
    assert ids.to_pylist() == expected
    assert get_tokenizer(name).decode(ids).to_pylist() == library(name).decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("copies", [1, 40])
def test_merges_leftmost_lowest_rank_pair_first(copies):
    a, b, aa, ab, aab, aaaa = range(6)
    table = MergeTable([(a, b, ab), (a, a, aa), (a, ab, aab), (aa, aa, aaaa)])
    cases = [
        ([a, a, a], [aa, a]),
        ([a, a, b], [aab]),
        ([a] * 5, [aaaa, a]),
        ([b, a], [b, a]),
        ([b], [b]),
    ] * copies
    words = [word for word, _ in cases]
    ids, offsets = merge_words(
        np.concatenate(words), sizes_to_offsets([len(word) for word in words]), table
    )
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == [
        merged for _, merged in cases
    ]


@parametrize_tokenizers
def test_matches_reference_on_edge_case_texts(name):
    texts = [
        None,
        "",
        " ",
        "a   b\n\n c ",
        "I'LL don't 'S",
        "ΟΔΟΣ İstanbul ſ",
        "é ́x",
        "\x00\x1c\x85 z",
    ]
    texts += [
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
        "½ 2024 x²",
        "😀👍🏽 漢字かな",
        "a" * 70_000,
        "ab!" * 9000,
    ]
    assert_matches_reference(name, texts)
    assert_matches_reference(name, [None])
    assert_matches_reference(name, [])


@parametrize_tokenizers
def test_matches_reference_across_unicode_code_points(name):
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 13),
        *range(0xE000, 0x20000, 29),
    ]
    assert_matches_reference(
        name,
        [
            f"a{chr(point)}b {chr(point)} 1{chr(point)}! {chr(point)}"
            for point in code_points
        ],
    )


@parametrize_tokenizers
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*" \n\t'aZé9.", "'s", "ll", "<|endoftext|>"])).map(
            "".join
        )
    )
)
def test_matches_reference_on_arbitrary_texts(name, texts):
    assert_matches_reference(name, texts)


@parametrize_tokenizers
def test_decode_matches_reference_on_unknown_ids_and_partial_utf8(name):
    ids = [[5, 60_000, 7], [2**32 - 1], [], [127, 300], [160, 116]]
    decoded = get_tokenizer(name).decode(pa.array(ids, pa.large_list(pa.uint32())))
    assert decoded.to_pylist() == library(name).decode_batch(
        ids, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="NFKD"):
        Tokenizer(str(tmp_path / "other.json"))


def test_byte_level_round_trip_restores_every_row(spark):
    rows = make_edge_case_rows()
    encoded = bpe.encode(
        with_clashing_columns(create_documents_df(spark, rows)), get_tokenizer(BYTE_BPE)
    )
    decoded = bpe.decode(encoded.drop("text"), get_tokenizer(BYTE_BPE)).collect()
    assert Counter((row.doc_id, row.decoded) for row in decoded) == Counter(
        (row[0], row[1] or "") for row in rows
    )
    assert all(
        row["a.b"] == "mine" and len(row.ids) == 4 * row.n_tokens for row in decoded
    )
    assert (
        bpe.encode(create_documents_df(spark, []), get_tokenizer(BYTE_BPE)).collect()
        == []
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    expected = [
        (
            row["doc_id"],
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(
                library(WORD_BPE).decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(
            rows, reference_token_ids(WORD_BPE, [row["text"] for row in rows])
        )
    ]
    assert sorted(jobs.bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)
