from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from growthmart.sources.zone import Zone
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_bpe import WORD_BPE, reference_token_ids
from tests.llm.test_simhash import reference_groups
from tests.support.stops import stop_at_commit


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, sample_dir, out_dir
):
    with stop_at_commit(3):
        corpus_pipeline.run(spark, sample_dir, out_dir)
    encoded = corpus_pipeline.run(spark, sample_dir, out_dir).collect()
    output_zone = Zone(spark, out_dir)
    assert len(output_zone.commits()) == 5
    filtered, deduped, anonymized, mixed = (
        output_zone.read(name).collect() for name, _ in corpus_pipeline.STAGES[:-1]
    )

    input_rows = {tuple(row.values()) for row in read_sample_rows(sample_dir)}
    assert (
        set(filtered) < input_rows
        and len(filtered) > 0.75 * len(input_rows)
        and min(len(words_of(row.text)) for row in filtered) >= 50
    )
    assert set(deduped) < set(filtered)
    assert sorted(row.doc_id for row in deduped) == sorted(
        {group for *_, group in reference_groups(filtered, 2)}
    )

    emails_before, emails_after = (
        set(re.findall(r"\S+@\S+", " ".join(row.text for row in rows)))
        for rows in (deduped, anonymized)
    )
    assert (
        len(anonymized) == len(deduped)
        and len(emails_after) == len(emails_before) > 0
        and not emails_before & emails_after
    )

    words_by_source = Counter()
    for row in mixed:
        words_by_source[row.source] += len(words_of(row.text))
    word_counts = [len(words_of(row.text)) for row in anonymized]
    targets = {
        source: (5, 2, 1)[i % 3] / 55 * sum(word_counts)
        for i, source in enumerate(sorted(words_by_source))
    }
    assert set(mixed) < set(anonymized) and words_by_source == pytest.approx(
        targets, abs=max(word_counts) / 2
    )

    token_ids = reference_token_ids(WORD_BPE, [row.text for row in mixed])
    expected = Counter(
        (row.doc_id, np.array(ids, "<u4").tobytes())
        for row, ids in zip(mixed, token_ids)
    )
    assert Counter((row.doc_id, row.ids) for row in encoded) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_columns_on_edge_case_and_empty_input(
    spark, sample_dir, name, stage
):
    for rows in (make_edge_case_rows(), []):
        docs = with_clashing_columns(create_documents_df(spark, rows))
        result = stage(spark, docs, sample_dir)
        assert result.dtypes == docs.dtypes or name == "bpe_encoding"
        assert {row["a.b"] for row in result.collect()} == ({"mine"} if rows else set())
