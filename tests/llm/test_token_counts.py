from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from growthmart import cli
from growthmart.llm import jobs
from growthmart.llm.token_counts import (
    GROUP_COLUMNS,
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from growthmart.sources.zone import Zone
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_bpe import BYTE_BPE, WORD_BPE, reference_token_ids, get_tokenizer
from tests.support.stops import stop_at_commit


def run_token_count(spark, *rows):
    return count_tokens(create_documents_df(spark, rows))


def test_edge_case_rows_are_counted_by_every_tokenizer(spark):
    rows = make_edge_case_rows()
    rollup = TokenRollup(Zone(spark))
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    rollup.commit(
        build_insert_deltas(
            count_tokens(docs_df, [get_tokenizer(WORD_BPE), get_tokenizer(BYTE_BPE)])
        ),
        1,
    )

    texts = [row[1] for row in rows]
    tokens_by_version = {
        get_tokenizer(name).version: reference_token_ids(name, texts)
        for name in (WORD_BPE, BYTE_BPE)
    }
    tokens_by_version["words"] = map(words_of, texts)
    n_documents, n_tokens = Counter(), Counter()
    for version, token_lists in tokens_by_version.items():
        for (*_, lang, source), doc_tokens in zip(rows, token_lists):
            n_documents[source, lang, version] += 1
            n_tokens[source, lang, version] += len(doc_tokens)
    assert set(rollup.totals().collect()) == {
        (*group, n_documents[group], n_tokens[group]) for group in n_documents
    }


def test_totals_reflect_inserts_updates_and_deletes(spark, out_dir):
    doc1 = (1, "a b c", "en", "web")
    doc2 = (2, "d e", "en", "web")
    doc3 = (3, "f", "de", "news")
    rollup = TokenRollup(Zone(spark, out_dir))
    assert rollup.totals().collect() == []
    rollup.commit(build_insert_deltas(run_token_count(spark)), "nothing")
    rollup.commit(
        build_insert_deltas(run_token_count(spark, doc1, doc2, doc3)), "first"
    )
    rollup.commit(
        build_update_deltas(
            run_token_count(spark, doc2),
            run_token_count(spark, (2, "d e f g", "fr", "web")),
        ),
        "second",
    )
    rollup.commit(
        build_delete_deltas(run_token_count(spark, doc3)), "third/with.odd characters"
    )

    expected = [("web", "en", "words", 1, 3), ("web", "fr", "words", 1, 4)]
    assert sorted(TokenRollup(Zone(spark, out_dir)).totals().collect()) == expected
    replayed_df = (
        rollup.history()
        .groupBy(GROUP_COLUMNS)
        .agg(F.sum("n_documents").alias("held"), F.sum("n_tokens"))
    )
    assert sorted(replayed_df.filter("held > 0").collect()) == expected


@pytest.mark.parametrize("marked", [False, True])
def test_batch_is_counted_exactly_once_after_commit_failure(spark, out_dir, marked):
    deltas_df = build_insert_deltas(run_token_count(spark, (1, "a b")))
    with stop_at_commit(1, once_marked=marked):
        TokenRollup(Zone(spark, out_dir)).commit(deltas_df, 7)
    rollup = TokenRollup(Zone(spark, out_dir))
    assert [rollup.commit(deltas_df, 7), rollup.commit(deltas_df, 7)] == [
        not marked,
        False,
    ]
    assert rollup.totals().collect() == [("web", "en", "words", 1, 2)]


def test_deleting_uncounted_tokens_raises_and_leaves_rollup_unchanged(spark):
    rollup = TokenRollup(Zone(spark))
    rollup.commit(build_insert_deltas(run_token_count(spark, (1, "a b"))), 1)
    with pytest.raises(ValueError, match="never counted"):
        rollup.commit(build_delete_deltas(run_token_count(spark, (1, "a b c"))), 2)
    assert (
        rollup.totals().collect() == [("web", "en", "words", 1, 2)]
        and rollup.history().count() == 1
    )


def test_cli_counts_each_directory_once_and_subtracts_withdrawn_documents(
    spark, tmp_path, out_dir
):
    for name, rows in {
        "all": [(1, "a b"), (2, "c")],
        "old": [(2, "c")],
        "new": [(2, "c d e")],
    }.items():
        create_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    update_args = [f"{tmp_path}/new", "--withdrawn-dir", f"{tmp_path}/old"]
    for args in ([f"{tmp_path}/all"], [f"{tmp_path}/all"], update_args):
        cli.main(
            ["token_totals", *args, "--out-dir", out_dir, "--tokenizers"],
            cli.discover_jobs(jobs),
        )
    assert TokenRollup(Zone(spark, out_dir)).totals().collect() == [
        ("web", "en", "words", 2, 5)
    ]
