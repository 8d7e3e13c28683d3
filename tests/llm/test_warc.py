from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from growthmart.llm import jobs, warc
from growthmart.llm.warc import records_to_pages, read_warc, write_warc
from growthmart.llm.warc_format import WarcArchive, build_gzip_member
from tests.llm.corpus import generate_text, read_sample_rows, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def reference_report(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    report = []
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and None not in (other_id, page_id)
        ]
        original_id = (
            max(matching_ids)
            if matching_ids and len(payload) >= 1000 and max(matching_ids) > page_id
            else None
        )
        record_type = "response" if original_id is None else "revisit"
        report.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    return Counter(report)


def resource(block, level=6):
    return build_gzip_member({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data, split_bytes):
    archive = WarcArchive(io.BytesIO(data), len(data))
    return [
        record
        for start in range(0, len(data), split_bytes)
        for record in archive.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split", [997, 20_000, 10**9])
def test_splits_read_each_record_once_when_payloads_contain_nested_records(split):
    rng = random.Random(0)
    nested_archive = b"".join(resource(rng.randbytes(3000)) for _ in range(60))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"no archive"),
        resource(b"inside"),
        nested_archive,
        b"last",
    ]
    records = read_in_ranges(
        b"".join(resource(block, level=0) for block in blocks), split
    )
    assert [record.block for record in records] == blocks


def test_split_can_end_at_any_byte_offset():
    blocks = [b"one", b"two\r\n\r\n", b"three"]
    data = b"".join(map(resource, blocks))
    assert all(
        [record.block for record in read_in_ranges(data, split)] == blocks
        for split in range(1, len(data))
    )


@pytest.mark.parametrize("split", [7001, 90_000, 10**9])
def test_reports_corrupt_records_and_reads_valid_ones(split):
    """The archive is corrupted on purpose: one gzip member has a flipped bit, and the last is truncated."""
    blocks = [random.Random(seed).randbytes(5000) for seed in range(60)]
    members = [resource(block) for block in blocks]
    members[25] = members[25][:900] + bytes([members[25][900] ^ 1]) + members[25][901:]
    records = read_in_ranges(b"".join(members)[:-10], split)
    assert [record.block for record in records] == [
        *blocks[:25],
        b"",
        *blocks[26:59],
        b"",
    ]
    assert [
        i for i, record in enumerate(records) if record.fields["warc-type"] == "damaged"
    ] == [25, 59]


def test_pages_round_trip_and_duplicates_become_revisit_records(cluster, tmp_path):
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "a\r\n\r\nWARC/1.1\r\n",
        generate_text(1, 100_000),
    ]
    htmls += [generate_text(i if i % 3 else 0, 300) for i in range(300)]
    rows = [(i - 5, f"https://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[4],
        rows[5],
        (None, None, "é" * 500),
        (900, "http://é/ a\r\nWARC-Type: forged", "<p>"),
    ]
    warc_dir = str(tmp_path / "with a blank")
    write_warc(
        with_clashing_columns(cluster.createDataFrame(rows, PAGES_SCHEMA)), warc_dir
    )

    actual = records_to_pages(
        read_warc(cluster, warc_dir, split_bytes=30_000)
    ).collect()
    assert Counter(row[:5] for row in actual) == reference_report(rows)
    html_by_page_id = {page_id: html or "" for page_id, _, html in rows}
    assert all(
        row.html == html_by_page_id[row.page_id]
        for row in actual
        if row.record_type == "response"
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in Path(warc_dir).glob("*.gz")
    )
    with pytest.raises(FileExistsError):
        write_warc(cluster.createDataFrame(rows, PAGES_SCHEMA), warc_dir)


def test_write_task_is_atomic_and_idempotent(spark, out_dir, monkeypatch):
    def generate_batches(should_fail):
        yield pa.record_batch(
            {"page_id": ["1"], "original": [None], "url": ["u"], "payload": [b"a"]}
        )
        if should_fail:
            raise OSError("the executor is lost")

    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    run_task = partial(
        warc._write_archive, f"file:{out_dir}", "2024-01-01T00:00:00Z", 6
    )
    with pytest.raises(OSError, match="is lost"):
        list(run_task(generate_batches(should_fail=True)))
    assert read_warc(spark, out_dir).isEmpty()
    for _ in range(2):
        list(run_task(generate_batches(should_fail=False)))
    assert [
        (row.page_id, row.html)
        for row in records_to_pages(read_warc(spark, out_dir)).collect()
    ] == [(1, "a")]


def test_empty_input_writes_no_records(spark, out_dir):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), out_dir)
    assert records_to_pages(read_warc(spark, out_dir)).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir, "pages")]
    assert Counter(
        row[:5] for row in jobs.warc_round_trip(spark, sample_dir).collect()
    ) == reference_report(rows)
