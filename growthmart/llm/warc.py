"""Write pages as WARC archives, and read archives of any size in parallel by byte range.

Tasks open the files directly through Arrow, so the folder must be on storage that Arrow can also access:
a shared mount, HDFS, or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    sequence,
    sha1,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from growthmart.llm.batches import (
    SLICE_BYTES,
    map_text_batches,
    python_values,
    slice_batches,
)
from growthmart.llm.warc_format import WarcArchive, WarcRecord, build_gzip_member
from growthmart.operators.joins import skew_aware_join
from growthmart.sources import folders
from growthmart.sources.scratch import stage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "declared_sha1": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
_URL_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is the
    response record and the others are revisit records that refer to it. A null ``html`` is written as an empty
    payload, and a null ``url`` as ``about:blank``. A page without an ID is always a response, duplicate rows
    each get a record, and other columns are ignored.

    Each task writes one archive to a temporary file and renames it on completion, so retries leave no duplicates.
    A ``_SUCCESS`` marker is written once all tasks finish.
    """
    spark = pages.sparkSession
    if folders.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce("html", lit("")).cast("binary")
    content_hash = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    hash_counts = hashed.groupBy("content").agg(
        F.max("page_id").alias("original"), count("content").alias("copies")
    )
    originals = stage(hash_counts.where(col("copies") > 1).drop("copies"))
    records = skew_aware_join(
        hashed, originals, ["content"], "left", spread_by=["page_id"], unique=True
    ).select(
        col("page_id").cast("string"),
        when(col("page_id") < col("original"), col("original").cast("string")).alias(
            "original"
        ),
        "url",
        "payload",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folders.qualify_path(spark, folder), date, compression_level
    )
    map_text_batches(records, write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
    folders.write_note(spark, f"{folder}/_SUCCESS")


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 32 * 2**20
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files in a folder, with one task per ``split_bytes`` of each file.

    Each row has the record's ``path``, ``offset`` and compressed ``length``, its ``record_type``, all its header
    ``fields`` and its ``declared_sha1`` in hex. The block is split into ``http_headers`` (for HTTP messages)
    and ``payload``. Unreadable byte ranges are returned as rows of type ``damaged``.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    start_offsets = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = (
        reader.load(folder)
        .where(col("length") > 0)
        .select("path", "length", start_offsets.alias("start"))
    )
    repartitioned = splits.repartitionByRange(max(splits.count(), 1), "path", "start")
    return repartitioned.mapInArrow(
        partial(_read_ranges, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert records written by `write_warc` back into page rows.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: computed for a response, and read from
    the headers for a revisit. A revisit has null ``html``; its content is stored with the ``refers_to`` page.
    """

    def extract_page_id(field: str) -> Column:
        return regexp_extract(col("fields")[field], r"^<urn:page:(-?\d+):", 1).try_cast(
            "long"
        )

    has_payload = col("record_type") != "revisit"
    declared_bytes = regexp_extract(
        "http_headers", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    return records.select(
        extract_page_id("warc-record-id").alias("page_id"),
        when(has_payload, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(has_payload, sha1("payload"))
        .otherwise(col("declared_sha1"))
        .alias("payload_digest"),
        "record_type",
        extract_page_id("warc-refers-to").alias("refers_to"),
        col("fields")["warc-target-uri"].alias("url"),
        when(has_payload, col("payload").cast("string")).alias("html"),
    )


def _write_archive(
    folder: str, date: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in slice_batches(batches, "payload", SLICE_BYTES)
        for row in zip(*map(python_values, batch.columns))
    )
    if (first_row := next(rows, None)) is None:
        return
    fs, out_dir = folders.resolve_arrow_path(folder)
    tmp_path = f"{out_dir}/.{uuid.uuid4().hex}.open"
    final_path = f"{out_dir}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    fs.create_dir(out_dir)
    with fs.open_output_stream(
        tmp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        for row in chain([first_row], rows):
            file.write(build_gzip_member(*_build_page_record(date, *row), level))
    fs.move(tmp_path, final_path)
    yield pa.record_batch({"path": [final_path]})


def _build_page_record(
    date: str,
    page_id: str | None,
    original_id: str | None,
    url: str | None,
    payload: bytes,
) -> tuple[dict[str, str], bytes]:
    """Build the header fields and block of a response record, or of a revisit record if ``original_id`` is set."""
    digest = hashlib.sha1(payload).digest()
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<urn:page:{page_id or 'unnumbered'}:{digest.hex()}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original_id}:{digest.hex()}>",
        }
    return fields, http_headers if original_id else http_headers + payload


def _read_ranges(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, size, start in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        fs, fs_path = folders.resolve_arrow_path(path)
        with io.BufferedReader(fs.open_input_file(fs_path), SLICE_BYTES) as file:
            for record in WarcArchive(file, size).records(start, start + split_bytes):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= 4 * SLICE_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> tuple:
    offset, end, fields, payload = record
    http_headers = None
    if fields.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = raw_headers.decode("latin-1")
    sha1_match = re.fullmatch(
        "SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))",
        fields.get("warc-payload-digest", "").upper(),
    )
    digest = sha1_match and (
        base64.b32decode(sha1_match[1]).hex()
        if sha1_match[1]
        else sha1_match[2].lower()
    )
    return (
        path,
        offset,
        end - offset,
        fields["warc-type"],
        fields,
        digest,
        http_headers,
        payload,
    )
