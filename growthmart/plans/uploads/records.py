"""Parse uploaded files into typed register rows and quarantine invalid input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    inline,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    sha2,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DateType, DoubleType

from growthmart.functions.coerce import coerce_date, coerce_number
from growthmart.functions.csv_text import has_header, split_fields, split_records
from growthmart.functions.numeric import is_recorded, integer_divide
from growthmart.functions.text import null_if_missing
from growthmart.operators.sizing import underutilizes_cores
from growthmart.plans.refresh.cleaning import normalize_readings
from growthmart.schemas import (
    READING_COLUMNS,
    REGISTER_SCHEMA,
    REGISTER_COLUMNS,
    MEASUREMENT_DATE,
)
from growthmart.session import run_concurrently
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Commit

REGISTER_TABLE = "uploaded_register"
QUARANTINE_TABLE = "upload_quarantine"

DATE_COLUMNS = tuple(
    column.name for column in REGISTER_SCHEMA if column.dataType == DateType()
)
NUMBER_COLUMNS = tuple(
    column.name for column in REGISTER_SCHEMA if column.dataType == DoubleType()
)

LONG_FILE_BYTES = 4 * 2**20
_RECORDS_PER_CHUNK = 256


def file_status() -> Column:
    """Return ``read`` for a file with the register header, otherwise ``missing`` or ``bad_header``."""
    content = col("content")
    has_valid_header = has_header(content, REGISTER_COLUMNS)
    return (
        when(content.isNull(), "missing")
        .when(has_valid_header, "read")
        .otherwise("bad_header")
    )


def content_hash() -> Column:
    """Return the SHA-256 hash used to detect duplicate uploads, or null if the content is null."""
    return sha2("content", 256)


def parse_records(files: DataFrame) -> DataFrame:
    """Parse readable files into one row per record, with ``file_id``, ``record_no``, ``text`` and ``fields``.

    Records are numbered from 1 after the header. Records from large files, or from all files if the input is
    small, are repartitioned in chunks so that no single task has to coerce an entire large upload.
    """

    def explode_records(df: DataFrame) -> DataFrame:
        numbered_records = posexplode(split_records(col("content"))).alias(
            "record_no", "text"
        )
        return (
            df.filter(file_status() == "read")
            .select("file_id", numbered_records)
            .filter(col("record_no") > 0)
        )

    chunk_key = ("file_id", integer_divide(col("record_no"), _RECORDS_PER_CHUNK))
    is_large = octet_length("content") > LONG_FILE_BYTES
    if underutilizes_cores(files):
        records = explode_records(files).repartition(
            files.sparkSession.sparkContext.defaultParallelism, *chunk_key
        )
    else:
        records = explode_records(files.filter(~is_large)).union(
            explode_records(files.filter(is_large)).repartition(*chunk_key)
        )
    return _with_columns_evaluated_once(records, fields=split_fields(col("text")))


def field(column: str) -> Column:
    """Return the raw string value of a register column from a `parse_records` row."""
    return get("fields", REGISTER_COLUMNS.index(column))


def with_typed_columns(records: DataFrame) -> DataFrame:
    """Add typed register columns to the output of `parse_records`. Empty or unparseable fields become null.

    Each coercion is applied to an array of fields. Repeating the expression per column would make the
    generated code too large for the JVM to compile.
    """
    dates = transform(array(*map(field, DATE_COLUMNS)), coerce_date)
    numbers = transform(array(*map(field, NUMBER_COLUMNS)), coerce_number)
    typed_columns = {
        **{name: nullif(field(name), lit("")) for name in REGISTER_COLUMNS},
        **{name: get("dates", index) for index, name in enumerate(DATE_COLUMNS)},
        **{name: get("numbers", index) for index, name in enumerate(NUMBER_COLUMNS)},
    }
    return (
        _with_columns_evaluated_once(records, dates=dates, numbers=numbers)
        .withColumns(typed_columns)
        .drop("dates", "numbers")
    )


def rejection_reason() -> Column:
    """Return why a `parse_records` row is rejected (``wrong_width`` or ``no_nik``), or null if it is valid."""
    return when(array_size("fields") != len(REGISTER_COLUMNS), "wrong_width").when(
        field("nik") == "", "no_nik"
    )


def parse_valid_records(files: DataFrame) -> DataFrame:
    """Return the `parse_records` rows that have the expected field count and a national ID."""
    return parse_records(files).filter(rejection_reason().isNull())


def clean_readings(files: DataFrame) -> DataFrame:
    """Return cleaned readings from the valid records.

    A record needs a weight, a height and a non-missing date field. Records with an unparseable date are
    kept, since the measurement still took place.
    """
    dated_records = parse_valid_records(files).filter(
        null_if_missing(field(MEASUREMENT_DATE)).isNotNull()
    )
    readings = with_typed_columns(dated_records).select(
        "file_id", "record_no", "nik", *READING_COLUMNS
    )
    return normalize_readings(
        readings.filter(is_recorded(col("berat")) & is_recorded(col("tinggi")))
    )


@staging_scope()
def append_files(commit: Commit, files: DataFrame) -> None:
    """Append valid records to the typed register, and rejected records and files to quarantine.

    Strings are preserved verbatim. Quarantine rows include the ``reason`` and raw ``text``; ``record_no`` is null
    for file-level rejections.
    """
    record_key = ("file_id", "record_no")
    reason = rejection_reason().alias("reason")
    rejected_text = when(rejection_reason().isNotNull(), col("text")).alias("text")
    parsed = stage(
        with_typed_columns(parse_records(files)).select(
            *record_key, *REGISTER_COLUMNS, reason, rejected_text
        )
    )
    file_statuses = files.select(
        "file_id", file_status().alias("reason"), col("content").alias("text")
    )
    validation_results = parsed.select(*record_key, "reason", "text").unionByName(
        file_statuses, allowMissingColumns=True
    )
    run_concurrently(
        files.sparkSession,
        partial(
            commit.append,
            REGISTER_TABLE,
            parsed.filter(isnull("reason")).select(*record_key, *REGISTER_COLUMNS),
        ),
        partial(
            commit.append,
            QUARANTINE_TABLE,
            validation_results.filter(col("reason") != "read"),
        ),
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator. With ``withColumns``, each downstream filter would re-evaluate them."""
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )
