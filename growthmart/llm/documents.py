"""Shared helpers for corpus operators: word counts, row keys and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_COLUMNS = ["key_id", "key_text"]


def row_key() -> list[Column]:
    """Build the `ROW_KEY_COLUMNS`, used to join results back to their source rows without shuffling the text.

    Keys are never null. All 96 bits depend on the text, so they distinguish rows even if ``doc_id`` is null or
    shared by billions of texts. Duplicate texts with different integer ids never share a key.
    """
    return [
        xxhash64("text", "doc_id").alias("key_id"),
        F.hash("text").alias("key_text"),
    ]


def tiebreak_hash(row: Column) -> Column:
    """Hash all fields except ``text`` to break ties on `ROW_KEY_COLUMNS`. Uses JSON so that maps can be hashed."""
    return xxhash64(to_json(row.dropFields("text")))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY_COLUMNS` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def row_with_text(docs: DataFrame, text: Column) -> Column:
    """Replace ``text`` in the ``row`` struct from `to_keyed_rows`, updating ``n_chars`` if present."""
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return row


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_sample(
    df: DataFrame, key: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows (almost always exactly that many) with the lowest hashes of ``key``.

    The sample is deterministic. A prefilter based on ``total_rows`` makes each task emit only its share of the
    sample instead of ``sample_size`` rows.
    """
    unit_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(unit_hash <= (1.25 * sample_size + 25) / max(total_rows, 1))
        .orderBy(unit_hash)
        .limit(sample_size)
    )
