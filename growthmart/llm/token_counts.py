"""Maintain token totals incrementally by source, language and tokenizer version.

A delta is a signed row: an insert adds a document and its tokens, a delete subtracts them, and an
update does both. Since totals are additive, applying a batch processes only its own rows plus one row
per group, regardless of corpus size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, map_from_arrays
from pyspark.sql.types import StructType

from growthmart.llm import bpe
from growthmart.llm.batches import with_arrow_columns
from growthmart.llm.documents import word_count
from growthmart.llm.tokenizer import Tokenizer
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Zone, create_empty_df

WORD_TOKENIZER_NAME = "words"
GROUP_COLUMNS = ["source", "lang", "tokenizer"]

_TOTALS, _DELTAS = "token_totals", "token_deltas"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer] = ()) -> DataFrame:
    """Count each document's tokens for `WORD_TOKENIZER_NAME` and for each tokenizer version.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``; other input columns are ignored.
    A null text counts as a document with no tokens. Rows are not deduplicated.
    """
    counts = docs.select(
        "doc_id",
        "source",
        "lang",
        "text",
        word_count(col("text")).alias(WORD_TOKENIZER_NAME),
    )
    token_columns = {
        tokenizer.version: f"tokens_{i}" for i, tokenizer in enumerate(tokenizers)
    }

    def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer.encode(texts).value_lengths() for tokenizer in tokenizers]

    if tokenizers:
        output_schema = ", ".join(f"tokens_{i} long" for i in range(len(tokenizers)))
        counts = with_arrow_columns(
            counts,
            [col("text").cast("binary")],
            output_schema,
            count_batch_tokens,
            bpe.SLICE_BYTES,
        )
    column_by_version = {WORD_TOKENIZER_NAME: WORD_TOKENIZER_NAME} | token_columns
    count_by_version = map_from_arrays(
        lit(list(column_by_version)), array(*column_by_version.values())
    )
    return counts.select(
        "doc_id",
        "source",
        "lang",
        explode(count_by_version).alias("tokenizer", "n_tokens"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add these document counts to the totals."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract documents from the totals, given their previously recorded counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace document counts, possibly moving them to another source or language."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Token totals stored in a zone, along with the net delta of each batch."""

    def __init__(self, zone: Zone) -> None:
        self.zone = zone

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty group, including null sources and languages."""
        return self._read(_TOTALS, _TOTALS_SCHEMA)

    def history(self) -> DataFrame:
        """Return the net delta per ``batch_id`` and group. The deltas sum to the totals."""
        return self._read(_DELTAS, f"{_TOTALS_SCHEMA}, batch_id string")

    @staging_scope()
    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch of deltas atomically and idempotently. Return False if ``batch_id`` was already applied.

        Can be passed directly to ``foreachBatch``. Raises ``ValueError`` if a batch subtracts more than a group's total.
        """
        label = f"tokens-{hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]}"
        if self.zone.find(label):
            return False
        with self.zone.begin(label) as commit:
            commit.append(
                _DELTAS,
                _aggregate_deltas(deltas).withColumn("batch_id", lit(str(batch_id))),
            )
            totals = stage(
                _aggregate_deltas(
                    self.totals().unionByName(commit.added(_DELTAS).drop("batch_id"))
                )
            )
            if invalid_totals := totals.filter(
                (col("n_documents") <= 0) | (col("n_tokens") < 0)
            ).take(3):
                raise ValueError(
                    f"batch {batch_id!r} deletes what was never counted, leaving {invalid_totals}"
                )
            commit.replace(_TOTALS, totals)
        return True

    def _read(self, table: str, schema_ddl: str) -> DataFrame:
        if self.zone.holds(table):
            return self.zone.read(table)
        return create_empty_df(self.zone.spark, StructType.fromDDL(schema_ddl))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    token_delta = sign * coalesce("n_tokens", lit(0)).cast("long")
    return counts.select(
        *GROUP_COLUMNS,
        lit(sign).cast("long").alias("n_documents"),
        token_delta.alias("n_tokens"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(GROUP_COLUMNS).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((col("n_documents") != 0) | (col("n_tokens") != 0))
