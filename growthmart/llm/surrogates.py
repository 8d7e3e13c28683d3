"""Replace personal data (PII) with surrogates, mapped one-to-one to entities across the corpus.

An entity's first candidate surrogate is deterministic given the key, so each rewrite task can compute it
locally. The corpus-wide collision check only has to return overrides for the few entities whose first
candidate collides with another entity's candidate or with a real value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from growthmart.llm.batches import (
    map_text_batches,
    python_values,
    slice_batches,
    with_arrow_columns,
)
from growthmart.llm.documents import (
    ROW_KEY_COLUMNS,
    to_keyed_rows,
    row_key,
    row_with_text,
)
from growthmart.llm.lookalikes import generate_surrogate, match_mention_format
from growthmart.llm.personal_data import PiiDetector
from growthmart.operators.joins import skew_aware_join
from growthmart.operators.sizing import get_shuffle_partitions
from growthmart.sources.scratch import stage

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.growthmart.surrogates.secret"
ATTEMPTS_PER_PASS = 4

# Use larger slices than usual because the detector's prefilters are recompiled for each slice.
_SLICE_BYTES = 4 * 2**20
_ENTITY_COLUMNS = ["kind", "value"]
_MENTION_SCHEMA = pa.schema(
    {
        "key_id": pa.int64(),
        "key_text": pa.int32(),
        "kind": pa.string(),
        "value": pa.string(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "surrogate": pa.string(),
        "attempt": pa.int32(),
        "kind": pa.string(),
        "value": pa.string(),
    }
)
_REWRITTEN_SCHEMA = "text string, replaced array<struct<kind:string,start:int,end:int>>"


def replace_personal_data(
    docs: DataFrame, key: bytes | None = None, detector: PiiDetector | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add or overwrite ``replaced`` with their kinds and new spans.

    Covers email and IP addresses, phone, card, account and ID numbers, credentials and personal names.
    All mentions of an entity get the same surrogate, formatted to match each mention. Surrogates are unique
    per entity and never equal a real value found in the corpus. ``n_chars`` is updated if present.

    Provide a secret ``key``, here or via `KEY_SETTING`, to get the same first candidates across corpora. By default
    it is derived from all detected values, so reruns are deterministic and rebuilding it requires knowing them all.

    Pass a ``detector`` to match additional patterns or a custom list of given names.

    Rows without PII, including null and empty texts, are unchanged. Every row is returned with its other
    columns, including duplicates and rows without an id.
    """
    return _rewrite_documents(
        docs.drop("replaced"), key, detector or PiiDetector()
    ).select("row.*", "replaced")


def pseudonymize_documents(
    docs: DataFrame, key: bytes | None = None, detector: PiiDetector | None = None
) -> DataFrame:
    """Replace PII as `replace_personal_data` does, but return only the input columns."""
    return _rewrite_documents(docs, key, detector or PiiDetector()).select("row.*")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate``, with the ``attempt`` that generated it.

    Each pass generates a few candidates per unassigned entity. An unused surrogate goes to the lowest attempt, and
    each entity keeps its lowest successful attempt. Both steps are aggregations, so hot keys do not cause skew.
    """
    reserved = entities.select(col("value").alias("surrogate"))
    unassigned = entities
    pass_results = []
    for first_attempt in count(0, ATTEMPTS_PER_PASS):
        # Repartition because entities are small but CPU-intensive, so the scan alone would create too few tasks.
        repartitioned = unassigned.select(_ENTITY_COLUMNS).repartition(
            get_shuffle_partitions(entities), *_ENTITY_COLUMNS
        )
        candidates = repartitioned.mapInArrow(
            partial(_generate_candidates, key, first_attempt),
            from_arrow_schema(_CANDIDATE_SCHEMA),
        )
        with_reserved = candidates.unionByName(
            reserved.withColumn("attempt", lit(-1)), allowMissingColumns=True
        )
        best_per_surrogate = with_reserved.groupBy("surrogate").agg(
            F.min(struct("attempt", *_ENTITY_COLUMNS)).alias("bid")
        )
        valid_candidates = best_per_surrogate.select("surrogate", "bid.*").where(
            col("attempt") >= 0
        )
        assignments = valid_candidates.groupBy(_ENTITY_COLUMNS).agg(
            min_by("surrogate", "attempt").alias("surrogate"), F.min("attempt")
        )
        pass_results.append(
            stage(assignments.toDF(*_ENTITY_COLUMNS, "surrogate", "attempt"))
        )
        reserved = reserved.unionByName(pass_results[-1].select("surrogate"))
        unassigned = stage(
            unassigned.join(pass_results[-1], _ENTITY_COLUMNS, "left_anti")
        )
        if unassigned.isEmpty():
            return reduce(DataFrame.unionByName, pass_results)


def _rewrite_documents(
    docs: DataFrame, key: bytes | None, detector: PiiDetector
) -> DataFrame:
    texts = docs.select(*row_key(), make_valid_utf8("text").alias("text"))
    mentions = stage(
        map_text_batches(
            texts,
            partial(_extract_entities, detector),
            from_arrow_schema(_MENTION_SCHEMA),
        )
    )
    entities = stage(mentions.select(_ENTITY_COLUMNS).distinct())
    key = (
        key
        or docs.sparkSession.conf.get(KEY_SETTING, "").encode()
        or _derive_key(entities)
    )

    overrides = stage(
        assign_surrogates(entities, key).where(col("attempt") > 0).drop("attempt")
    )
    choices = collect_set(struct(*_ENTITY_COLUMNS, "surrogate")).alias("choices")
    overrides_by_row = stage(
        skew_aware_join(
            mentions, overrides, _ENTITY_COLUMNS, spread_by=ROW_KEY_COLUMNS, unique=True
        )
        .groupBy(ROW_KEY_COLUMNS)
        .agg(choices)
    )

    docs_with_overrides = to_keyed_rows(docs).join(
        overrides_by_row, ROW_KEY_COLUMNS, "left"
    )
    inputs = [make_valid_utf8("row.text"), col("choices")]
    rewritten = with_arrow_columns(
        docs_with_overrides,
        inputs,
        _REWRITTEN_SCHEMA,
        partial(_rewrite_texts, detector, key),
        _SLICE_BYTES,
    )
    updated_row = when(col("text").isNotNull(), row_with_text(docs, col("text")))
    return rewritten.select(updated_row.otherwise(col("row")).alias("row"), "replaced")


def _derive_key(entities: DataFrame) -> bytes:
    digest = sha2(concat_ws(":", *_ENTITY_COLUMNS), 256)
    xor_aggs = [
        bit_xor(conv(substring(digest, 15 * i + 1, 15), 16, 10).cast("long"))
        for i in range(4)
    ]
    return hashlib.sha256(
        repr(tuple(entities.agg(*xor_aggs).first())).encode()
    ).digest()


def _extract_entities(
    detector: PiiDetector, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        detected = {
            (row_idx, kind, value)
            for row_idx, _, mentions in detector.find(batch["text"])
            for *_, kind, value in mentions
        }
        if detected:
            row_indices, kinds, values = map(list, zip(*sorted(detected)))
            yield pa.record_batch(
                [
                    *batch.select(ROW_KEY_COLUMNS).take(row_indices).columns,
                    kinds,
                    values,
                ],
                _MENTION_SCHEMA,
            )


def _generate_candidates(
    key: bytes, first: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        candidates = [
            (generate_surrogate(key, kind, value, attempt), attempt, kind, value)
            for kind, value in zip(*map(python_values, batch.columns))
            for attempt in range(first, first + ATTEMPTS_PER_PASS)
        ]
        yield pa.record_batch(list(zip(*candidates)), _CANDIDATE_SCHEMA)


def _rewrite_texts(
    detector: PiiDetector, key: bytes, texts: pa.Array, choices: pa.Array
) -> tuple[list, list]:
    """Return the rewritten texts (``None`` for those without PII) and the spans of their surrogates."""
    rewritten = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for row_idx, text, mentions in detector.find(texts):
        overrides = {
            (choice["kind"], choice["value"]): choice["surrogate"]
            for choice in choices[row_idx].as_py() or []
        }
        parts, prev_end, shift = [], 0, 0
        for mention in mentions:
            start, end, kind, value = mention
            replacement = match_mention_format(
                overrides.get((kind, value)) or generate_surrogate(key, kind, value, 0),
                mention,
                text[start:end],
            )
            parts += [text[prev_end:start], replacement]
            spans[row_idx].append(
                (kind, start + shift, start + shift + len(replacement))
            )
            prev_end = end
            shift = shift + len(replacement) - (end - start)
        rewritten[row_idx] = "".join(parts) + text[prev_end:]
    return rewritten, spans
