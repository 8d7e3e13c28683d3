"""Exact substring deduplication across a corpus using suffix arrays.

Sharding by document would require merging every shard with every other, so data is sharded by content:

1. Texts are split into segments keyed by an anchor that identical windows share (`growthmart.llm.anchors`).
   A segment whose anchor occurs only once can't contain a duplicate, so its bytes are not sent to a shard.
2. The remaining segments are grouped by anchor and packed into shards of bounded size. In a shard's suffix
   array, identical windows are adjacent and share a long common prefix.
3. An anchor too frequent for one shard is salted across several. Each shard emits its distinct windows in
   suffix order, and these sorted runs are merged using binary search.

Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from growthmart.llm.anchors import (
    MAX_WINDOW_BYTES,
    Segments,
    iter_anchored_segments,
    substring_hashes,
)
from growthmart.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_flat_bytes,
    map_text_batches,
    sizes_to_offsets,
    python_values,
    concat_ranges,
    find_run_starts,
    slice_batches,
    with_arrow_columns,
)
from growthmart.llm.documents import ROW_KEY_COLUMNS, to_keyed_rows, row_key
from growthmart.llm.suffix_arrays import (
    MAX_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from growthmart.operators.joins import skew_aware_join
from growthmart.sources.scratch import stage, stage_with_cleanup

_KEY_FIELDS = [("key_id", pa.int64()), ("key_text", pa.int32())]
_LOCATION_FIELDS = [*_KEY_FIELDS, ("start", pa.int32()), ("windows", pa.int32())]
_LOCATION_SCHEMA = pa.schema(_LOCATION_FIELDS)
_ANCHOR_SCHEMA = pa.schema(
    [*_LOCATION_FIELDS, ("anchor", pa.int64()), ("recurs", pa.bool_())]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_KEY_FIELDS,
        ("start", pa.int32()),
        ("anchor", pa.int64()),
        ("parts", pa.int32()),
        ("bytes", pa.binary()),
    ]
)
# Each row holds either the location of repeated windows, or a sorted run of windows to merge with their origins.
_SHARD_RESULT_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        ("anchor", pa.int64()),
        ("part", pa.int32()),
        ("run", pa.binary()),
        ("origins", pa.binary()),
    ]
)
_ORIGIN_DTYPE = np.dtype([("key_id", "<i8"), ("key_text", "<i4"), ("start", "<i4")])
_REPORTED = -1
# Spark reads thousands of rows per batch regardless of their size, so long runs are split across rows.
_WINDOWS_PER_ROW = 64


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove from each ``text`` every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Adds or replaces ``removed``, the maximal ``(start, end)`` spans in UTF-8 bytes, and ``kept_bytes``, the
    remaining bytes. A span boundary may split a character. All occurrences are removed, including overlapping
    ones and those within a single document. Matches never cross document boundaries. Null text is treated as
    empty. Every row is returned with its other columns, even if its id is null, and a duplicate row counts as
    another occurrence of its text.
    """
    if not 0 < min_bytes <= MAX_WINDOW_BYTES or not 0 < shard_bytes <= MAX_BYTES // 7:
        raise ValueError(
            f"min_bytes must be 1 to {MAX_WINDOW_BYTES}, and shard_bytes 1 to {MAX_BYTES // 7}"
        )
    texts = docs.select(*row_key(), col("text").cast("binary"))
    spans = stage_with_cleanup(
        docs.sparkSession, partial(_find_repeated_spans, texts, min_bytes, shard_bytes)
    )
    docs_with_spans = to_keyed_rows(docs.drop("removed", "kept_bytes")).join(
        spans, ROW_KEY_COLUMNS, "left"
    )
    output_schema = "removed array<struct<start:int,end:int>>, kept_bytes binary"
    deduplicated = with_arrow_columns(
        docs_with_spans,
        [col("row.text").cast("binary"), col("spans")],
        output_schema,
        _remove_spans,
    )
    return deduplicated.select("row.*", "removed", "kept_bytes")


def cap_duplicate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep at most two copies of each ``repeated`` row to avoid shard skew.

    Two copies are enough to mark every window as repeated, and results are joined back to all copies by row key.
    """
    key_counts = Counter()
    for batch in batches:
        duplicate_indices, keep_mask = np.flatnonzero(
            python_values(batch["repeated"])
        ), np.ones(len(batch), bool)
        for i, key in zip(
            duplicate_indices,
            zip(
                *[
                    batch[name].take(duplicate_indices).to_pylist()
                    for name in ROW_KEY_COLUMNS
                ]
            ),
        ):
            key_counts[key] += 1
            keep_mask[i] = key_counts[key] <= 2
        yield batch if keep_mask.all() else batch.filter(keep_mask)


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the sorted ``spans`` covered by repeated windows, for each text that has any."""
    shared_segments = stage_with_cleanup(
        texts.sparkSession, partial(_find_shared_segments, texts, length, shard_bytes)
    )
    segments = map_text_batches(
        texts.join(shared_segments, ROW_KEY_COLUMNS),
        partial(_extract_segments, length),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    salted = segments.withColumn(
        "lot",
        xxhash64("anchor", pmod(xxhash64(*ROW_KEY_COLUMNS, "start"), col("parts"))),
    )
    partitioned_segments = salted.repartition("lot").sortWithinPartitions("lot")
    shard_results = stage(
        partitioned_segments.mapInArrow(
            partial(_search_shards, length, shard_bytes),
            from_arrow_schema(_SHARD_RESULT_SCHEMA),
        )
    )
    runs = shard_results.where(col("run").isNotNull()).select(
        "anchor", "part", "run", "origins"
    )
    partitioned_runs = runs.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part"
    )
    cross_shard_repeats = stage(
        partitioned_runs.mapInArrow(
            partial(_merge_shards, length), from_arrow_schema(_LOCATION_SCHEMA)
        )
    )
    locations = (
        shard_results.where(col("start").isNotNull())
        .select(*_LOCATION_SCHEMA.names)
        .unionByName(cross_shard_repeats)
    )
    span = struct("start", (col("start") + col("windows") + length - 1).alias("end"))
    return locations.groupBy(*ROW_KEY_COLUMNS).agg(
        sort_array(collect_set(span)).alias("spans")
    )


def _find_shared_segments(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return each text's segments (``pieces``) whose anchor recurs, with the anchor's salt bucket count (``parts``)."""
    segments = stage(
        map_text_batches(
            texts, partial(_find_anchors, length), from_arrow_schema(_ANCHOR_SCHEMA)
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum(col("recurs").cast("int") + 1).alias("uses"),
        ceil(F.sum(col("windows") + length - 1) / shard_bytes)
        .cast("int")
        .alias("parts"),
    )
    shared_anchors = stage(anchor_stats.where(col("uses") > 1).drop("uses"))
    shared_segments = skew_aware_join(
        segments,
        shared_anchors,
        ["anchor"],
        spread_by=[*ROW_KEY_COLUMNS, "start"],
        unique=True,
    )
    segment_set = collect_set(struct("start", "windows", "anchor", "parts"))
    return shared_segments.groupBy(*ROW_KEY_COLUMNS).agg(
        segment_set.alias("pieces"),
        (F.count("*") > size(segment_set)).alias("repeated"),
    )


def _find_anchors(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        if blocks := list(
            iter_anchored_segments(*to_flat_bytes(batch["text"]), length)
        ):
            text_indices, *segment_columns = Segments(
                *map(np.concatenate, zip(*blocks))
            )
            yield pa.record_batch(
                [
                    *batch.select(ROW_KEY_COLUMNS).take(text_indices).columns,
                    *segment_columns,
                ],
                _ANCHOR_SCHEMA,
            )


def _extract_segments(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(cap_duplicate_rows(batches), "text", SLICE_BYTES):
        texts, text_indices = (
            python_values(batch["text"]),
            batch["pieces"].value_parent_indices(),
        )
        starts, window_counts, anchors, bucket_counts = (
            batch["pieces"].flatten().flatten()
        )
        locations = zip(
            *[
                column.to_numpy().tolist()
                for column in (text_indices, starts, window_counts)
            ]
        )
        segment_bytes = [
            texts[text_index][start : start + count + length - 1]
            for text_index, start, count in locations
        ]
        yield pa.record_batch(
            [
                *batch.select(ROW_KEY_COLUMNS).take(text_indices).columns,
                starts,
                anchors,
                bucket_counts,
                segment_bytes,
            ],
            _SEGMENT_SCHEMA,
        )


def _search_shards(
    length: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack segments into shards of about ``shard_bytes`` without splitting a salted key (``lot``), and search each."""
    buffer: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "bytes", shard_bytes):
        last_group_start = find_run_starts(batch["lot"].to_numpy())[-1]
        if last_group_start or (buffer and buffer[-1]["lot"][0] != batch["lot"][0]):
            yield from _search_shard(
                pa.concat_batches([*buffer, batch[:last_group_start]]), length
            )
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield from _search_shard(pa.concat_batches(buffer), length)


def _search_shard(shard: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the locations of windows repeated within a shard, plus sorted runs for anchors salted across shards."""
    origins = np.rec.fromarrays(
        [shard[name].to_numpy() for name in _ORIGIN_DTYPE.names], _ORIGIN_DTYPE
    ).view(np.ndarray)
    # Deduplicate segments before building the suffix array, and weight each window by its segment's count.
    encoded = shard["bytes"].dictionary_encode()
    data, offsets = to_flat_bytes(encoded.dictionary)
    segment_by_row = encoded.indices.to_numpy()
    window_counts = np.diff(offsets) - length + 1
    _, first_rows, segment_counts = np.unique(
        segment_by_row, return_index=True, return_counts=True
    )
    segment_by_position = np.full(len(data), -1, np.int32)
    segment_by_position[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.arange(len(window_counts)), window_counts
    )

    suffix_array = build_suffix_array(data)
    is_full_window = segment_by_position[suffix_array] >= 0
    starts = suffix_array[is_full_window]
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)[
        is_full_window
    ]
    segment_ids = segment_by_position[starts]
    is_repeated = np.bincount(group_ids, segment_counts[segment_ids])[group_ids] > 1

    def get_origins(positions: np.ndarray) -> np.ndarray:
        window_origins = origins[first_rows[segment_by_position[positions]]]
        window_origins["start"] += positions - offsets[segment_by_position[positions]]
        return window_origins

    positions = np.sort(starts[is_repeated])
    run_starts = find_run_starts(
        positions - np.arange(len(positions)) + segment_by_position[positions]
    )
    yield _build_repeats_batch(
        get_origins(positions[run_starts]),
        np.diff(run_starts, append=len(positions)),
        _SHARD_RESULT_SCHEMA,
    )
    yield _build_repeats_batch(
        np.delete(origins, first_rows),
        window_counts[np.delete(segment_by_row, first_rows)],
        _SHARD_RESULT_SCHEMA,
    )

    anchors, bucket_counts = (
        shard[name].to_numpy()[first_rows] for name in ("anchor", "parts")
    )
    distinct_indices = find_run_starts(group_ids)
    if len(
        merge_indices := distinct_indices[
            bucket_counts[segment_ids[distinct_indices]] > 1
        ]
    ):
        merge_origins = get_origins(starts[merge_indices])
        merge_origins["start"][is_repeated[merge_indices]] = _REPORTED
        buckets = (
            substring_hashes(data, length)[starts[merge_indices]] >> np.uint64(33)
        ).astype(np.int64) % bucket_counts[segment_ids[merge_indices]]
        yield _build_sorted_runs(
            data,
            length,
            starts[merge_indices],
            merge_origins,
            anchors[segment_ids[merge_indices]],
            buckets,
        )


def _build_sorted_runs(
    data: np.ndarray,
    length: int,
    starts: np.ndarray,
    origins: np.ndarray,
    anchors: np.ndarray,
    buckets: np.ndarray,
) -> pa.RecordBatch:
    """Group windows into rows by anchor and bucket, preserving suffix order within each row."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    order = np.lexsort((buckets, anchors))
    boundaries = [
        find_run_starts(anchors[order]),
        find_run_starts(buckets[order]),
        np.arange(0, len(order), _WINDOWS_PER_ROW),
    ]
    run_starts = np.unique(np.concatenate(boundaries))
    runs = np.split(order, run_starts[1:])
    return _build_padded_batch(
        _SHARD_RESULT_SCHEMA,
        anchor=anchors[order[run_starts]],
        part=buckets[order[run_starts]],
        run=[windows[starts[run]].tobytes() for run in runs],
        origins=[origins[run].tobytes() for run in runs],
    )


def _merge_shards(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge the runs for each anchor and bucket, yielding the locations of windows in multiple runs."""
    rows = (row for batch in batches for row in zip(*map(python_values, batch.columns)))
    for _, runs in groupby(rows, itemgetter(0, 1)):
        stack, repeats = [], [np.empty(0, _ORIGIN_DTYPE)]
        for *_, run, origins in runs:
            stack.append(
                (
                    np.frombuffer(run, f"S{length}"),
                    np.frombuffer(origins, _ORIGIN_DTYPE),
                )
            )
            while len(stack) > 1 and len(stack[-2][0]) <= 2 * len(stack[-1][0]):
                repeats += _merge_last_two_runs(stack)
        while len(stack) > 1:
            repeats += _merge_last_two_runs(stack)
        origins = np.concatenate(repeats)
        yield _build_repeats_batch(
            origins, np.ones(len(origins), np.int32), _LOCATION_SCHEMA
        )


def _merge_last_two_runs(
    stack: list[tuple[np.ndarray, np.ndarray]],
) -> list[np.ndarray]:
    """Replace the last two runs with their union and return the origins of any newly detected repeats."""
    (right, right_origins), (left, left_origins) = stack.pop(), stack.pop()
    merged_indices, duplicate_indices = merge_runs(left, right)
    origins = np.concatenate([left_origins, right_origins])
    new_repeats = origins[
        duplicate_indices[origins["start"][duplicate_indices] != _REPORTED]
    ]
    origins["start"][duplicate_indices] = _REPORTED
    stack.append(
        (np.concatenate([left, right])[merged_indices], origins[merged_indices])
    )
    return [new_repeats] if len(new_repeats) else []


def _build_repeats_batch(
    origins: np.ndarray, window_counts: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    return _build_padded_batch(
        schema,
        **{name: origins[name] for name in _ORIGIN_DTYPE.names},
        windows=window_counts,
    )


def _build_padded_batch(
    schema: pa.Schema, **columns: np.ndarray | list
) -> pa.RecordBatch:
    """Build a batch from the given columns, filling the remaining schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    """Merge each text's sorted spans where they overlap or are adjacent, and remove the bytes they cover."""
    data, offsets = to_flat_bytes(texts)
    text_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (column.to_numpy() for column in spans.flatten().flatten())
    running_max_end = np.maximum.accumulate(text_indices << 32 | ends)
    is_new_span = (text_indices << 32 | starts) > np.concatenate(
        [[-1], running_max_end]
    )[:-1]
    text_indices = text_indices[is_new_span]
    starts = starts[is_new_span]
    ends = running_max_end[np.roll(is_new_span, -1)].astype(np.int32)
    span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))

    boundaries = np.stack(
        [offsets[text_indices] + starts, offsets[text_indices] + ends], axis=1
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    return [
        pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        to_binary_array(
            data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    ]
