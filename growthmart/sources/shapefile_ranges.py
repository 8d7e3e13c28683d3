"""Read village boundaries from shapefiles, split into record ranges so that a large file is decoded in parallel."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema

from growthmart.operators.joins import skew_aware_join
from growthmart.operators.sizing import get_shuffle_partitions
from growthmart.schemas import BOUNDARY_ATTRIBUTES, GEOMETRY_TYPE
from growthmart.sources import shapefiles
from growthmart.sources.folders import resolve_arrow_path, build_glob_pattern
from growthmart.sources.scratch import stage
from growthmart.sources.shapefiles import FILE_KINDS, HEADER_BYTES, INDEX_ENTRY_BYTES

RECORDS_PER_RANGE = 500

# Every step propagates the layer name, along with the error reason if it or an earlier step failed.
_STATUS_FIELDS = {"layer": pa.string(), "reason": pa.string()}
_PLAN_SCHEMA = pa.schema(_STATUS_FIELDS | {"first_no": pa.int32(), "count": pa.int32()})
_RANGE_SCHEMA = pa.schema(
    _STATUS_FIELDS
    | {"first_no": pa.int32()}
    | dict.fromkeys(("shapes", "header", "rows"), pa.binary())
)
_RECORD_SCHEMA = pa.schema(
    _STATUS_FIELDS
    | {"record_no": pa.int32()}
    | dict.fromkeys(BOUNDARY_ATTRIBUTES, pa.string())
)


def read_ranges(
    spark: SparkSession, path: str, records_per_range: int = RECORDS_PER_RANGE
) -> DataFrame:
    """Read the shapefiles under ``path`` as record ranges. Each task uses the index to read only its own bytes."""
    files_df = spark.read.load(
        path,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{shp,shx,dbf}",
    )
    layers_df = files_df.select(
        regexp_replace("path", r"\.\w+$", "").alias("layer")
    ).distinct()
    range_plan_df = _map_rows(
        layers_df, partial(_plan_ranges, records_per_range), _PLAN_SCHEMA
    )
    return _map_rows(_repartition_ranges(range_plan_df), _fetch_range, _RANGE_SCHEMA)


def split_into_ranges(
    layers_df: DataFrame, records_per_range: int = RECORDS_PER_RANGE
) -> DataFrame:
    """Split shapefiles into record ranges. Each input row holds a ``layer_name`` and the bytes of its three files."""
    contents_df = layers_df.select(col("layer_name").alias("layer"), *FILE_KINDS)
    return _repartition_ranges(
        _map_rows(
            contents_df,
            partial(_split_layer_contents, records_per_range),
            _RANGE_SCHEMA,
        )
    )


def decode_layers(ranges_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records of valid layers and a ``reason`` per rejected layer. One bad range rejects its whole layer."""

    def to_record_batch(records: list[dict]) -> pa.RecordBatch:
        geometry = shapefiles.build_geometry_array(
            [record.get("geom") for record in records]
        )
        return pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA).append_column(
            "geom", geometry
        )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            to_record_batch,
            _process_batches(
                batches,
                lambda layer, **range_fields: shapefiles.decode_records(**range_fields),
            ),
        )

    decoded_df = stage(
        ranges_df.mapInArrow(
            decode_batches, from_arrow_schema(_RECORD_SCHEMA).add("geom", GEOMETRY_TYPE)
        )
    )
    rejected_df = (
        decoded_df.dropna(subset="reason")
        .groupBy("layer")
        .agg(F.min("reason").alias("reason"))
    )
    valid_df = skew_aware_join(
        decoded_df.drop("reason"),
        rejected_df,
        ["layer"],
        "left_anti",
        spread_by=["record_no"],
    )
    # Layers read from a folder are keyed by full URI up to this point, since names may collide across subfolders.
    layer_name = regexp_replace("layer", r"^\w+:/(.*/)?", "").alias("layer_name")
    return valid_df.select(layer_name, *valid_df.columns[1:]), rejected_df.select(
        layer_name, "reason"
    )


def read_shapefile(spark: SparkSession, path: str) -> DataFrame:
    """Read the boundaries from one ``.shp`` file and its two sidecar files. Raise ``ValueError`` if it is invalid."""
    stem = path.removesuffix(".shp")
    glob_pattern = build_glob_pattern(spark, [f"{stem}.{kind}" for kind in FILE_KINDS])
    boundaries_df, rejected_df = decode_layers(read_ranges(spark, glob_pattern))
    if rejection := rejected_df.first():
        raise ValueError(f"{path} can't be read: {rejection.reason}")
    return boundaries_df


def _map_rows(
    df: DataFrame, row_fn: Callable[..., Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(results, schema)
            for results in _process_batches(batches, row_fn)
        )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _process_batches(
    batches: Iterable[pa.RecordBatch], row_fn: Callable[..., Iterable[dict]]
) -> Iterator[list[dict]]:
    """Call ``row_fn`` with each row's columns as keyword arguments, yielding its results or the error reason."""
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            try:
                results = (
                    [{"reason": reason}]
                    if (reason := row.pop("reason", None))
                    else list(row_fn(**row))
                )
            except (ValueError, struct.error) as error:
                results = [{"reason": str(error)}]
            yield [{"layer": row["layer"], **result} for result in results]


def _repartition_ranges(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.repartition(get_shuffle_partitions(ranges_df), "layer", "first_no")


def _split_layer_contents(
    size: int, layer: str, **contents: bytes | None
) -> Iterator[dict]:
    if missing := [kind for kind, content in contents.items() if content is None]:
        raise ValueError(f"no {' or '.join(missing)} file")
    shp, shx, dbf = map(pa.BufferReader, contents.values())
    shapes = memoryview(contents["shp"])[
        HEADER_BYTES : shapefiles.read_file_length(shp, "shp")
    ]
    offsets = shapefiles.shape_offsets(shapes)
    total_records = _validate_record_count(shx, dbf, shp=len(offsets) - 1)
    for start_index in range(0, total_records, size):
        end_index = min(start_index + size, total_records)
        yield _build_range(
            start_index,
            end_index,
            bytes(shapes[offsets[start_index] : offsets[end_index]]),
            dbf,
        )


def _plan_ranges(size: int, layer: str) -> list[dict]:
    with _open_layer_files(layer) as (shp, shx, dbf):
        shapefiles.read_file_length(shp, "shp")
        total_records = _validate_record_count(shx, dbf)
    return [
        {"first_no": start_index + 1, "count": min(size, total_records - start_index)}
        for start_index in range(0, max(total_records, 1), size)
    ]


def _fetch_range(layer: str, first_no: int, count: int) -> list[dict]:
    """Read one range. Ranges cover the entire shp file, so an index that skips or misplaces a shape is detected."""
    with _open_layer_files(layer) as (shp, shx, dbf):
        total_records = _validate_record_count(shx, dbf)
        shp_length = shapefiles.read_file_length(shp, "shp")

        def read_offset(record_index: int) -> int:
            return 2 * int.from_bytes(
                shx.read_at(4, HEADER_BYTES + INDEX_ENTRY_BYTES * record_index), "big"
            )

        start_index = first_no - 1
        end_index = first_no - 1 + count
        start_offset = read_offset(start_index) if start_index else HEADER_BYTES
        end_offset = read_offset(end_index) if end_index < total_records else shp_length
        if not HEADER_BYTES <= start_offset <= end_offset <= shp_length:
            raise ValueError("shx points outside shp")
        return [
            _build_range(
                start_index,
                end_index,
                shp.read_at(end_offset - start_offset, start_offset),
                dbf,
            )
        ]


def _build_range(
    start_index: int, end_index: int, shapes: bytes, dbf: pa.NativeFile
) -> dict:
    layout = shapefiles.read_table_layout(dbf)
    rows = dbf.read_at(
        (end_index - start_index) * layout.width,
        layout.first + start_index * layout.width,
    )
    return {
        "first_no": start_index + 1,
        "shapes": shapes,
        "header": dbf.read_at(layout.first, 0),
        "rows": rows,
    }


def _validate_record_count(
    shx: pa.NativeFile, dbf: pa.NativeFile, **counts: int
) -> int:
    counts["shx"] = (
        shapefiles.read_file_length(shx, "shx") - HEADER_BYTES
    ) // INDEX_ENTRY_BYTES
    counts["dbf"] = shapefiles.read_table_layout(dbf).count
    if len(set(counts.values())) > 1:
        raise ValueError(
            "record counts differ: "
            + ", ".join(f"{kind} {count}" for kind, count in counts.items())
        )
    return counts["dbf"]


@contextmanager
def _open_layer_files(layer: str) -> Iterator[list[pa.NativeFile]]:
    filesystem, stem = resolve_arrow_path(layer)
    if missing := [
        kind
        for kind in FILE_KINDS
        if not filesystem.get_file_info(f"{stem}.{kind}").is_file
    ]:
        raise ValueError(f"no {' or '.join(missing)} file")
    with ExitStack() as stack:
        yield [
            stack.enter_context(filesystem.open_input_file(f"{stem}.{kind}"))
            for kind in FILE_KINDS
        ]
