"""Parsers for the three files of a polygon shapefile. Malformed input raises ``ValueError`` or ``struct.error``."""

from __future__ import annotations

import struct
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from growthmart.schemas import BOUNDARY_ATTRIBUTES

FILE_KINDS = ("shp", "shx", "dbf")

# Constants of the shapefile and dBASE III formats.
HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8
_FILE_CODE = 9994
_NULL_SHAPE, _POLYGON_SHAPE = 0, 5
_END_OF_FIELDS = 0x0D
_DELETED = b"*"

_Polygons = list[list[np.ndarray]]


class TableLayout(NamedTuple):
    """Layout of a dbf attribute table: ``count`` rows of ``width`` bytes, starting at byte offset ``first``."""

    count: int
    first: int
    width: int

    @classmethod
    def of(cls, header: bytes) -> TableLayout:
        """Parse the layout from a dbf header."""
        return cls(*struct.unpack_from("<4xIHH", header))


def read_file_length(file: pa.NativeFile, kind: str) -> int:
    """Return the byte length declared in a shp or shx header, checking that the file isn't truncated."""
    if file.size() < HEADER_BYTES:
        raise ValueError(f"{kind} is cut off")
    file_code, word_count = struct.unpack_from(">I20xI", file.read_at(HEADER_BYTES, 0))
    if file_code != _FILE_CODE or 2 * word_count < HEADER_BYTES:
        raise ValueError(f"{kind} is not a shapefile")
    if file.size() < 2 * word_count:
        raise ValueError(f"{kind} is cut off")
    return 2 * word_count


def read_table_layout(dbf: pa.NativeFile) -> TableLayout:
    """Return the layout of an attribute table, checking that it has the required fields and isn't truncated."""
    layout = TableLayout.of(dbf.read_at(32, 0)) if dbf.size() >= 32 else None
    if layout is None or dbf.size() < layout.first + layout.count * layout.width:
        raise ValueError("dbf is cut off")
    _parse_field_slices(dbf.read_at(layout.first, 0))
    return layout


def shape_offsets(shapes: bytes | memoryview) -> list[int]:
    """Return the start offset of each consecutive shape record, followed by the end offset of the last one."""
    offsets = [0]
    while (offset := offsets[-1]) < len(shapes):
        offsets.append(
            offset + 8 + 2 * int.from_bytes(shapes[offset + 4 : offset + 8], "big")
        )
    if offsets[-1] > len(shapes):
        raise ValueError("shp ends within a record")
    return offsets


def decode_records(
    first_no: int, shapes: bytes, header: bytes, rows: bytes
) -> list[dict]:
    """Decode a range of shapes and their attribute rows using the dbf ``header``, skipping deleted records."""
    offsets = shape_offsets(shapes)
    field_slices = _parse_field_slices(header)
    row_width = TableLayout.of(header).width
    if (len(offsets) - 1) * row_width != len(rows):
        raise ValueError("record counts differ: shx doesn't index the shapes")
    return [
        {
            "record_no": first_no + i,
            **{
                name: row[field_slices[name]].rstrip(b" \0").decode() or None
                for name in BOUNDARY_ATTRIBUTES
            },
            "geom": _parse_polygons(
                memoryview(shapes)[offsets[i] + 8 : offsets[i + 1]]
            ),
        }
        for i in range(len(offsets) - 1)
        if not (row := rows[i * row_width : (i + 1) * row_width]).startswith(_DELETED)
    ]


def build_geometry_array(shapes: list[_Polygons | None]) -> pa.Array:
    """Build a nested Arrow array from coordinates and offsets, without creating a Python object per point."""

    def build_offsets(lists: list) -> pa.Array:
        return pa.array(accumulate(map(len, lists), initial=0), pa.int32())

    coalesced_shapes = [shape or [] for shape in shapes]
    polygons = list(chain.from_iterable(coalesced_shapes))
    rings = list(chain.from_iterable(polygons))
    x, y = np.concatenate([np.empty((0, 2)), *rings]).T
    points = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])
    polygon_array = pa.ListArray.from_arrays(
        build_offsets(polygons), pa.ListArray.from_arrays(build_offsets(rings), points)
    )
    is_null = pa.array([shape is None for shape in shapes], pa.bool_())
    return pa.ListArray.from_arrays(
        build_offsets(coalesced_shapes), polygon_array, mask=is_null
    )


def _parse_polygons(shape: memoryview) -> _Polygons | None:
    """Parse a shape into polygons. A clockwise ring starts a polygon; subsequent counterclockwise rings are holes."""
    (shape_type,) = struct.unpack_from("<I", shape)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type != _POLYGON_SHAPE:
        raise ValueError(f"shp holds shapes of type {shape_type}, not polygons")
    ring_count, point_count = struct.unpack_from("<II", shape, 36)
    ring_offsets = [*np.frombuffer(shape, "<u4", ring_count, 44).tolist(), point_count]
    points = np.frombuffer(shape, "<f8", 2 * point_count, 44 + 4 * ring_count).reshape(
        -1, 2
    )
    if ring_offsets[0] != 0 or ring_offsets != sorted(ring_offsets):
        raise ValueError("shp has rings that don't divide their shape's points")
    polygons: _Polygons = []
    for start, end in zip(ring_offsets, ring_offsets[1:]):
        ring = points[start:end]
        x, y = (ring - ring[:1]).T
        if not polygons or (x[:-1] * y[1:] - x[1:] * y[:-1]).sum() < 0:
            polygons.append([])
        polygons[-1].append(ring)
    return polygons


def _parse_field_slices(header: bytes) -> dict[str, slice]:
    """Map each dbf field name to its byte slice within a row."""
    field_slices, field_offset = {}, 1
    for descriptor_offset in range(32, len(header) - 31, 32):
        if header[descriptor_offset] == _END_OF_FIELDS:
            break
        name, size = struct.unpack_from("<11s5xB", header, descriptor_offset)
        field_slices[name.partition(b"\0")[0].decode().lower()] = slice(
            field_offset, field_offset + size
        )
        field_offset += size
    if field_offset > TableLayout.of(header).width or not field_slices.keys() >= set(
        BOUNDARY_ATTRIBUTES
    ):
        raise ValueError("dbf doesn't have the fields of a village layer")
    return field_slices
