"""Writers for the upload formats (CSV and shapefile), used to build test input files."""

from __future__ import annotations

import csv
import io
import struct
from itertools import accumulate

from growthmart.schemas import BOUNDARY_ATTRIBUTES, REGISTER_COLUMNS

_FIELD_BYTES = 24


def make_register_csv(
    records: list[dict | list],
    line_terminator: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    """Serialize records as a register CSV. List records are written as is, regardless of their field count."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(REGISTER_COLUMNS)
    for record in records:
        writer.writerow(
            record
            if isinstance(record, list)
            else [record.get(name) for name in REGISTER_COLUMNS]
        )
    return buffer.getvalue()


def make_shapefile_row(layer_name: str, records: list[dict]) -> dict:
    """Build a ``boundary_files`` row from records with attributes, a ``geom`` and an optional ``deleted`` flag."""
    shapes = [_encode_shape(record.get("geom")) for record in records]
    offsets = accumulate((8 + len(shape) for shape in shapes), initial=100)
    shp = b"".join(
        struct.pack(">ii", i + 1, len(shape) // 2) + shape
        for i, shape in enumerate(shapes)
    )
    shx = b"".join(
        struct.pack(">ii", offset // 2, len(shape) // 2)
        for offset, shape in zip(offsets, shapes)
    )
    return {
        "layer_name": layer_name,
        "shp": _with_header(shp),
        "shx": _with_header(shx),
        "dbf": _encode_dbf(records),
    }


def _with_header(body: bytes) -> bytes:
    return (
        struct.pack(">i20xi", 9994, (100 + len(body)) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def _encode_shape(geom: list | None) -> bytes:
    if geom is None:
        return struct.pack("<i", 0)
    rings = [ring for polygon in geom for ring in polygon]
    offsets = list(accumulate(map(len, rings), initial=0))
    coords = [point[axis] for ring in rings for point in ring for axis in "xy"]
    return struct.pack(
        f"<i32xii{len(rings)}i{len(coords)}d",
        5,
        len(rings),
        offsets[-1],
        *offsets[:-1],
        *coords,
    )


def _encode_dbf(records: list[dict]) -> bytes:
    num_fields = len(BOUNDARY_ATTRIBUTES)
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * num_fields,
        1 + _FIELD_BYTES * num_fields,
    )
    fields = [
        struct.pack("<11sc4xB15x", name.upper().encode(), b"C", _FIELD_BYTES)
        for name in BOUNDARY_ATTRIBUTES
    ]
    rows = [
        (b"*" if record.get("deleted") else b" ")
        + b"".join(
            (record.get(name) or "").encode().ljust(_FIELD_BYTES)
            for name in BOUNDARY_ATTRIBUTES
        )
        for record in records
    ]
    return header + b"".join(fields) + b"\r" + b"".join(rows) + b"\x1a"
