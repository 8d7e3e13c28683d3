"""Encode WARC records as gzip members, and read the records that start in a byte range of an archive."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_FIELD = re.compile(rb"\r\n([^:\s]+):[ \t]*([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)")
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**13
# Maximum size of a deflate stored (uncompressed) block, after which a new block header is inserted.
_MAX_STORED_BYTES = 65_535


class WarcRecord(NamedTuple):
    """A record spanning bytes ``offset`` to ``end`` of an archive. Field names are lowercased."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def build_gzip_member(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode one record as a standalone gzip member, so that a reader can seek directly to it."""
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items()],
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_FORMAT,
    )


class WarcArchive:
    """Reader for a seekable WARC file of ``size`` bytes in which every record is a gzip member."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self.file = file
        self.size = size

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the complete records that start in a byte range. Ranges that partition the file yield each record once.

        Corrupt bytes are returned as a record of type `DAMAGED`, so nothing is silently skipped.
        A boundary scan can't validate the few records just before a corrupt section, so they are assigned
        to the range that reaches them sequentially.
        """
        offset = self._first_record(start, end) if start else 0
        while (
            offset is not None
            and offset < self.size
            and (offset < end or not self._starts_chain(offset))
        ):
            record = self._decode(offset)
            if record is None:
                record = WarcRecord(
                    offset,
                    self._first_record(offset + 1, self.size) or self.size,
                    {"warc-type": DAMAGED},
                    b"",
                )
            yield record
            offset = record.end

    def _first_record(self, start: int, end: int) -> int | None:
        """Scan a range for the gzip magic bytes and return the offset of the first valid record boundary, if any."""
        for offset in range(start, end, _READ_BYTES):
            self.file.seek(offset)
            chunk = self.file.read(
                min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(_GZIP_MAGIC, chunk):
                if self._starts_chain(offset + candidate.start()):
                    return offset + candidate.start()
        return None

    def _starts_chain(self, start: int) -> bool:
        """Return whether contiguous valid records run from ``start`` to EOF, or for more than `_MAX_STORED_BYTES`.

        This rejects false boundaries: an archive nested in a payload is stored verbatim, so its members
        also decode, but never for more than `_MAX_STORED_BYTES` contiguous bytes.
        """
        offset = start
        while offset < self.size and offset - start <= _MAX_STORED_BYTES:
            if (record := self._decode(offset)) is None:
                return False
            offset = record.end
        return True

    def _decode(self, start: int) -> WarcRecord | None:
        """Decode the gzip member at ``start``, or return None if its WARC header, length or checksum is invalid."""
        self.file.seek(start)
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        fields = None
        length = _MAX_HEADER_BYTES
        while not decompressor.eof:
            try:
                content += decompressor.decompress(
                    compressed := self.file.read(_READ_BYTES)
                )
            except zlib.error:
                return None
            if fields is None and (header_end := content.find(_BLANK_LINE)) >= 0:
                fields = _parse_fields(content[:header_end])
                if (
                    not re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
                    or "warc-type" not in fields
                ):
                    return None
                length = (
                    header_end + int(fields["content-length"]) + 2 * len(_BLANK_LINE)
                )
            if (
                not compressed
                or len(content) > length
                or not _VERSION.startswith(content[: len(_VERSION)])
            ):
                return None
        if fields is None or len(content) != length:
            return None
        block = bytes(content[header_end + len(_BLANK_LINE) : -len(_BLANK_LINE)])
        return WarcRecord(
            start, self.file.tell() - len(decompressor.unused_data), fields, block
        )


def _parse_fields(header: bytes) -> dict[str, str]:
    return {
        name.decode(errors="replace")
        .lower(): b" ".join(value.split())
        .decode(errors="replace")
        for name, value in _FIELD.findall(header)
    }
