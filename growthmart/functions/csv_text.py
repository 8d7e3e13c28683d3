"""Parse CSV files whose entire contents are stored in a string column.

Spark's CSV reader expects files, and ``from_csv`` parses a single record without reporting its field
count. These expressions preserve each record's position and actual field count, which upload receipts need.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers prevent backtracking and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTELESS_LINE = r'[^"\r\n]*+'
_RECORD_END = r"(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def has_header(content: Column, column_names: Sequence[str]) -> Column:
    """Check whether the first record is exactly ``column_names``, ignoring a leading BOM and empty lines."""
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, column_names)
    )
    return content.rlike(
        rf"{_BYTE_ORDER_MARK}?(?:\r?\n)*+{header_pattern}{_RECORD_END}"
    )


def split_records(content: Column) -> Column:
    """Split CSV content into raw records, header first. Preserves quoted line breaks and skips empty lines."""
    record_pattern = rf"(?:{_BYTE_ORDER_MARK})?+({_QUOTELESS_LINE}|{_FIELD}(?:,{_FIELD})*+){_RECORD_END}"
    return array_remove(regexp_extract_all(content, lit(record_pattern), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Records without quotes, the common case, use a plain split."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z"), unquoted
    ).otherwise(field)
