"""Parse strings into numbers and dates. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, trim, when

# Validate the format first because a plain cast is too lenient: it accepts 'nan', '1d' and, as a date, '2022'.
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_integer_string(text: Column) -> Column:
    """Check whether the text is an optional sign followed by up to 18 digits, which always fits in a bigint."""
    return text.rlike(_INTEGER_PATTERN)


def parse_number_strict(text: Column) -> Column:
    """Parse a double, returning null unless the entire string is a finite decimal number."""
    number = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_date_strict(text: Column) -> Column:
    """Parse a date, returning null unless the entire string is a valid ``yyyy-MM-dd`` date."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def coerce_number(text: Column) -> Column:
    """Trim spaces and parse a finite decimal number. Values such as ``9,4``, ``nan`` and ``-`` become null."""
    return parse_number_strict(trim(text))


def coerce_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring everything from the first space onward, such as a time."""
    return parse_date_strict(substring_index(text, " ", 1))
