"""Numeric helpers that are safe under ANSI mode and with NaN values."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    from_json,
    isnan,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)


def null_if_nan(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise count as a high score."""
    return when(~isnan(value), value)


def is_recorded(value: Column) -> Column:
    """Check that a weight or height is not null, NaN or 0 (a blank form field). Never returns null."""
    return value.isNotNull() & (value != 0) & ~isnan(value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without losing precision on large counts."""
    return call_function("div", dividend, lit(divisor))


def signed_log(value: Column) -> Column:
    """Apply an order-preserving signed log transform. The result's magnitude is below 44 for any bigint."""
    double_value = value.cast("double")
    return signum(double_value) * log1p(F.abs(double_value))


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a literal from a list or dict, sending it to the JVM in a single call regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)
