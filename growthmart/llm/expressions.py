"""Column expression helpers for operators that avoid Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array in log n passes. Appending one at a time would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        )

    return let(values, scan)


def uniform(*key: Column) -> Column:
    """Hash the key to a uniform value in the open interval (0, 1). The result is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / 2.0**52
