"""Constraint checks for the store. Unlike a database, file storage doesn't enforce them, so the loads do."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from growthmart.operators.joins import prefilter_keys
from growthmart.schemas import LENGTH_LIMITS, PARENT_TABLE, PRIMARY_KEY


class ConstraintError(RuntimeError):
    """Raised when a load would violate a primary or foreign key. The load is not committed."""


def is_too_long(column: str) -> Column:
    """Return whether a register column exceeds its length limit, or null if the value is null."""
    return length(column) > LENGTH_LIMITS[column]


def within_length_limits() -> Column:
    """Return whether all text columns of a register row are within their length limits. Never null."""
    return ~reduce(operator.or_, map(is_too_long, LENGTH_LIMITS)).eqNullSafe(True)


def find_overlong_rows(register: DataFrame) -> DataFrame:
    """Return the full rows that exceed a length limit, with a ``reason`` listing the offending columns."""
    reasons = [
        when(is_too_long(name), f"{name} is longer than {limit}")
        for name, limit in LENGTH_LIMITS.items()
    ]
    return register.filter(~within_length_limits()).withColumn(
        "reason", concat_ws("; ", *reasons)
    )


def audit_constraints(register: DataFrame, store: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per constraint, with its violation count and whether it blocks a load.

    A national ID shared by several children is reported but non-blocking, because the store allows it.
    """
    shared_niks = _value_counts(store["balita"], "nik").filter(
        col("nik").isNotNull() & (col("count") > 1)
    )
    results = [
        _count_register_violations(register),
        *[
            _count_primary_key_violations(table, store[table]).drop("checked")
            for table in PRIMARY_KEY
        ],
        *[
            _count_foreign_key_violations(table, store[table], store[parent])
            for table, parent in PARENT_TABLE.items()
        ],
        _summarize_violations("balita", "nik", "duplicate", shared_niks),
    ]
    is_blocking = (col("violations") > 0) & (col("rule_name") != "duplicate")
    return reduce(DataFrame.unionByName, results).withColumn("blocking", is_blocking)


def validate_keys(
    table: str, new_rows: DataFrame, last_id: int, parents: DataFrame | None
) -> int:
    """Raise `ConstraintError` unless the rows have unique ids above ``last_id`` and reference existing ``parents``.

    Returns the number of rows checked.
    """
    checks = _count_primary_key_violations(table, new_rows, taken_up_to=last_id)
    if parents is not None:
        candidates = prefilter_keys(
            parents, new_rows, [PRIMARY_KEY[PARENT_TABLE[table]]]
        )
        checks = checks.unionByName(
            _count_foreign_key_violations(table, new_rows, candidates),
            allowMissingColumns=True,
        )
    results = checks.collect()
    errors = [
        f"{count} rows break {rule} on {table}.{column}"
        for _, column, rule, count, _ in results
        if count
    ]
    if errors:
        raise ConstraintError("; ".join(errors))
    return next(
        result.checked for result in results if result.rule_name == "primary_key"
    )


def _count_primary_key_violations(
    table: str, df: DataFrame, taken_up_to: int | None = None
) -> DataFrame:
    """Count rows whose id is null, duplicated or at most ``taken_up_to``. ``checked`` is the total row count."""
    key = PRIMARY_KEY[table]
    is_invalid = col(key).isNull() | (col("count") > 1) | (col(key) <= lit(taken_up_to))
    violations = zeroifnull(F.sum(when(is_invalid, col("count"))))
    checked = zeroifnull(F.sum("count"))
    return _value_counts(df, key).agg(
        *_violation_columns(table, key, "primary_key", violations),
        checked.alias("checked"),
    )


def _count_foreign_key_violations(
    table: str, df: DataFrame, parents: DataFrame
) -> DataFrame:
    """Count rows whose non-null foreign key has no match in ``parents``."""
    key = PRIMARY_KEY[PARENT_TABLE[table]]
    orphan_counts = _value_counts(df.filter(col(key).isNotNull()), key).join(
        parents, key, "left_anti"
    )
    return _summarize_violations(table, key, "foreign_key", orphan_counts)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).count()


def _violation_columns(
    table: str, column: str, rule: str, violations: Column
) -> list[Column]:
    return [
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(rule).alias("rule_name"),
        violations.alias("violations"),
    ]


def _summarize_violations(
    table: str, column: str, rule: str, violation_counts: DataFrame
) -> DataFrame:
    return violation_counts.agg(
        *_violation_columns(table, column, rule, coalesce(F.sum("count"), lit(0)))
    )


def _count_register_violations(register: DataFrame) -> DataFrame:
    """Count the register's not-null and length violations in a single scan."""
    checks = [("nik", "not_null", isnull("nik"))]
    checks += [(column, "max_length", is_too_long(column)) for column in LENGTH_LIMITS]
    results = [
        struct(*_violation_columns("dataset", column, rule, count_if(is_invalid)))
        for column, rule, is_invalid in checks
    ]
    return register.agg(array(*results).alias("found")).select(inline("found"))
