"""Helpers for tables partitioned by measurement month, so that a job reads and rewrites only the affected months.

A month is identified by its first day as a string, which can also represent mistyped years.
``None`` identifies rows with a null measurement date.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    last_day,
    lit,
    split,
)

from growthmart.functions.periods import month_start
from growthmart.schemas import MONTH, MEASUREMENT_DATE
from growthmart.sources import folders

Months = Collection[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_months(df: DataFrame) -> set[str | None]:
    """Return the distinct measurement months. Only one value per calendar month is collected to the driver."""
    return {
        month
        for (month,) in df.select(month_start().cast("string")).distinct().collect()
    }


def in_months(months: Months) -> Column:
    """Return a predicate for rows measured in ``months``. Its bounding date range lets a scan skip row groups."""
    date_col = col(MEASUREMENT_DATE)
    month_starts = split(lit(",".join(filter(None, months)) or None), ",").cast(
        "array<date>"
    )
    predicate = date_col.between(
        array_min(month_starts), last_day(array_max(month_starts))
    ) & array_contains(month_starts, month_start())
    return predicate | date_col.isNull() if None in months else predicate


def exclude_months(df: DataFrame, months: Months) -> DataFrame:
    """Filter out rows measured in any of the given months."""
    return df.filter(~in_months(months).eqNullSafe(True)) if months else df


def month_partition_path(folder: str, month: str | None) -> str:
    """Return the path of a month's partition under ``folder``."""
    return f"{folder}/{MONTH}={month or _NULL_PARTITION}"


def list_month_partitions(spark: SparkSession, folder: str) -> set[str | None]:
    """Return the month partition values in ``folder``, or an empty set if it isn't partitioned by month."""
    partition_values = [
        name.partition("=")[2]
        for name in folders.list_folder(spark, folder)
        if name.startswith(f"{MONTH}=")
    ]
    return {None if value == _NULL_PARTITION else value for value in partition_values}


def create_month_partitions(spark: SparkSession, folder: str, months: Months) -> None:
    """Create any missing month partitions, so that a month with no rows still supersedes its earlier data."""
    for month in set(months) - list_month_partitions(spark, folder):
        folders.write_note(spark, f"{month_partition_path(folder, month)}/_EMPTY")
