"""Upsert the register's latest readings into the stored measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from growthmart.operators.joins import skew_aware_join
from growthmart.operators.numbering import number_rows
from growthmart.plans.loading.constraints import within_length_limits
from growthmart.plans.loading.register import fan_out_to_children, highest_id, unstored
from growthmart.schemas import (
    CHILD_DAY_KEY,
    NIK_DAY_KEY,
    READING_COLUMNS,
    MEASUREMENT_DATE,
)
from growthmart.sources.months import collect_months
from growthmart.sources.scratch import stage
from growthmart.sources.zone import Commit, Zone


def get_latest_readings(register: DataFrame) -> DataFrame:
    """Return the most recently received reading per national ID and day, breaking ties by the greatest reading."""
    return (
        register.filter(within_length_limits() & col(MEASUREMENT_DATE).isNotNull())
        .groupBy(*NIK_DAY_KEY)
        .agg(F.max(struct("received_on", *READING_COLUMNS)).alias("newest"))
        .select("nik", *[f"newest.{name}" for name in READING_COLUMNS])
    )


def find_changes(register: DataFrame, store: Zone) -> DataFrame:
    """Return the updates and inserts needed to sync each child's stored measurements with the latest readings."""
    latest = stage(
        fan_out_to_children(get_latest_readings(register), store.read("balita")).drop(
            "nik"
        )
    )
    measurements = store.read("pengukuran", collect_months(latest))
    reading = struct(*READING_COLUMNS)
    latest_by_day = latest.select(*CHILD_DAY_KEY, reading.alias("wanted"))
    updates = (
        skew_aware_join(
            measurements,
            latest_by_day,
            CHILD_DAY_KEY,
            spread_by=["pengukuran_id"],
            unique=True,
        )
        .filter(~col("wanted").eqNullSafe(reading))
        .select(col("pengukuran_id").alias("replaced_id"), "balita_id", "wanted.*")
    )
    changes = updates.unionByName(
        unstored(latest, measurements), allowMissingColumns=True
    )
    return changes.select(
        when(isnull("replaced_id"), "insert").otherwise("update").alias("change_kind"),
        "*",
    )


def apply_changes(commit: Commit, changes: DataFrame) -> None:
    """Rewrite month partitions that have updates, preserving ids and dates, and append the inserts with new ids."""
    upserts = changes.drop("change_kind").withColumnRenamed(
        "replaced_id", "pengukuran_id"
    )
    updates = upserts.filter(col("pengukuran_id").isNotNull())
    inserts = upserts.filter(col("pengukuran_id").isNull()).drop("pengukuran_id")
    if months := collect_months(updates):
        unchanged = commit.zone.read("pengukuran", months).join(
            updates, "pengukuran_id", "left_anti"
        )
        commit.amend("pengukuran", unchanged.unionByName(updates), months)
    if not inserts.isEmpty():
        last_id = highest_id(commit.zone, "pengukuran")
        commit.append_by_month(
            "pengukuran", number_rows(inserts, "pengukuran_id", after=last_id)
        )
