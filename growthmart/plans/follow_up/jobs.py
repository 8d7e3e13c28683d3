"""Read-only entry points for the per-child reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthmart.plans.facts import read_measurements
from growthmart.plans.follow_up import histories
from growthmart.sources.zone import Zone


def child_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the follow-up list with each child's latest valid measurement and nutritional status."""
    return histories.get_latest_status(
        *_read_measurements_and_children(spark, data_dir)
    )


def overdue_children(
    spark: SparkSession, data_dir: str, as_of: date | None = None, after_days: int = 90
) -> DataFrame:
    """List children under five who are overdue for measurement, with their latest status, for home visits.

    ``as_of`` is included in the output and defaults to the store's latest measurement date, ignoring future outliers.
    """
    measurements, children = _read_measurements_and_children(spark, data_dir)
    return histories.find_overdue_children(
        measurements,
        children,
        as_of or histories.infer_as_of_date(measurements),
        after_days,
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between nutritional bands across each child's consecutive measurements."""
    return histories.count_band_transitions(
        *_read_measurements_and_children(spark, data_dir)
    )


def growth_faltering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children with no weight gain for two consecutive months."""
    return histories.detect_growth_faltering(
        *_read_measurements_and_children(spark, data_dir)
    )


def wasting_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each child's measurements into wasting episodes, with their lowest z-score and recovery date."""
    return histories.find_case_episodes(
        *_read_measurements_and_children(spark, data_dir)
    )


def child_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each child's location history from the register, since the store keeps only the first location."""
    return histories.find_location_stays(Zone(spark, data_dir).read("dataset"))


def _read_measurements_and_children(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    store = Zone(spark, data_dir)
    return read_measurements(store), store.read("balita")
