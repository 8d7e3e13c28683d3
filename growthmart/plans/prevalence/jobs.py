"""Entry points for prevalence reports. All jobs are read-only against the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmart.plans.facts import read_facts, read_locations, read_measurements
from growthmart.plans.prevalence import areas, cohorts
from growthmart.sources.zone import Zone


def prevalence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly prevalence at every level, from health post to national, into one table."""
    return areas.rollup_by_area(*_read_facts_and_locations(spark, data_dir))


def worst_villages_by_regency(
    spark: SparkSession, data_dir: str, top: int = 5, min_measured: int = 30
) -> DataFrame:
    """Return the villages with the highest stunting rates per regency and year."""
    return areas.rank_worst_villages(
        *_read_facts_and_locations(spark, data_dir), top, min_measured
    )


def target_miss_streaks(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find villages that exceeded a target rate for at least ``min_months`` consecutive months."""
    return areas.find_missed_target_streaks(
        *_read_facts_and_locations(spark, data_dir), min_months
    )


def trend_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each regency's monthly rates with its prior-year and trailing 12-month rates."""
    return areas.compare_year_over_year(*_read_facts_and_locations(spark, data_dir))


def score_medians_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and standard deviation of each z-score per district and year."""
    return areas.compute_score_medians(*_read_facts_and_locations(spark, data_dir))


def estimate_children_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct children measured per province and year, with totals."""
    return areas.estimate_distinct_children(*_read_facts_and_locations(spark, data_dir))


def case_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements with zero, one, two or three out-of-range z-scores per health post and year."""
    return areas.compute_case_count_shares(
        read_facts(Zone(spark, data_dir), "lokasi_id")
    )


def weighing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of registered children under five who were weighed, per health post and month."""
    store = Zone(spark, data_dir)
    return areas.compute_weighing_coverage(
        read_facts(store, "lokasi_id", "tgl_lahir"), store.read("balita")
    )


def prevalence_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly prevalence by age group and sex."""
    return cohorts.compute_prevalence_by_age_and_sex(
        read_facts(Zone(spark, data_dir), "tgl_lahir", "jk")
    )


def estimate_growth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate local growth curves as approximate weight and height percentiles by sex and age in months."""
    return cohorts.compute_growth_percentiles(
        read_facts(Zone(spark, data_dir), "tgl_lahir", "jk")
    )


def child_level_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly prevalence deduplicated by child, unlike the dashboard, which counts every measurement."""
    store = Zone(spark, data_dir)
    return cohorts.compute_deduplicated_prevalence(
        read_measurements(store), store.read("balita")
    )


def stunting_by_birth_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many children of each birth year were ever stunted, by recorded birth weight."""
    store = Zone(spark, data_dir)
    return cohorts.compute_stunting_by_birth_weight(
        read_measurements(store), store.read("balita")
    )


def _read_facts_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    store = Zone(spark, data_dir)
    return read_facts(store, "lokasi_id"), read_locations(store)
