"""Entry points for data quality reports and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmart.plans.facts import read_measurements
from growthmart.plans.quality import duplicates, keys, readings, repairs
from growthmart.plans.refresh.warehouse import get_or_build_warehouse
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Zone


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month how many measurements the refresh drops, by reason, and how many labels it fills."""
    store = Zone(spark, data_dir)
    return readings.build_cleaning_funnel(
        store.read("pengukuran"), store.read("balita")
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children with multiple readings on the same day and report how much the values differ."""
    return readings.find_conflicting_readings(Zone(spark, data_dir).read("pengukuran"))


def label_score_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate staff-supplied status labels against their z-score bands."""
    store = Zone(spark, data_dir)
    return readings.compare_labels_to_scores(
        store.read("pengukuran"), store.read("balita")
    )


def implausible_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible measurements that are still included in the rates.

    The flags are ``negative_size``, ``extreme_score``, ``before_birth``, and ``shrunk`` for a height
    decrease since the previous measurement that exceeds the tolerance.
    """
    store = Zone(spark, data_dir)
    return readings.flag_implausible_measurements(
        store.read("pengukuran"), store.read("balita")
    )


def duplicate_nik_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report national IDs shared by multiple child records, and the measurements double-counted as a result."""
    store = Zone(spark, data_dir)
    return duplicates.summarize_shared_niks(
        store.read("balita"), store.read("pengukuran")
    )


def child_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that refer to the same child despite differing name spellings or national IDs."""
    return duplicates.cluster_identities(Zone(spark, data_dir).read("balita"))


def location_variant_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge spelling variants of each health post and remap their children in the store at ``out_dir``.

    A new ``out_dir`` starts as a working copy of ``data_dir``. Returns the mapping from original to merged
    location IDs, which is also written to the ``location_merges`` table.
    """
    store = Zone(spark, out_dir).start_from(Zone(spark, data_dir))
    locations = store.read("lokasi")
    children = store.read("balita")
    merges = stage(duplicates.find_post_merges(locations, children))
    store.replace_all(
        {
            **duplicates.apply_post_merges(locations, children, merges),
            "location_merges": merges,
        }
    )
    return store.read("location_merges")


def store_duplicate_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate child records, then remap and deduplicate their measurements to avoid double counting.

    Both tables in ``out_dir`` are updated in one commit, which also logs the removed records and their surviving IDs
    in ``removed_children`` and ``removed_measurements``. Returns the remaining measurements.
    """
    with Zone(spark, out_dir).start_from(Zone(spark, data_dir)).begin(
        "duplicates"
    ) as commit:
        return repairs.merge_duplicates(commit)


def store_date_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer missing birth and measurement dates from staff-recorded ages and backfill them in ``out_dir``.

    Birth dates that conflict with the ages are reported but not changed. Returns the findings, which are also
    appended to the ``date_findings`` table.
    """
    store = Zone(spark, out_dir).start_from(Zone(spark, data_dir))
    with staging_scope(), store.begin("dates") as commit:
        commit.append(
            "date_findings",
            repairs.infer_dates_from_ages(
                store.read("balita"), store.read("pengukuran")
            ),
        )
        repairs.fill_missing_dates(commit, commit.added("date_findings"))
    return commit.added("date_findings")


def delivery_lag_by_centre(
    spark: SparkSession, data_dir: str, late_after_days: int = 31
) -> DataFrame:
    """Report delivery lag per health centre, showing how long late-arriving data keeps changing its published rates."""
    return readings.compute_delivery_lags(
        Zone(spark, data_dir).read("dataset"), late_after_days
    )


def star_integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that every fact in the warehouse under ``out_dir`` joins to exactly one row of each dimension.

    If there is no warehouse yet, it is first built from the store.
    """
    return keys.check_star_integrity(
        get_or_build_warehouse(Zone(spark, data_dir), Zone(spark, out_dir))
    )


def positional_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stunting rate error in a warehouse that renumbers its measurement dimension after cleaning.

    Sites migrating from such a warehouse can use this report to reconcile their metrics.
    """
    store = Zone(spark, data_dir)
    return keys.measure_positional_drift(read_measurements(store), store.read("balita"))
