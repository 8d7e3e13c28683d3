"""Store repairs: deduplicate children and measurements, and backfill missing dates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    unix_date,
    when,
)

from growthmart.functions.growth import DAYS_PER_MONTH
from growthmart.operators.copies import with_duplicate_counts
from growthmart.operators.joins import skew_aware_join
from growthmart.operators.sizing import estimate_sort_partitions
from growthmart.plans.quality.duplicates import cluster_identities
from growthmart.schemas import READING_COLUMNS, MEASUREMENT_DATE
from growthmart.session import run_concurrently
from growthmart.sources.months import collect_months
from growthmart.sources.scratch import stage
from growthmart.sources.zone import Commit

# Format of the age text entered by staff: years, months and days.
AGE_TEXT_PATTERN = r"\A([0-9]{1,2}) Tahun - ([0-9]{1,2}) Bulan - ([0-9]{1,2}) Hari\z"
# Month lengths vary, so consistent ages can still imply birth dates this many days apart.
AGREEMENT_TOLERANCE_DAYS = 3
DISPUTE_THRESHOLD_DAYS = 31


def merge_duplicates(commit: Commit) -> DataFrame:
    """Deduplicate children and their measurements, logging each removed row with the id that replaces it.

    Returns the deduplicated measurements, with ``copies`` holding the number of original rows each represents.
    """
    children = commit.zone.read("balita")
    measurements = commit.zone.read("pengukuran")
    clusters = stage(cluster_identities(children).select("balita_id", "cluster_id"))
    remapped = _remap_child_ids(measurements, clusters)
    group_keys = (MEASUREMENT_DATE, "balita_id")
    with_counts = with_duplicate_counts(
        remapped,
        "pengukuran_id",
        group_keys,
        READING_COLUMNS,
        estimate_sort_partitions(measurements),
    )
    is_duplicate = col("has_child") & (col("first_id") < col("pengukuran_id"))
    flagged = stage(
        with_counts.withColumn("replaced_by", when(is_duplicate, col("first_id"))).drop(
            "first_id"
        )
    )
    deduplicated = flagged.filter(isnull("replaced_by"))
    duplicate_measurements = flagged.filter(isnotnull("replaced_by")).select(
        coalesce("moved_from", "balita_id").alias("balita_id"),
        "pengukuran_id",
        *READING_COLUMNS,
        "replaced_by",
    )

    duplicate_children = clusters.filter(
        col("balita_id") != col("cluster_id")
    ).withColumnRenamed("cluster_id", "replaced_by")
    run_concurrently(
        commit.zone.spark,
        partial(
            commit.replace,
            "balita",
            children.join(duplicate_children, "balita_id", "left_anti"),
        ),
        partial(
            commit.append,
            "removed_children",
            children.join(duplicate_children, "balita_id"),
        ),
        partial(
            commit.replace_by_month,
            "pengukuran",
            deduplicated.select(measurements.columns),
        ),
        partial(commit.append, "removed_measurements", duplicate_measurements),
    )
    copies = when(col("has_child"), col("copies"))
    return deduplicated.select(
        *measurements.columns, coalesce(copies, lit(1)).alias("copies")
    )


def infer_dates_from_ages(children: DataFrame, measurements: DataFrame) -> DataFrame:
    """Infer dates from recorded ages, returned as ``birth_filled``, ``birth_disputed`` or ``weighing_dated`` findings.

    A measurement stays undated if its inferred date is later than the latest known measurement date.
    """
    epoch_day = unix_date(MEASUREMENT_DATE)
    ages = measurements.select(
        "balita_id",
        "pengukuran_id",
        epoch_day.alias("day"),
        _parse_age_days().alias("age"),
    )
    birth_dates = stage(
        _infer_birth_dates(ages).join(
            children.select("balita_id", "tgl_lahir"), "balita_id"
        )
    )

    diff_days = F.abs(unix_date("tgl_lahir") - col("birth"))
    finding_type = when(isnull("tgl_lahir"), "birth_filled").when(
        diff_days > DISPUTE_THRESHOLD_DAYS, "birth_disputed"
    )
    birth_findings = birth_dates.select(
        "balita_id", finding_type.alias("finding"), col("birth").alias("day")
    ).dropna()

    undated = skew_aware_join(
        ages.filter(isnull("day")),
        birth_dates,
        ["balita_id"],
        spread_by=["pengukuran_id"],
        unique=True,
    )
    measurement_findings = undated.select(
        "balita_id",
        "pengukuran_id",
        lit("weighing_dated").alias("finding"),
        expr("birth + age").alias("day"),
    ).filter(col("day") <= lit(measurements.agg(F.max(epoch_day)).first()[0]))
    findings = measurement_findings.unionByName(
        birth_findings, allowMissingColumns=True
    )
    return findings.withColumn("recovered_date", date_from_unix_date("day")).drop("day")


def fill_missing_dates(commit: Commit, findings: DataFrame) -> None:
    """Backfill missing dates from `infer_dates_from_ages`. Only months that receive measurements are rewritten."""

    def fill_dates(
        df: DataFrame, recovered_dates: DataFrame, join_key: str, column: str
    ) -> DataFrame:
        joined = df.join(
            recovered_dates.select(join_key, "recovered_date"), join_key, "left"
        )
        return joined.withColumn(column, coalesce(column, "recovered_date")).select(
            df.columns
        )

    birth_dates, measurement_dates = (
        findings.filter(col("finding") == kind)
        for kind in ("birth_filled", "weighing_dated")
    )
    if not birth_dates.isEmpty():
        commit.replace(
            "balita",
            fill_dates(
                commit.zone.read("balita"), birth_dates, "balita_id", "tgl_lahir"
            ),
        )
    if target_months := collect_months(
        measurement_dates.withColumnRenamed("recovered_date", MEASUREMENT_DATE)
    ):
        months = {None, *target_months}
        backfilled = fill_dates(
            commit.zone.read("pengukuran", months),
            measurement_dates,
            "pengukuran_id",
            MEASUREMENT_DATE,
        )
        commit.amend("pengukuran", backfilled, months)


def _remap_child_ids(measurements: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace child ids with their cluster ids. Adds ``has_child``, and ``moved_from`` where the id changes.

    The lookup table holds only merged or missing child ids. It is far smaller than the child table, and usually
    small enough to broadcast, which avoids shuffling the measurements.
    """
    child_id = col("balita_id")
    cluster_id = col("cluster_id")
    id_mapping = (
        measurements.select(child_id)
        .dropna()
        .distinct()
        .join(clusters, "balita_id", "left")
    )
    merged_or_missing = stage(
        id_mapping.filter(~cluster_id.eqNullSafe(child_id)).withColumn(
            "is_missing", cluster_id.isNull()
        )
    )
    return skew_aware_join(
        measurements,
        merged_or_missing,
        ["balita_id"],
        "left",
        spread_by=["pengukuran_id"],
        unique=True,
    ).select(
        "pengukuran_id",
        coalesce(cluster_id, child_id).alias("balita_id"),
        *READING_COLUMNS,
        when(cluster_id.isNotNull(), child_id).alias("moved_from"),
        (~coalesce("is_missing", child_id.isNull())).alias("has_child"),
    )


def _parse_age_days() -> Column:
    """Parse the age text into days, rounded up. Returns null if it doesn't match `AGE_TEXT_PATTERN`."""
    years, months, days = (
        regexp_extract("usia_saat_ukur", AGE_TEXT_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    return ceil((12 * years + months) * DAYS_PER_MONTH + days).cast("int")


def _infer_birth_dates(ages: DataFrame) -> DataFrame:
    """Return each child's median candidate ``birth`` date, if a majority of candidates are within tolerance of it.

    Candidates are pre-aggregated by date, so the window sort is bounded by distinct dates even for a hot key.
    """
    candidate_counts = (
        ages.groupBy("balita_id", (col("day") - col("age")).alias("birth"))
        .count()
        .dropna()
    )
    child_window = Window.partitionBy("balita_id")
    at_or_above_median = 2 * F.sum("count").over(
        child_window.orderBy("birth")
    ) >= F.sum("count").over(child_window)
    count_within_tolerance = when(
        F.abs(col("birth") - col("median")) <= AGREEMENT_TOLERANCE_DAYS, col("count")
    )
    return (
        candidate_counts.withColumn("upper", when(at_or_above_median, col("birth")))
        .withColumn("median", F.min("upper").over(child_window))
        .groupBy("balita_id", "median")
        .agg((2 * F.sum(count_within_tolerance) > F.sum("count")).alias("agreed"))
        .filter("agreed")
        .select("balita_id", col("median").alias("birth"))
    )
