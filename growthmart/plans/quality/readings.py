"""Data quality checks for measurements. ``measurements`` is the raw stored table, before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from growthmart.functions.growth import (
    classify_z_score,
    is_plausible,
    is_valid_measurement,
)
from growthmart.functions.numeric import is_recorded
from growthmart.functions.periods import month_start
from growthmart.functions.text import null_if_missing
from growthmart.operators.joins import skew_aware_join
from growthmart.operators.timeline import SkewAwareWindow
from growthmart.plans.facts import join_children
from growthmart.plans.refresh.cleaning import clean_measurements, normalize_names
from growthmart.schemas import (
    HISTORY_KEY,
    GROWTH_INDICES,
    LEVELS,
    MONTH,
    READING_COLUMNS,
    SCORE_COLUMNS,
    MEASUREMENT_DATE,
)

# Maximum height decrease, in centimetres, attributable to measurement error alone.
HEIGHT_DECREASE_TOLERANCE = 2.05


def build_cleaning_funnel(measurements: DataFrame, children: DataFrame) -> DataFrame:
    """Count rows read, rows dropped by each cleaning step, remaining facts and filled labels per month."""
    drop_conditions = {
        "no_date": isnull(MEASUREMENT_DATE),
        "no_weight": ~is_recorded(col("berat")),
        "no_height": ~is_recorded(col("tinggi")),
    }
    fill_flags = [
        null_if_missing(col(index)).isNull() & classify_z_score(index).isNotNull()
        for index in GROWTH_INDICES
    ]
    flagged = measurements.select(
        "pengukuran_id",
        "balita_id",
        month_start().alias(MONTH),
        coalesce(
            *[when(condition, reason) for reason, condition in drop_conditions.items()]
        ).alias("fault"),
        sum(is_filled.cast("int") for is_filled in fill_flags).alias("fills"),
    )
    child_ids = children.select("balita_id", lit(True).alias("has_child"))
    outcome = coalesce("fault", when(col("has_child"), "facts").otherwise("no_child"))

    def sum_for_outcome(column: str, outcome_name: str) -> Column:
        return F.sum(when(col("fate") == outcome_name, col(column)).otherwise(0))

    return (
        skew_aware_join(
            flagged,
            child_ids,
            ["balita_id"],
            "left",
            spread_by=["pengukuran_id"],
            unique=True,
        )
        .groupBy(MONTH, outcome.alias("fate"))
        .agg(count("*").alias("rows"), F.sum("fills").alias("fills"))
        .groupBy(MONTH)
        .agg(
            F.sum("rows").alias("rows_read"),
            *[
                sum_for_outcome("rows", name).alias(name)
                for name in (*drop_conditions, "no_child", "facts")
            ],
            sum_for_outcome("fills", "facts").alias("labels_filled"),
        )
    )


def find_conflicting_readings(measurements: DataFrame) -> DataFrame:
    """Return the distinct reading count and weight and height ranges for each child and date with multiple rows."""
    range_aggs = [
        agg_func(when(is_recorded(col(measure)), col(measure))).alias(
            f"{prefix}_{measure}"
        )
        for measure in ("berat", "tinggi")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return (
        measurements.dropna(subset=["balita_id", MEASUREMENT_DATE])
        .groupBy("balita_id", *READING_COLUMNS)
        .agg(count("*").alias("copies"), F.max("pengukuran_id").alias("last_id"))
        .groupBy("balita_id", MEASUREMENT_DATE)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            *range_aggs,
            F.max("last_id").alias("last_pengukuran_id"),
        )
        .filter(col("row_count") > 1)
    )


def compare_labels_to_scores(measurements: DataFrame, children: DataFrame) -> DataFrame:
    """Count facts by growth index, supplied label and z-score band."""
    label_band_pairs = [
        struct(
            lit(index).alias("index_name"),
            null_if_missing(col(index)).alias("supplied_label"),
            col(f"{index}_band").alias("band"),
        )
        for index in GROWTH_INDICES
    ]
    return (
        join_children(measurements.filter(is_valid_measurement()), children)
        .groupBy(
            *GROWTH_INDICES,
            *[
                classify_z_score(index).alias(f"{index}_band")
                for index in GROWTH_INDICES
            ],
        )
        .count()
        .select(inline(array(*label_band_pairs)), "count")
        .groupBy("index_name", "supplied_label", "band")
        .agg(F.sum("count").alias("facts"))
        .withColumn("agrees", col("supplied_label") == col("band"))
    )


def flag_implausible_measurements(
    measurements: DataFrame, children: DataFrame
) -> DataFrame:
    """Return one row per fact and failed plausibility check, with the check's name in ``flag``."""
    cleaned = clean_measurements(measurements).select(
        *HISTORY_KEY,
        when(col("tinggi") > 0, col("tinggi")).alias("height"),
        (least("berat", "tinggi") < 0).alias("negative_size"),
        greatest(*[~is_plausible(col(score)) for score in SCORE_COLUMNS]).alias(
            "extreme_score"
        ),
    )
    with_previous_height = SkewAwareWindow(cleaned, *HISTORY_KEY).with_previous(
        cleaned, before=col("height")
    )
    flag_conditions = {
        "negative_size": col("negative_size"),
        "extreme_score": col("extreme_score"),
        "before_birth": col(MEASUREMENT_DATE) < col("tgl_lahir"),
        "shrunk": col("before") - col("height") > HEIGHT_DECREASE_TOLERANCE,
    }
    exploded_flags = explode(
        array(*[when(condition, flag) for flag, condition in flag_conditions.items()])
    )
    return (
        join_children(
            with_previous_height, children, "tgl_lahir", keys_like=measurements
        )
        .select(
            "pengukuran_id", "balita_id", MEASUREMENT_DATE, exploded_flags.alias("flag")
        )
        .dropna(subset="flag")
    )


def compute_delivery_lags(register: DataFrame, late_after_days: int) -> DataFrame:
    """Compute register row counts and the lag from measurement to receipt, per health centre and month received."""
    centre_cols = LEVELS[:4]
    lag_days = datediff("received_on", MEASUREMENT_DATE)
    stats_by_raw_name = register.groupBy(
        *centre_cols, month_start("received_on").alias("received_month")
    ).agg(
        count("*").alias("row_count"),
        count(lag_days).alias("dated"),
        count_if(lag_days > late_after_days).alias("late"),
        F.sum(lag_days).alias("days"),
        F.max(lag_days).alias("longest"),
    )
    return (
        normalize_names(stats_by_raw_name, *centre_cols)
        .groupBy(*centre_cols, "received_month")
        .agg(
            *[F.sum(name).alias(name) for name in ("row_count", "dated", "late")],
            try_divide(F.sum("days"), F.sum("dated")).alias("mean_lag_days"),
            F.max("longest").alias("max_lag_days"),
        )
    )
