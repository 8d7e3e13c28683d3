"""Per-child history transformations. ``measurements`` are already cleaned; history order is by date, then ID.

When a history is first aggregated to one row per month or day, the date range bounds each window partition.
When every measurement is needed, `SkewAwareWindow` splits histories that are too large for a single task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    datediff,
    get,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from growthmart.functions.growth import BANDS, UNDER_FIVE_MONTHS, case_count, classify
from growthmart.functions.indicators import WASTING, Indicator
from growthmart.functions.numeric import percent
from growthmart.functions.periods import date_literal, month_index, month_start
from growthmart.operators.timeline import SkewAwareWindow
from growthmart.plans.facts import join_children
from growthmart.schemas import (
    HISTORY_KEY,
    GROWTH_INDICES,
    LEVELS,
    MONTH,
    SCORE_COLUMN_BY_INDEX,
    MEASUREMENT_DATE,
)
from growthmart.sources.scratch import stage


def get_latest_status(measurements: DataFrame, children: DataFrame) -> DataFrame:
    """Return the measurement count and latest measurement results for every child."""
    status_columns = ("berat", "tinggi", *GROWTH_INDICES, "jumlahkasus")
    child_summaries = (
        measurements.withColumn("jumlahkasus", case_count())
        .groupBy("balita_id")
        .agg(
            F.count("*").alias("facts"),
            F.min(MEASUREMENT_DATE).alias("first_date"),
            _latest_measurement_agg(*status_columns),
        )
    )
    return children.join(child_summaries, "balita_id", "left").select(
        "balita_id",
        "lokasi_id",
        zeroifnull("facts").alias("facts"),
        "first_date",
        col(f"last.{MEASUREMENT_DATE}").alias("last_date"),
        *[f"last.{name}" for name in status_columns],
    )


def infer_as_of_date(measurements: DataFrame) -> date | None:
    """Return the latest measurement date in the last active month or the month after it.

    A month is active if it has over a third of the average monthly measurement count, so a few mistyped
    dates don't qualify, however far in the future they are. Collects one row per month to the driver.
    """
    monthly_stats = (
        measurements.groupBy(month_index(MEASUREMENT_DATE))
        .agg(F.count("*"), unix_date(F.max(MEASUREMENT_DATE)))
        .collect()
    )
    if not monthly_stats:
        return None
    total = sum(count for _, count, _ in monthly_stats)
    last_active_month = max(
        month
        for month, count, _ in monthly_stats
        if 3 * count * len(monthly_stats) > total
    )
    return date(1970, 1, 1) + timedelta(
        max(day for month, _, day in monthly_stats if month <= last_active_month + 1)
    )


def find_overdue_children(
    measurements: DataFrame, children: DataFrame, as_of: date | None, after_days: int
) -> DataFrame:
    """Return children under five who, on ``as_of``, had not been measured for more than ``after_days`` days.

    For children with no measurements, days are counted from the date of birth.
    """
    as_of_date = date_literal(as_of)
    return (
        get_latest_status(
            measurements.filter(col(MEASUREMENT_DATE) <= as_of_date), children
        )
        .join(children.select("balita_id", "tgl_lahir"), "balita_id")
        .filter(
            (col("tgl_lahir") <= as_of_date)
            & (as_of_date < add_months("tgl_lahir", UNDER_FIVE_MONTHS))
        )
        .withColumn(
            "days_unseen", datediff(as_of_date, coalesce("last_date", "tgl_lahir"))
        )
        .filter(col("days_unseen") > after_days)
        .select(
            "balita_id",
            "lokasi_id",
            "last_date",
            "days_unseen",
            "bb_tb",
            "jumlahkasus",
            as_of_date.alias("as_of"),
        )
    )


def count_band_transitions(measurements: DataFrame, children: DataFrame) -> DataFrame:
    """Count band transitions between each child's consecutive scored measurements, by growth index and year."""
    # Encode bands as integers to reduce shuffle size, and decode them to labels at the end.
    labels = [label for index in GROWTH_INDICES for label in BANDS[index].values()]
    band_codes = {
        index: classify(
            col(SCORE_COLUMN_BY_INDEX[index]),
            {start: labels.index(label) for start, label in BANDS[index].items()},
        )
        for index in GROWTH_INDICES
    }
    encoded = measurements.withColumns(band_codes).select(*HISTORY_KEY, *GROWTH_INDICES)
    history_window = SkewAwareWindow(encoded, *HISTORY_KEY)
    lagged = history_window.with_previous(
        encoded, **{f"{index}_before": col(index) for index in GROWTH_INDICES}
    )
    transitions = [
        struct(
            lit(index).alias("index_name"),
            col(f"{index}_before").alias("start"),
            col(index).alias("end"),
        )
        for index in GROWTH_INDICES
    ]
    from_band_window = Window.partitionBy("index_name", "year", "start")
    return (
        join_children(lagged, children, keys_like=measurements)
        .select(year(MEASUREMENT_DATE).alias("year"), inline(array(*transitions)))
        .dropna()
        .groupBy("index_name", "year", "start", "end")
        .count()
        .select(
            "index_name",
            "year",
            get(lit(labels), "start").alias("from_band"),
            get(lit(labels), "end").alias("to_band"),
            col("count").alias("transitions"),
            percent(col("count"), F.sum("count").over(from_band_window)).alias("share"),
        )
    )


def detect_growth_faltering(measurements: DataFrame, children: DataFrame) -> DataFrame:
    """Return each child and month that ends two consecutive month-over-month intervals without weight gain."""
    month_window = Window.partitionBy("balita_id").orderBy(MONTH)
    return (
        measurements.filter(col("berat") > 0)
        .groupBy("balita_id", month_start().alias(MONTH))
        .agg(_latest_measurement_agg("berat"))
        .select("balita_id", MONTH, "last.berat")
        .withColumns(
            {
                "berat_1_before": lag("berat", 1).over(month_window),
                "berat_2_before": lag("berat", 2).over(month_window),
                "first_month": lag(MONTH, 2).over(month_window),
            }
        )
        .filter(add_months("first_month", 2) == col(MONTH))
        .filter(col("berat_1_before").between(col("berat"), col("berat_2_before")))
        .join(children.select("balita_id"), "balita_id")
        .drop("first_month")
    )


def find_case_episodes(
    measurements: DataFrame, children: DataFrame, indicator: Indicator = WASTING
) -> DataFrame:
    """Group each child's consecutive cases into episodes with a recovery date, ignoring null z-scores."""
    scored = measurements.dropna(subset=indicator.score).select(
        *HISTORY_KEY, indicator.score
    )
    history_window = SkewAwareWindow(scored, *HISTORY_KEY)
    is_case = indicator.is_case()
    was_case = col("was_case").eqNullSafe(True)
    is_recovery = was_case & ~is_case

    episode_rows = stage(
        history_window.with_previous(scored, was_case=is_case).filter(
            is_case | is_recovery
        )
    )
    # Gaps and islands: an episode's case rows and its recovery row share the same count of prior recoveries.
    numbered = history_window.with_count_before(episode_rows, recoveries=is_recovery)
    case_date = when(is_case, col(MEASUREMENT_DATE))
    episodes = numbered.groupBy(
        "balita_id", (col("recoveries") + 1).alias("episode_no")
    ).agg(
        F.min(case_date).alias("first_date"),
        F.max(case_date).alias("last_date"),
        count_if(is_case).alias("facts"),
        F.min(when(is_case, col(indicator.score))).alias("lowest_score"),
        F.min(when(is_recovery, col(MEASUREMENT_DATE))).alias("recovered_on"),
    )
    return join_children(
        episodes, children, spread_by="episode_no", keys_like=episode_rows
    )


def find_location_stays(register: DataFrame) -> DataFrame:
    """Group each national ID's consecutive measurement dates at the same location into stays.

    If a date has multiple locations, the most recently received one is used.
    """
    date_window = Window.partitionBy("nik").orderBy(MEASUREMENT_DATE)
    stay_window = Window.partitionBy("nik").orderBy("stay_no")
    return (
        register.dropna(subset=MEASUREMENT_DATE)
        .groupBy("nik", MEASUREMENT_DATE)
        .agg(
            F.max(struct("received_on", struct(*LEVELS).alias("place")))["place"].alias(
                "place"
            )
        )
        .withColumn(
            "has_moved", ~col("place").eqNullSafe(lag("place").over(date_window))
        )
        .withColumn("stay_no", count_if("has_moved").over(date_window).cast("int"))
        .select("nik", "stay_no", "place.*", MEASUREMENT_DATE)
        .groupBy("nik", "stay_no", *LEVELS)
        .agg(
            F.min(MEASUREMENT_DATE).alias("valid_from"),
            F.count("*").alias("visit_days"),
        )
        .withColumn("valid_to", lead("valid_from").over(stay_window))
        .select("nik", "stay_no", *LEVELS, "valid_from", "valid_to", "visit_days")
    )


def _latest_measurement_agg(*columns: str) -> Column:
    """Return an aggregate that selects ``columns`` from the group's latest measurement as a struct named ``last``."""
    return F.max(struct(MEASUREMENT_DATE, "pengukuran_id", *columns)).alias("last")
