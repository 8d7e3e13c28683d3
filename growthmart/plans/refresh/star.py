"""Build the star schema: one fact per valid measurement, and five dimensions. All inputs are cleaned tables.

Dimensions keep the store's ids. Renumbering them after cleaning has dropped rows would join facts to
the wrong measurements' scores. The fact table and the equally large measurement dimension also include
``month_start``, so that the warehouse can partition both by month.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, dayofmonth, grouping, month, year

from growthmart.functions.growth import case_count
from growthmart.functions.periods import month_start
from growthmart.operators.joins import HotKeys, join_on_keys, skew_aware_join
from growthmart.operators.numbering import number_rows, sort_by_id
from growthmart.operators.sizing import fits_broadcast
from growthmart.plans.facts import join_children
from growthmart.schemas import (
    GROWTH_INDICES,
    MONTH,
    SCHEMAS,
    STATUS_COLUMN_BY_INDEX,
    STATUS_COLUMNS,
    MEASUREMENT_DATE,
)
from growthmart.session import run_concurrently
from growthmart.sources.scratch import stage


def write_star(
    write: Callable[[str, DataFrame], None],
    locations: DataFrame,
    children: DataFrame,
    measurements: DataFrame,
) -> None:
    """Call ``write`` concurrently for all six tables. Dates, facts and statuses depend on one shared aggregation."""
    spark = measurements.sparkSession

    def write_facts(label_counts: DataFrame) -> None:
        facts, statuses = build_fact_and_dim_status(
            measurements, children, label_counts
        )
        run_concurrently(
            spark,
            partial(write, "fact_gizi", facts),
            partial(write, "dim_status", statuses),
        )

    def write_dates_and_facts() -> None:
        dates, label_counts = collect_dates_and_label_counts(measurements)
        run_concurrently(
            spark,
            lambda: write("dim_date", dim_date(dates)),
            partial(write_facts, label_counts),
        )

    run_concurrently(
        spark,
        write_dates_and_facts,
        partial(write, "dim_pengukuran", dim_pengukuran(measurements)),
        partial(write, "dim_balita", dim_balita(children)),
        partial(write, "dim_lokasi", locations),
    )


def collect_dates_and_label_counts(
    measurements: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct measurement dates and the ``count`` of each label combination, using a single scan."""
    groups = measurements.groupingSets(
        [[MEASUREMENT_DATE], GROWTH_INDICES], MEASUREMENT_DATE, *GROWTH_INDICES
    )
    counts = stage(
        groups.agg(
            count("*").alias("count"), (grouping(MEASUREMENT_DATE) == 0).alias("is_day")
        )
    )
    return counts.filter("is_day").select(MEASUREMENT_DATE), counts.filter(
        ~col("is_day")
    ).select(*GROWTH_INDICES, "count")


def build_labelled_facts(
    measurements: DataFrame,
    children: DataFrame,
    label_columns: Sequence[str] = GROWTH_INDICES,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return each fact's keys, status labels and case count, with the child's location. See `skew_aware_join`."""
    id_columns = ("pengukuran_id", "balita_id")
    value_columns = ("date_id", *label_columns, "jumlahkasus")
    with_case_counts = measurements.withColumns(
        {"date_id": col(MEASUREMENT_DATE), "jumlahkasus": case_count()}
    )
    return join_children(
        with_case_counts, children, "lokasi_id", keys_like=keys_like
    ).select(*id_columns, "lokasi_id", *value_columns)


def build_fact_and_dim_status(
    measurements: DataFrame, children: DataFrame, label_counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build ``fact_gizi``, numbered in measurement id order, and the ``dim_status`` it references.

    If the label combinations fit in a broadcast, the three labels are encoded as a single code for the shuffle.
    The code is not the final status id, since combinations found only in orphan measurements don't get one.
    Pass ``label_counts`` from `collect_dates_and_label_counts` if they are already computed.
    """
    codes = number_rows(
        (
            measurements.groupBy(*GROWTH_INDICES).count()
            if label_counts is None
            else label_counts
        ),
        "code",
    )
    df, label_columns = measurements, GROWTH_INDICES
    if fits_broadcast(codes):
        df = join_on_keys(measurements, codes, GROWTH_INDICES, "left", null_safe=True)
        label_columns = ("code",)
    facts = build_labelled_facts(df, children, label_columns, keys_like=measurements)
    sorted_facts = sort_by_id(facts, "pengukuran_id", ids_like=measurements)
    numbered_facts = number_rows(sorted_facts, "fact_id")
    used_codes = stage(
        join_on_keys(
            codes,
            numbered_facts.select(*label_columns).distinct(),
            label_columns,
            "left_semi",
            null_safe=True,
        )
    )
    statuses = dim_status(used_codes)
    renamed_statuses = statuses.withColumnsRenamed(
        dict(zip(STATUS_COLUMNS, GROWTH_INDICES))
    )
    status_ids = stage(
        join_on_keys(
            used_codes, renamed_statuses, GROWTH_INDICES, null_safe=True
        ).select(*label_columns, "status_gizi_id")
    )
    hot_keys = (
        None
        if fits_broadcast(status_ids)
        else HotKeys.measure(used_codes, label_columns, "count")
    )
    with_status_ids = skew_aware_join(
        numbered_facts,
        status_ids,
        label_columns,
        spread_by=["fact_id"],
        null_safe=True,
        hot=hot_keys,
    )
    return (
        with_status_ids.withColumn(MONTH, month_start("date_id")).select(
            SCHEMAS["fact_gizi"].names
        ),
        statuses,
    )


def dim_status(facts: DataFrame) -> DataFrame:
    """Return the distinct combinations of the three labels, including nulls, numbered in label order."""
    return number_rows(
        facts.select(*GROWTH_INDICES)
        .distinct()
        .withColumnsRenamed(STATUS_COLUMN_BY_INDEX),
        "status_gizi_id",
        STATUS_COLUMNS,
    )


def dim_date(measurements: DataFrame) -> DataFrame:
    """Return the distinct measurement dates with their date parts and sort position. Not a full calendar."""
    dates = (
        measurements.select(col(MEASUREMENT_DATE).alias("date_id")).dropna().distinct()
    )
    return number_rows(dates, "sort_position", ["date_id"]).select(
        "date_id",
        year("date_id").alias("year"),
        month("date_id").alias("month"),
        dayofmonth("date_id").alias("day"),
        col("sort_position").cast("int"),
    )


def dim_pengukuran(measurements: DataFrame) -> DataFrame:
    """Return each measurement's age, weight, height and z-scores, including those with no matching child."""
    return measurements.withColumn(MONTH, month_start()).select(
        SCHEMAS["dim_pengukuran"].names
    )


def dim_balita(children: DataFrame) -> DataFrame:
    """Build the child dimension, excluding parent names and location."""
    return children.select(SCHEMAS["dim_balita"].names)
