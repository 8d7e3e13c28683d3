"""Classify each register row by its outcome under the standard load, without loading it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    when,
)

from growthmart.operators.joins import skew_aware_join
from growthmart.plans.facts import join_children
from growthmart.plans.loading.constraints import within_length_limits
from growthmart.plans.loading.register import find_new_locations, stage_enrolments
from growthmart.schemas import LEVELS, NIK_DAY_KEY, READING_COLUMNS
from growthmart.sources.scratch import stage


def find_unmatched_niks(
    register: DataFrame, locations: DataFrame, children: DataFrame
) -> DataFrame:
    """Return the national IDs, among rows within the length limits, that would have no child record after the load."""
    enrolments = stage_enrolments(register)
    posts = (
        locations.select(*LEVELS)
        .unionByName(find_new_locations(enrolments, locations))
        .distinct()
    )
    return (
        skew_aware_join(
            enrolments,
            posts.withColumn("is_placed", lit(True)),
            LEVELS,
            "left",
            spread_by=["nik"],
        )
        .select("nik", "is_placed")
        .unionByName(children.select("nik", lit(True).alias("is_placed")))
        .groupBy("nik")
        .agg(count("is_placed").alias("placings"))
        .filter(col("placings") == 0)
        .select("nik", lit(True).alias("is_childless"))
    )


def lost_rows(register: DataFrame, unmatched_niks: DataFrame) -> DataFrame:
    """Return the full register rows that the load would reject, with the reason in ``outcome``."""
    flagged = skew_aware_join(
        register.withColumns(_defect_flags()),
        unmatched_niks,
        ["nik"],
        "left",
        spread_by=READING_COLUMNS,
    )
    return flagged.select(
        *register.columns, _rejection_reason().alias("outcome")
    ).dropna(subset="outcome")


def count_outcomes(
    register: DataFrame,
    unmatched_niks: DataFrame,
    children: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Count register rows per national ID, day and ``outcome``.

    A day counts as already stored if every child with that ID has a measurement on it.
    """
    incoming_niks = register.select("nik").distinct()
    matched_children = stage(
        skew_aware_join(
            children.select("nik", "balita_id"),
            incoming_niks,
            ["nik"],
            "left_semi",
            spread_by=["balita_id"],
        )
    )
    child_counts = matched_children.groupBy("nik").agg(count("*").alias("stored"))
    measured_child_counts = (
        join_children(measurements, matched_children, "nik")
        .groupBy(*NIK_DAY_KEY)
        .agg(count_distinct("balita_id").alias("weighed"))
    )
    defect_flags = _defect_flags()
    outcome = (
        _rejection_reason()
        .when(col("weighed") == col("stored"), "already_stored")
        .otherwise("loaded")
    )
    return (
        register.withColumns(defect_flags)
        .groupBy(*NIK_DAY_KEY, *defect_flags)
        .count()
        .join(unmatched_niks, "nik", "left")
        .join(child_counts, "nik", "left")
        .join(measured_child_counts, list(NIK_DAY_KEY), "left")
        .groupBy(*NIK_DAY_KEY, outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"))
    )


def _defect_flags() -> dict[str, Column]:
    return {
        "is_overlong": ~within_length_limits(),
        "lacks_level": greatest(*map(isnull, LEVELS)),
    }


def _rejection_reason() -> Column:
    return (
        when(col("is_overlong"), "too_long")
        .when(col("is_childless") & col("lacks_level"), "null_location")
        .when(col("is_childless"), "unknown_post")
    )
