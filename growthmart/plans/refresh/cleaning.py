"""Cleaning rules for the three store tables. Ids are never changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit

from growthmart.functions.growth import is_valid_measurement, status_label
from growthmart.functions.numeric import null_if_nan
from growthmart.functions.text import (
    null_if_missing,
    fill_unknown,
    space_slashes,
    title_case,
)
from growthmart.operators.medians import binned_medians
from growthmart.schemas import GROWTH_INDICES, LEVELS, SCORE_COLUMNS


def clean_children(children: DataFrame) -> DataFrame:
    """Normalize names, mark unknown parents, and median-impute birth weight and height. No rows are dropped."""
    normalized = normalize_names(
        impute_medians(children, "bb_lahir", "tb_lahir"),
        "nik",
        "nama",
        "jk",
        "nama_ortu",
    )
    return normalized.withColumn(
        "nama_ortu", space_slashes(fill_unknown(col("nama_ortu")))
    )


def clean_locations(locations: DataFrame) -> DataFrame:
    """Normalize location names and mark unknown health posts. Resulting duplicates keep their separate ids."""
    return normalize_names(locations, *LEVELS).withColumn(
        "posyandu", fill_unknown(col("posyandu"))
    )


def clean_measurements(measurements: DataFrame) -> DataFrame:
    """Drop measurements without a date, weight or height, and normalize the remaining readings."""
    return normalize_readings(measurements.filter(is_valid_measurement()))


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Convert NaN and missing-value placeholders to null, and derive missing status labels from the z-scores."""
    return readings.withColumns(
        {
            "usia_saat_ukur": null_if_missing(col("usia_saat_ukur")),
            **{score: null_if_nan(col(score)) for score in SCORE_COLUMNS},
            **{index: status_label(index) for index in GROWTH_INDICES},
        }
    )


def normalize_names(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the columns to title case, replacing missing-value placeholders with null."""
    return df.withColumns(
        {name: title_case(null_if_missing(col(name))) for name in columns}
    )


def impute_medians(df: DataFrame, *columns: str) -> DataFrame:
    """Replace null and NaN with the exact median of each column's other values. Collects one value per column."""
    values = df.unpivot([], list(columns), "column", "value").filter(~isnan("value"))
    medians = dict(binned_medians(values, ["column"], "value").collect())
    return df.withColumns(
        {
            name: coalesce(null_if_nan(col(name)), lit(medians.get(name)))
            for name in columns
        }
    )


CLEANERS = {
    "lokasi": clean_locations,
    "balita": clean_children,
    "pengukuran": clean_measurements,
}
