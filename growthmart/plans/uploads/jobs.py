"""Entry points for the ``register_files`` table. Without an ``out_dir``, tables are written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmart.plans.uploads import deliveries, records, reports
from growthmart.sources.zone import Zone


def import_register_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import uploaded CSV files into the typed register, quarantining invalid files and records.

    The ``imported_files`` table tracks processed files, so a rerun imports only new ones.
    Returns the full typed register.
    """
    target = Zone(spark, out_dir)
    deliveries.import_files(Zone(spark, data_dir).read("register_files"), target)
    return target.read(records.REGISTER_TABLE)


def register_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each upload: accepted and rejected records, unparseable values, and whether it is a duplicate."""
    return reports.summarize_imports(Zone(spark, data_dir).read("register_files"))


def detect_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types to show where loading without an explicit schema would cause schema drift."""
    return reports.detect_types(Zone(spark, data_dir).read("register_files"))


def clean_uploaded_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the measurements in uploaded files, coercing numbers and dates, and write them as CSV."""
    readings = records.clean_readings(Zone(spark, data_dir).read("register_files"))
    return (
        Zone(spark, out_dir)
        .subzone("clean", "csv")
        .replace("uploaded_measurements", readings)
    )
