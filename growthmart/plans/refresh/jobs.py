"""Entry points for the end-to-end daily refresh and its individual stages.

Tables are written to the zones ``raw``, ``clean``, ``ready`` and ``warehouse`` under ``out_dir``.
Without an ``out_dir`` the job is a dry run that writes to scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthmart.operators.profiling import profile_columns
from growthmart.plans.facts import read_facts, read_locations, read_measurements
from growthmart.plans.loading.register import load_register
from growthmart.plans.refresh import changed_months, cleaning, star, warehouse
from growthmart.plans.tallies import RATE_COLUMNS, unpivot_indicators, aggregate_counts
from growthmart.schemas import MONTH, SCHEMAS, STORE_TABLES
from growthmart.sources.database import Database, open_source
from growthmart.sources.zone import Zone


def daily_refresh(
    spark: SparkSession,
    data_dir: str | Database,
    out_dir: str | None = None,
    file_format: str = "parquet",
    database: str | None = None,
) -> DataFrame:
    """Extract and clean the store, then overwrite the warehouse's fact table and five dimensions.

    ``data_dir`` may also be a JDBC URL or a `Database`. ``file_format`` applies to the raw, clean and
    ready zones. If ``database`` is set, the tables are registered under it in the Spark catalog for SQL access.
    Returns the published fact table joined to its dimensions, one row per fact.
    """
    published = warehouse.refresh(
        open_source(spark, data_dir), Zone(spark, out_dir), file_format
    )
    if database:
        warehouse.register_catalog_views(published, database)
    attributes = [
        name
        for dimension in (
            "dim_date",
            "dim_balita",
            "dim_lokasi",
            "dim_pengukuran",
            "dim_status",
        )
        for name in SCHEMAS[dimension].names
        if name not in (warehouse.DIMENSION_KEYS[dimension], "sort_position", MONTH)
    ]
    joined = warehouse.star_view(published, *warehouse.DIMENSION_KEYS)
    return joined.select(
        "pengukuran_id", "balita_id", "lokasi_id", "date_id", *attributes, "jumlahkasus"
    )


def extract_snapshot(
    spark: SparkSession,
    data_dir: str | Database,
    out_dir: str | None = None,
    tables: Sequence[str] = STORE_TABLES,
) -> DataFrame:
    """Copy the store's tables to the raw zone as CSV, and profile the files so completeness can be verified.

    ``data_dir`` may also be a JDBC URL or a `Database`.
    """
    if not tables:
        raise ValueError("name at least one table")
    raw_zone = Zone(spark, out_dir).subzone("raw", "csv")
    warehouse.extract(open_source(spark, data_dir), raw_zone, tables)
    profiles = [
        profile_columns(raw_zone.read(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, profiles)


def clean_children(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the clean zone's child table: normalize names, median-impute birth sizes, mark unknown parents."""
    children = cleaning.clean_children(Zone(spark, data_dir).read("balita"))
    return Zone(spark, out_dir).subzone("clean").replace("balita", children)


def clean_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the clean zone's measurement table with valid rows, deriving missing labels from z-scores."""
    return (
        Zone(spark, out_dir)
        .subzone("clean")
        .replace("pengukuran", read_measurements(Zone(spark, data_dir)))
    )


def clean_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the clean zone's location table and the location dimension with the same cleaned rows."""
    output_zone = Zone(spark, out_dir)
    locations = output_zone.subzone("clean").replace(
        "lokasi", read_locations(Zone(spark, data_dir))
    )
    return output_zone.subzone("ready").replace("dim_lokasi", locations)


def build_fact_gizi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the fact table together with the status dimension it references."""
    store = Zone(spark, data_dir)
    ready_zone = Zone(spark, out_dir).subzone("ready")
    facts, statuses = star.build_fact_and_dim_status(
        read_measurements(store), store.read("balita")
    )
    ready_zone.replace_all({"fact_gizi": facts, "dim_status": statuses})
    return ready_zone.read("fact_gizi").drop(MONTH)


def build_dim_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the status dimension: one row per distinct label combination in the facts."""
    statuses = star.dim_status(read_facts(Zone(spark, data_dir)))
    return Zone(spark, out_dir).subzone("ready").replace("dim_status", statuses)


def build_dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the date dimension: one row per date with a valid measurement."""
    dates = star.dim_date(read_measurements(Zone(spark, data_dir)))
    return Zone(spark, out_dir).subzone("ready").replace("dim_date", dates)


def build_dim_pengukuran(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the measurement dimension, which holds the weights, heights and z-scores all rates derive from."""
    readings = star.dim_pengukuran(read_measurements(Zone(spark, data_dir)))
    return (
        Zone(spark, out_dir)
        .subzone("ready")
        .replace("dim_pengukuran", readings)
        .drop(MONTH)
    )


def warehouse_replace_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Export the star schema as six CSV tables and load them into the warehouse, overwriting its contents.

    If ``database`` is set, the tables are also registered in the Spark catalog. Returns the loaded child dimension.
    """
    output_zone = Zone(spark, out_dir)
    ready_zone = warehouse.publish(
        Zone(spark, data_dir), output_zone.subzone("ready", "csv")
    )
    warehouse_zone = warehouse.load(ready_zone, output_zone.subzone("warehouse"))
    if database:
        warehouse.register_catalog_views(warehouse_zone, database)
    return warehouse_zone.read("dim_balita")


def register_to_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap a site: load the register into an empty store, publish the star schema, return monthly prevalence."""
    output_zone = Zone(spark, out_dir)
    store = output_zone.subzone("store")
    store.create_missing(*STORE_TABLES)
    load_register(Zone(spark, data_dir).read("dataset"), store)
    published = warehouse.publish(store, output_zone.subzone("warehouse"))
    monthly_counts = aggregate_counts(
        warehouse.read_published_facts(published, "dim_pengukuran"), MONTH
    )
    return unpivot_indicators(monthly_counts, MONTH).select(MONTH, *RATE_COLUMNS)


def refresh_changed_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the register, rewrite only months with new facts, and report how late-arriving rows change their rates."""
    input_zone = Zone(spark, data_dir)
    output_zone = Zone(spark, out_dir)
    store = output_zone.subzone("store").start_from(input_zone)
    mart = output_zone.subzone("monthly")
    last_ids = changed_months.publish_if_needed(store, mart)
    load_register(input_zone.read("dataset"), store, last_ids=last_ids)
    return changed_months.refresh(store, mart)
