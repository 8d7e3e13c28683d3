"""Entry points for the dashboard tables.

Passing ``None`` for ``year`` or ``month`` disables that filter. ``latest`` overrides ``month`` with the latest
month that has facts, within ``year`` or across all years if that is ``None``. ``label_order`` maps each growth
index to the status labels that sort first, and ``excluded_villages`` are omitted from the map.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, make_date

from growthmart.functions.growth import BANDS
from growthmart.functions.periods import (
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    REPORTING_SPAN,
    Period,
)
from growthmart.plans.dashboard import board, sheets
from growthmart.plans.facts import (
    resolve_period,
    read_facts,
    read_locations,
    read_measurements,
)
from growthmart.plans.refresh.cleaning import normalize_names
from growthmart.plans.refresh.warehouse import refresh_if_stale, get_or_build_warehouse
from growthmart.plans.uploads import deliveries
from growthmart.sources.shapefile_ranges import read_shapefile
from growthmart.sources.zone import Zone

# Defaults for the daily view: labels in ascending z-score order, and villages excluded from the map.
BAND_ORDER = {index: tuple(bands.values()) for index, bands in BANDS.items()}
UNMAPPED_VILLAGES = ("Pasarwengi",)


def run_dashboard_pipeline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
    excluded_villages: Sequence[str] = UNMAPPED_VILLAGES,
    label_order: Mapping[str, Sequence[str]] = BAND_ORDER,
    shapefile: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: load new uploads, refresh the star schema and build all sheets for the latest month.

    The ``uploads``, ``store``, ``warehouse`` and ``dashboard`` zones are stored under ``out_dir``. Steps with
    unchanged input are skipped. Map boundaries come from ``shapefile`` (a ``.shp`` path) if given, otherwise from
    the ``boundaries`` table. Returns the dashboard metrics in long format, with no rows if there are no facts.
    """
    input_zone = Zone(spark, data_dir)
    output_zone = Zone(spark, out_dir)
    boundaries = (
        read_shapefile(spark, shapefile) if shapefile else input_zone.read("boundaries")
    )
    imports = output_zone.subzone("uploads")
    store = output_zone.subzone("store").start_from(input_zone)
    deliveries.import_files(input_zone.read("register_files"), imports)
    deliveries.load_imports(imports, store)
    warehouse = refresh_if_stale(store, output_zone).snapshot()
    period = board.get_default_month(warehouse, year) or Period(year)
    results = output_zone.subzone("dashboard")
    tables = board.write_sheets(
        warehouse, boundaries, period, results, excluded_villages, label_order
    )
    month_start = make_date(lit(period.year), lit(period.month), lit(1))
    return (
        board.collect_dashboard_metrics(tables)
        .select(month_start.alias("month_start"), "*")
        .filter(month_start.isNotNull())
    )


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
    latest: bool = False,
    excluded_villages: Sequence[str] = (),
    label_order: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Rebuild all sheet tables for the given year and month, and return their metrics in long format.

    Reads the warehouse published under ``out_dir`` by the daily refresh, building it from the store
    first if it doesn't exist. The tables are written to the sibling ``dashboard`` zone.
    """
    input_zone = Zone(spark, data_dir)
    output_zone = Zone(spark, out_dir)
    warehouse = get_or_build_warehouse(input_zone, output_zone).snapshot()
    results = output_zone.subzone("dashboard")
    period = (latest and board.get_default_month(warehouse, year)) or Period(
        year, month
    )
    tables = board.write_sheets(
        warehouse,
        input_zone.read("boundaries"),
        period,
        results,
        excluded_villages,
        label_order,
    )
    return board.collect_dashboard_metrics(tables).drop("sort_position")


def indicator_cards(
    spark: SparkSession,
    data_dir: str,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
    latest: bool = False,
) -> DataFrame:
    """Build the stunting, wasting, underweight and overweight cards, each with its rate, target and messages."""
    store = Zone(spark, data_dir)
    return sheets.build_indicator_cards(
        read_facts(store, period=resolve_period(store, year, month, latest))
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four prevalence rates by month over the full history."""
    return sheets.build_monthly_trend(read_facts(Zone(spark, data_dir)))


def measurements_by_village(
    spark: SparkSession,
    data_dir: str,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
    latest: bool = False,
) -> DataFrame:
    """Rank villages by measurement count in the period."""
    store = Zone(spark, data_dir)
    facts = read_facts(
        store, "lokasi_id", period=resolve_period(store, year, month, latest)
    )
    return sheets.rank_villages(facts, read_locations(store))


def prevalence_by_village(
    spark: SparkSession,
    data_dir: str,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
    latest: bool = False,
) -> DataFrame:
    """Compute the four prevalence rates by village for the period."""
    store = Zone(spark, data_dir)
    facts = read_facts(
        store, "lokasi_id", period=resolve_period(store, year, month, latest)
    )
    return sheets.compute_village_prevalence(facts, read_locations(store))


def children_by_sex(
    spark: SparkSession,
    data_dir: str,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
    latest: bool = False,
) -> DataFrame:
    """Count the distinct children measured in the period, by sex."""
    store = Zone(spark, data_dir)
    measurements = read_measurements(store, resolve_period(store, year, month, latest))
    return sheets.count_children_by_sex(
        measurements, normalize_names(store.read("balita"), "jk")
    )


def status_label_counts(
    spark: SparkSession,
    data_dir: str,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
    latest: bool = False,
    label_order: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Count the period's measurements that have a z-score, by status label, for each of the three growth indices."""
    store = Zone(spark, data_dir)
    return sheets.count_status_labels(
        read_facts(store, period=resolve_period(store, year, month, latest)),
        label_order,
    )


def period_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year and month filter options, flagging each year's default (latest) month."""
    return sheets.list_periods(read_facts(Zone(spark, data_dir)))


def latest_month_cards(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Build the default view: the four rates for each year's latest month with data."""
    return sheets.build_latest_month_cards(
        read_facts(Zone(spark, data_dir), period=Period(year))
    )


def date_set_prevalence(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORTING_SPAN[0],
    last_day: date = REPORTING_SPAN[1],
) -> DataFrame:
    """Compute village prevalence inside and outside the reporting date range."""
    store = Zone(spark, data_dir)
    return sheets.compute_date_range_prevalence(
        read_facts(store, "lokasi_id"), read_locations(store), first_day, last_day
    )


def period_filter_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Precompute village metrics for every year and month filter combination, so filtering needs only a lookup."""
    store = Zone(spark, data_dir)
    cube = sheets.build_filter_cube(
        read_facts(store, "lokasi_id"), read_locations(store)
    )
    return Zone(spark, out_dir).subzone("dashboard").replace("period_filter_cube", cube)
