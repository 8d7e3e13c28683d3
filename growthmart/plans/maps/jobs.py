"""Entry points for boundary and map layer jobs. Without an ``out_dir``, tables are written to scratch space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthmart.functions.periods import DEFAULT_MONTH, DEFAULT_YEAR, Period
from growthmart.plans.facts import resolve_period, read_facts, read_locations
from growthmart.plans.maps import dissolve, layers, matching, outlines
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.shapefile_ranges import (
    split_into_ranges,
    decode_layers,
    read_ranges,
)
from growthmart.sources.zone import Zone


def ingest_boundary_shapefiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shapefile_dir: str | None = None,
) -> DataFrame:
    """Load village shapefiles into the ``boundaries`` table and record invalid layers in ``rejected_layers``.

    Reads from ``shapefile_dir`` if provided, otherwise from the ``boundary_files`` table.
    """
    if shapefile_dir:
        ranges = read_ranges(spark, shapefile_dir)
    else:
        ranges = split_into_ranges(Zone(spark, data_dir).read("boundary_files"))
    boundaries, rejected = decode_layers(ranges)
    target = Zone(spark, out_dir)
    target.replace_all({"boundaries": boundaries, "rejected_layers": rejected})
    return target.read("boundaries")


def boundary_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boundary's area, bounding box and centroid, which positions its map marker."""
    return outlines.compute_geometry_metrics(Zone(spark, data_dir).read("boundaries"))


def village_geometry_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect geometries into one multipolygon per village name, as rendered on the map."""
    return outlines.collect_geometries(
        Zone(spark, data_dir).read("boundaries"), "name_4"
    )


def village_geometry_parts(
    spark: SparkSession, data_dir: str, part_size: int = 2
) -> DataFrame:
    """Collect geometries by village name, with at most ``part_size`` geometries per row."""
    return outlines.gather_in_parts(Zone(spark, data_dir).read("boundaries"), part_size)


def district_regency_outlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dissolve village boundaries, write ``district_layer`` and ``regency_layer``, and return their union."""
    target = Zone(spark, out_dir).subzone("dashboard")
    with staging_scope():
        areas = stage(dissolve.dissolve(Zone(spark, data_dir).read("boundaries")))
        target.replace_all(
            {
                f"{kind}_layer": areas.filter(col("area_kind") == kind)
                for kind in dissolve.AREA_CODES
            }
        )
    return target.read("district_layer").unionByName(target.read("regency_layer"))


def boundary_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag villages that match no boundary, or the wrong one, when joined on village name alone."""
    source = Zone(spark, data_dir)
    return matching.audit_matches(read_locations(source), source.read("boundaries"))


def boundary_name_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest a fuzzy match for each village spelled differently in the location and boundary data."""
    source = Zone(spark, data_dir)
    return matching.suggest_boundary_matches(
        read_locations(source), source.read("boundaries"), max_edits
    )


def stunting_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
    latest: bool = False,
    excluded_villages: Sequence[str] = (),
) -> DataFrame:
    """Write the map tables with each village's stunting rate, target messages, centroid and geometry.

    If ``latest`` is set, uses the latest month with facts instead of ``month``. Returns the ``stunting_map``
    table, with one row per village name. Geometries are written separately to ``stunting_map_outlines``.
    """
    inputs = _read_map_inputs(
        spark, data_dir, resolve_period(Zone(spark, data_dir), year, month, latest)
    )
    target = Zone(spark, out_dir).subzone("dashboard")
    with staging_scope():
        target.replace_all(layers.village_map(*inputs, excluded_villages))
    return target.read(layers.MAP_TABLE)


def prevalence_map_by_hierarchy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
) -> DataFrame:
    """Write a map layer of all four rates, joining on the full hierarchy to distinguish same-named villages.

    Returns the layer without its geometry.
    """
    layer = layers.build_prevalence_layer(
        *_read_map_inputs(spark, data_dir, Period(year, month))
    )
    return (
        Zone(spark, out_dir)
        .subzone("dashboard")
        .replace("prevalence_layer", layer)
        .drop("geom")
    )


def stunting_hotspots(
    spark: SparkSession,
    data_dir: str,
    year: int | None = DEFAULT_YEAR,
    month: int | None = None,
) -> DataFrame:
    """Group adjacent villages above the stunting target into contiguous hotspots."""
    return layers.find_hotspots(*_read_map_inputs(spark, data_dir, Period(year, month)))


def smoothed_stunting_map(
    spark: SparkSession,
    data_dir: str,
    year: int | None = DEFAULT_YEAR,
    month: int | None = DEFAULT_MONTH,
    prior_weight: float = 20.0,
    passes: int = 10,
) -> DataFrame:
    """Spatially smooth village stunting rates to reduce small-sample noise and impute missing rates."""
    return layers.smooth_rates(
        *_read_map_inputs(spark, data_dir, Period(year, month)), prior_weight, passes
    )


def _read_map_inputs(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame, DataFrame]:
    source = Zone(spark, data_dir)
    return (
        read_facts(source, "lokasi_id", period=period),
        read_locations(source),
        source.read("boundaries"),
    )
