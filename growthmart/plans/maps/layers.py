"""Prevalence map layers. Facts are aggregated before joining to boundaries, so join fan-out cannot affect rates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from growthmart.functions.geometry import flatten_points
from growthmart.functions.indicators import STUNTING, Indicator, excess_over_target
from growthmart.functions.numeric import percent
from growthmart.operators.components import with_connected_components
from growthmart.operators.joins import skew_aware_join
from growthmart.operators.neighbours import propagate_values
from growthmart.plans.maps.matching import with_place_names
from growthmart.plans.maps.outlines import anchors_by_name, gather_in_parts
from growthmart.plans.tallies import (
    unpivot_indicators,
    rate_exprs,
    aggregate_by_location,
    with_target_messages,
)
from growthmart.schemas import VILLAGE
from growthmart.session import run_concurrently
from growthmart.sources.scratch import stage

MAP_TABLE = "stunting_map"
MAP_OUTLINES_TABLE = "stunting_map_outlines"


def village_map(
    facts: DataFrame,
    locations: DataFrame,
    boundaries: DataFrame,
    excluded_villages: Sequence[str] = (),
    indicator: Indicator = STUNTING,
    tallies: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the map's metrics table, keyed by village name, and geometry table, keyed by name and ``part``.

    Same-named villages are combined. Unnamed and excluded villages are dropped before geometry processing.
    Pass ``tallies`` to reuse facts already aggregated by village name.
    """
    tallies = (
        aggregate_by_location(facts, locations, ["desa_kel"], [indicator])
        if tallies is None
        else tallies
    )
    villages = stage(
        tallies.dropna(subset="desa_kel").filter(
            ~col("desa_kel").isin(list(excluded_villages))
        )
    )
    names = villages.select(col("desa_kel").alias("name_4"))
    matched = skew_aware_join(
        boundaries.select("name_4", "gid_4", "geom"),
        names,
        ["name_4"],
        "left_semi",
        spread_by=["gid_4"],
    )
    parts, centroids = run_concurrently(
        facts.sparkSession,
        partial(gather_in_parts, matched),
        partial(anchors_by_name, matched),
    )
    metrics = (
        with_target_messages(
            unpivot_indicators(villages, "desa_kel", indicators=[indicator])
        )
        .join(centroids, col("desa_kel") == col("name_4"), "left")
        .fillna(0, ["polygons"])
        .select(
            "desa_kel",
            "name_4",
            "rate",
            "met_message",
            "missed_message",
            "polygons",
            "lon",
            "lat",
        )
    )
    return {MAP_TABLE: metrics, MAP_OUTLINES_TABLE: parts}


def aggregate_by_boundary(
    facts: DataFrame, locations: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Left join village counts to boundaries on the full location hierarchy, filling missing counts with zero."""
    village_counts = aggregate_by_location(facts, locations, VILLAGE)
    joined = skew_aware_join(
        with_place_names(boundaries),
        village_counts,
        VILLAGE,
        "left",
        spread_by=["gid_4"],
    )
    return joined.fillna(0, village_counts.drop(*VILLAGE).columns)


def build_prevalence_layer(
    facts: DataFrame, locations: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return each boundary with its four prevalence rates and geometry."""
    return aggregate_by_boundary(facts, locations, boundaries).select(
        "gid_4", "name_4", "facts", *rate_exprs(), "geom"
    )


def find_hotspots(
    facts: DataFrame,
    locations: DataFrame,
    boundaries: DataFrame,
    indicator: Indicator = STUNTING,
) -> DataFrame:
    """Find hotspots as connected components of adjacent villages whose rates exceed the target."""
    cases = col(indicator.cases)
    measured = col(indicator.measured)
    above_target = stage(
        aggregate_by_boundary(facts, locations, boundaries)
        .filter(excess_over_target(cases, measured, indicator.exact_target()) > 0)
        .select("gid_4", percent(cases, measured).alias("rate"), "geom")
    )
    components = with_connected_components(
        above_target.drop("geom"), _extract_border_points(above_target), "gid_4"
    )
    return components.withColumnsRenamed(
        {"group_id": "hotspot_id", "group_size": "villages"}
    )


def smooth_rates(
    facts: DataFrame,
    locations: DataFrame,
    boundaries: DataFrame,
    prior_weight: float,
    passes: int,
    indicator: Indicator = STUNTING,
) -> DataFrame:
    """Shrink each village's rate towards its neighbours' mean, weighted as ``prior_weight`` pseudo-observations.

    The overall rate is the initial value for every village and the prior for villages with no neighbours.
    """
    counts = aggregate_by_boundary(facts, locations, boundaries)
    villages = stage(
        counts.select("gid_4", indicator.cases, indicator.measured).toDF(
            "gid_4", "cases", "measured"
        )
    )
    overall_rate = lit(
        villages.agg(percent(F.sum("cases"), F.sum("measured"))).first()[0]
    ).cast("double")

    def shrink_rate(neighbours_mean: Column) -> Column:
        weighted_prior = prior_weight * coalesce(neighbours_mean, overall_rate)
        return (100 * col("cases") + weighted_prior) / (col("measured") + prior_weight)

    smoothed = propagate_values(
        villages,
        _extract_border_points(boundaries),
        "gid_4",
        overall_rate,
        shrink_rate,
        passes,
    )
    return smoothed.withColumnRenamed("value", "smoothed_rate")


def _extract_border_points(boundaries: DataFrame) -> DataFrame:
    """Return ``(gid_4, x, y)`` per vertex. Neighbours share exact vertices, so equality determines adjacency."""
    return boundaries.select("gid_4", inline(flatten_points(col("geom"))))
