"""Match villages in the location data to boundaries, whose names come from a different source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, replace, struct, when

from growthmart.operators.joins import skew_aware_join
from growthmart.operators.spelling import fuzzy_join
from growthmart.schemas import BOUNDARY_COLUMN_BY_LEVEL, DISTRICT, REGENCY, VILLAGE
from growthmart.sources.scratch import stage


def with_place_names(boundaries: DataFrame) -> DataFrame:
    """Copy the four boundary name columns to their location column names for use as join keys."""
    return boundaries.withColumns(
        {level: col(name) for level, name in BOUNDARY_COLUMN_BY_LEVEL.items()}
    )


def audit_matches(locations: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count each village's boundary matches by name and by full location hierarchy, and classify the result."""
    keyed_boundaries = with_place_names(boundaries)
    name_counts = keyed_boundaries.groupBy("desa_kel").agg(
        count("*").alias("name_matches")
    )
    full_key_counts = keyed_boundaries.groupBy(*VILLAGE).agg(
        count("*").alias("full_matches")
    )
    villages = locations.select(*VILLAGE).dropna(subset="desa_kel").distinct()
    village_matches = villages.join(full_key_counts, list(VILLAGE), "left")
    match_status = (
        when(col("name_matches") == 0, "unmatched")
        .when(col("full_matches") == 0, "elsewhere")
        .when(col("name_matches") > 1, "ambiguous")
        .otherwise("unique")
    )
    return (
        skew_aware_join(
            village_matches,
            name_counts,
            ["desa_kel"],
            "left",
            spread_by=DISTRICT,
            keys_like=locations,
        )
        .fillna(0, ["name_matches", "full_matches"])
        .select(*VILLAGE, "name_matches", "full_matches", match_status.alias("verdict"))
    )


def suggest_boundary_matches(
    locations: DataFrame, boundaries: DataFrame, max_edits: int
) -> DataFrame:
    """Find the best fuzzy match within the same regency for each unmatched village with a complete location key."""
    keyed_boundaries = with_place_names(boundaries)
    unmatched = stage(
        locations.select(*VILLAGE)
        .dropna()
        .distinct()
        .join(keyed_boundaries.select(*VILLAGE).distinct(), list(VILLAGE), "left_anti")
        .withColumn("sought", _normalize_name("desa_kel"))
    )
    candidates = (
        keyed_boundaries.dropna(subset="name_4")
        .groupBy(*REGENCY, _normalize_name("name_4").alias("offered"))
        .agg(F.min(struct("gid_4", "name_4")).alias("outline"))
    )
    unmatched_names = unmatched.select(*REGENCY, "sought").distinct()
    best_matches = (
        fuzzy_join(unmatched_names, candidates, REGENCY, "sought", "offered", max_edits)
        .groupBy(*REGENCY, "sought")
        .agg(F.min(struct("edits", "outline")).alias("best"))
    )
    return unmatched.join(best_matches, [*REGENCY, "sought"], "left").select(
        *VILLAGE, "best.outline.*", "best.edits"
    )


def _normalize_name(col_name: str) -> Column:
    return replace(lower(col_name), lit(" "))
