"""Geometry metrics and aggregations for village boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from growthmart.functions.geometry import (
    MOMENTS,
    area_moments,
    centroid,
    hole_count,
    length_or_zero,
    flatten_points,
)
from growthmart.functions.numeric import integer_divide
from growthmart.operators.joins import skew_aware_join
from growthmart.operators.numbering import number_rows
from growthmart.sources.scratch import stage

# Maximum geometries per map table row. Village names with more are split across multiple rows.
GEOMETRIES_PER_PART = 1000


def compute_geometry_metrics(boundaries: DataFrame) -> DataFrame:
    """Compute each boundary's polygon, hole and point counts, bounding box, planar area and centroid."""
    geom = col("geom")
    with_moments = boundaries.select(
        "gid_4",
        geom,
        flatten_points(geom).alias("at"),
        inline(array(area_moments(geom))),
    )
    return with_moments.select(
        "gid_4",
        length_or_zero(geom).alias("polygons"),
        hole_count(geom).alias("holes"),
        length_or_zero(col("at")).alias("points"),
        array_min("at.x").alias("min_x"),
        array_min("at.y").alias("min_y"),
        array_max("at.x").alias("max_x"),
        array_max("at.y").alias("max_y"),
        "area",
        *centroid(*map(col, MOMENTS)),
    )


def anchors_by_name(outlines: DataFrame) -> DataFrame:
    """Return the polygon count and combined centroid (the map marker position) for each village name."""
    geom = col("geom")
    return (
        outlines.select(
            "name_4",
            length_or_zero(geom).alias("polygons"),
            inline(array(area_moments(geom))),
        )
        .groupBy("name_4")
        .agg(F.sum("polygons").alias("polygons"), *centroid(*map(F.sum, MOMENTS)))
    )


def collect_geometries(boundaries: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each group's geometries into one multipolygon, ordered by village code, without dissolving borders.

    Each group must fit in a single row. Use `gather_in_parts` for larger groups.
    """
    geom_struct = when(col("geom").isNotNull(), struct("gid_4", "geom"))
    geom = flatten(sort_array(collect_list(geom_struct))["geom"])
    aggregated = (
        boundaries.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("outlines"), geom.alias("geom"))
    )
    return aggregated.select(
        *group_cols, "outlines", length_or_zero(col("geom")).alias("polygons"), "geom"
    )


def gather_in_parts(
    boundaries: DataFrame, outlines_per_part: int = GEOMETRIES_PER_PART
) -> DataFrame:
    """Apply `collect_geometries` by ``name_4`` and ``part``, numbering parts from 1 in village code order.

    Only names with more than ``outlines_per_part`` geometries need row numbering, which uses a distributed sort.
    """
    if outlines_per_part < 1:
        raise ValueError(f"a part holds at least one outline, not {outlines_per_part}")
    named = boundaries.select("name_4", "gid_4", "geom").dropna(subset="name_4")
    parts = named.withColumn("part", lit(1))
    oversized = (
        named.groupBy("name_4")
        .count()
        .filter(col("count") > outlines_per_part)
        .select("name_4")
    )
    if not oversized.isEmpty():
        oversized = stage(oversized)
        small_groups = skew_aware_join(
            parts, oversized, ["name_4"], "left_anti", spread_by=["gid_4"]
        )
        large_groups = skew_aware_join(
            parts, oversized, ["name_4"], "left_semi", spread_by=["gid_4"]
        )
        numbered = number_rows(large_groups, "number", ["name_4", "gid_4"])
        offsets = numbered.groupBy("name_4").agg(F.min("number").alias("first"))
        part = (
            integer_divide(col("number") - col("first"), outlines_per_part).cast("int")
            + 1
        )
        chunked = skew_aware_join(
            numbered, offsets, ["name_4"], spread_by=["number"], unique=True
        ).withColumn("part", part)
        parts = small_groups.unionByName(chunked.select(small_groups.columns))
    return collect_geometries(parts, "name_4", "part")
