"""Dissolve village boundaries into district and regency boundaries.

Adjacent villages share exact vertices, so interior edges occur twice and can be removed by keeping odd counts.
Only the remaining boundary edges of each area are collected in a single task and assembled into rings.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    hypot,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from growthmart.functions.geometry import flatten_rings
from growthmart.schemas import GEOMETRY_TYPE
from growthmart.sources.shapefiles import build_geometry_array

AREA_CODES = {"district": "gid_3", "regency": "gid_2"}

_AREA_KEY = ["area_kind", "gid"]
_EDGE_COLUMNS = ["x0", "y0", "x1", "y1"]


def dissolve(boundaries: DataFrame) -> DataFrame:
    """Return the village count, edge count, perimeter and dissolved geometry of each district and regency."""
    code_cols = list(AREA_CODES.values())
    edges = boundaries.select(
        *code_cols, explode(flatten_rings(col("geom"))).alias("ring")
    ).select(*code_cols, _explode_edges("ring"))
    # Edges interior to a district are also interior to its regency, so most edges are aggregated only once.
    boundary_edges = _keep_odd_count_rows(
        _explode_by_area(_keep_odd_count_rows(edges), *_EDGE_COLUMNS)
    )
    schema = f"area_kind string, gid string, edges long, perimeter double, geom {GEOMETRY_TYPE.simpleString()}"
    geometries = boundary_edges.groupBy(_AREA_KEY).applyInArrow(
        _build_area_geometry, schema
    )
    village_counts = (
        _explode_by_area(boundaries)
        .groupBy(_AREA_KEY)
        .agg(count("*").alias("villages"))
    )
    return (
        village_counts.join(geometries, _AREA_KEY, "left")
        .fillna(0)
        .withColumn("geom", coalesce("geom", array()))
    )


def _explode_edges(ring: str) -> Column:
    """Explode a ring into one row per edge of finite, non-zero length, with the smaller endpoint first."""

    def build_edge(point: Column, index: Column) -> Column:
        next_point = get(ring, index + 1)
        length = hypot(point["x"] - next_point["x"], point["y"] - next_point["y"])
        coords = [
            endpoint[axis]
            for endpoint in (least(point, next_point), greatest(point, next_point))
            for axis in "xy"
        ]
        fields = [coord.alias(name) for coord, name in zip(coords, _EDGE_COLUMNS)]
        return when((length > 0) & (length < math.inf), struct(fields))

    return inline(array_compact(transform(ring, build_edge)))


def _keep_odd_count_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).count().filter(col("count") % 2 == 1).drop("count")


def _explode_by_area(df: DataFrame, *extra_cols: str) -> DataFrame:
    code_by_kind = map_from_arrays(lit(list(AREA_CODES)), array(*AREA_CODES.values()))
    return df.select(explode(code_by_kind).alias(*_AREA_KEY), *extra_cols).dropna(
        subset="gid"
    )


def _build_area_geometry(border: pa.Table) -> pa.Table:
    edges = sorted(zip(*[border[name].to_pylist() for name in _EDGE_COLUMNS]))
    return pa.table(
        {
            **{name: border[name][:1] for name in _AREA_KEY},
            "edges": [len(edges)],
            "perimeter": [math.fsum(math.dist(edge[:2], edge[2:]) for edge in edges)],
            "geom": build_geometry_array(
                [_group_rings_into_polygons(list(_trace_rings(edges)))]
            ),
        }
    )


def _trace_rings(edges: Iterable[tuple[float, ...]]) -> Iterator[np.ndarray]:
    """Traverse each edge once, depth first, and yield each cycle as a closed ring. Dangling edges are dropped."""
    adjacency = defaultdict(dict)
    for edge in edges:
        adjacency[edge[:2]][edge[2:]] = adjacency[edge[2:]][edge[:2]] = None
    for start in adjacency:
        path, index_by_point = [start], {start: 0}
        while path:
            if not adjacency[path[-1]]:
                del index_by_point[path.pop()]
                continue
            point, _ = adjacency[path[-1]].popitem()
            del adjacency[point][path[-1]]
            if point in index_by_point:
                yield np.array([*path[index_by_point[point] :], point])
                while path[-1] != point:
                    del index_by_point[path.pop()]
            else:
                index_by_point[point] = len(path)
                path.append(point)


def _group_rings_into_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into polygons. A ring is a hole if its smallest enclosing ring is an exterior ring."""
    rings.sort(key=_ring_area, reverse=True)
    bbox_mins, bbox_maxs = (
        np.array([agg_fn(ring, axis=0) for ring in rings])
        for agg_fn in (np.min, np.max)
    )
    polygons: dict[int, list[np.ndarray]] = {}
    for i, ring in enumerate(rings):
        candidates = np.flatnonzero(
            ((bbox_mins[:i] <= bbox_mins[i]) & (bbox_maxs[:i] >= bbox_maxs[i])).all(
                axis=1
            )
        )
        # Rings may share a vertex but not an edge, so an edge midpoint is strictly inside or outside another ring.
        parent = next(
            (
                j
                for j in candidates[::-1]
                if _contains_point(rings[j], *ring[:2].mean(axis=0))
            ),
            None,
        )
        polygons.setdefault(parent if parent in polygons else i, []).append(ring)
    return list(polygons.values())


def _ring_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _contains_point(ring: np.ndarray, x: float, y: float) -> bool:
    """Return whether the point is inside the ring, using ray casting (even-odd rule)."""
    crosses_y = (ring[:-1, 1] > y) != (ring[1:, 1] > y)
    (x0, y0), (x1, y1) = ring[:-1][crosses_y].T, ring[1:][crosses_y].T
    return np.count_nonzero(x0 + (y - y0) / (y1 - y0) * (x1 - x0) > x) % 2 == 1
