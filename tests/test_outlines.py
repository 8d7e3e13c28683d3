"""Test dissolving and aggregating boundary polygons, and reading a large shapefile in parallel."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from growthmart.plans.maps import jobs
from growthmart.sources.shapefile_ranges import (
    split_into_ranges,
    decode_layers,
    read_ranges,
)
from growthmart.sources.zone import Zone
from tests.support.compare import collect_sorted_column, collect_rows
from tests.support.files import make_shapefile_row
from tests.support.tables import (
    child,
    location_row,
    measurement_row,
    read_rows,
    square,
    write_tables,
)


def extract_edges(geom):
    rings = [
        [(point["x"], point["y"]) for point in ring]
        for polygon in geom or []
        for ring in polygon
    ]
    assert all(ring[0] == ring[-1] for ring in rings)
    return [
        tuple(sorted(edge))
        for ring in rings
        for edge in pairwise(ring)
        if edge[0] != edge[1]
    ]


def test_dissolve_keeps_edges_that_occur_an_odd_number_of_times(
    spark, sample_dir, empty_dir
):
    geoms_by_area = defaultdict(list)
    admin_levels = [("district", "gid_3"), ("regency", "gid_2")]
    for row, (level, gid_column) in product(
        read_rows(sample_dir, "boundaries"), admin_levels
    ):
        geoms_by_area[level, row[gid_column]].append(row["geom"])
    for area in collect_rows(jobs.district_regency_outlines(spark, sample_dir)):
        village_geoms = geoms_by_area.pop((area["area_kind"], area["gid"]))
        boundary_edges = [
            edge
            for edge, count in Counter(
                edge for geom in village_geoms for edge in extract_edges(geom)
            ).items()
            if count % 2
        ]
        assert (area["villages"], area["edges"]) == (
            len(village_geoms),
            len(boundary_edges),
        )
        assert sorted(extract_edges(area["geom"])) == sorted(boundary_edges)
        assert area["perimeter"] == pytest.approx(
            sum(math.dist(*edge) for edge in boundary_edges)
        )
    assert all(gid is None for _, gid in geoms_by_area)
    assert jobs.district_regency_outlines(spark, empty_dir).isEmpty()


def test_dissolve_represents_lake_as_hole_and_island_as_polygon(spark, tmp_path):
    land_cells = [
        (x, y) for x, y in product(range(5), repeat=2) if {x, y} & {0, 4} or x == y == 2
    ]
    villages = [
        {"gid_4": str(cell), "gid_3": "lake", "geom": [[square(*cell)]]}
        for cell in land_cells
    ]
    malformed_geom = [
        [
            square(0, 0)[:-1],
            None,
            [None, {"x": math.nan, "y": 0.0}, {"x": None, "y": 1.0}],
        ],
        None,
    ]
    villages += [
        {"gid_4": "a", "gid_3": "blank"},
        {"gid_4": "b", "gid_3": "broken", "geom": malformed_geom},
    ]
    dissolved_df = jobs.district_regency_outlines(
        spark, write_tables(tmp_path, boundaries=villages)
    )
    areas = {row["gid"]: row for row in collect_rows(dissolved_df)}
    assert [
        [len(ring) - 1 for ring in polygon] for polygon in areas["lake"]["geom"]
    ] == [[20, 12], [4]]
    assert [
        areas["blank"][name] for name in ("villages", "edges", "perimeter", "geom")
    ] == [1, 0, 0, []]
    assert len(areas) == 3


def test_many_same_name_villages_aggregate_to_one_row_and_keep_all_polygons(
    cluster, tmp_path, out_dir
):
    boundaries = [
        {"gid_4": f"{n:04d}", "name_4": "Desa Satu", "geom": [[square(n, 0)]]}
        for n in range(1001)
    ]
    tables = dict(
        lokasi=[location_row(1)],
        balita=[child(1)],
        pengukuran=[measurement_row(1)],
        boundaries=boundaries,
    )
    jobs.stunting_map(
        cluster, write_tables(tmp_path / "in", files=3, **tables), out_dir
    )
    dashboard_zone = Zone(cluster, f"{out_dir}/dashboard")
    assert collect_sorted_column(dashboard_zone.read("stunting_map"), "polygons") == [
        1001
    ]
    first_part, second_part = collect_rows(
        dashboard_zone.read("stunting_map_outlines").orderBy("part")
    )
    assert (
        first_part["geom"] + second_part["geom"]
        == [boundary["geom"][0] for boundary in boundaries]
        and second_part["polygons"] == 1
    )


@pytest.mark.parametrize("source", ["folder", "table"])
def test_shapefile_is_read_in_parallel_and_invalid_record_rejects_entire_layer(
    spark, tmp_path, source
):
    valid_layer = make_shapefile_row(
        "good",
        [
            {"gid_4": str(n), "geom": [[square(n, 0)]], "deleted": n == 5}
            for n in range(1, 401)
        ],
    )
    # Deliberately corrupt the last record by setting its shape type to PolyLine.
    corrupt_layer = valid_layer | {
        "layer_name": "bad",
        "shp": valid_layer["shp"][:-128] + bytes([3]) + valid_layer["shp"][-127:],
    }
    if source == "folder":
        for layer, extension in product(
            [valid_layer, corrupt_layer], ["shp", "shx", "dbf"]
        ):
            (tmp_path / f"{layer['layer_name']}.{extension}").write_bytes(
                layer[extension]
            )
        ranges_df = read_ranges(spark, str(tmp_path), records_per_range=7)
    else:
        ranges_df = split_into_ranges(
            Zone(
                spark,
                write_tables(tmp_path, boundary_files=[valid_layer, corrupt_layer]),
            ).read("boundary_files"),
            7,
        )

    partition_sizes = dict(
        ranges_df.filter(col("layer").endswith("good"))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) * 0.55
    records_df, rejected_df = decode_layers(ranges_df)
    actual = [
        (row["layer_name"], row["record_no"], row["gid_4"], row["geom"])
        for row in collect_rows(records_df)
    ]
    assert sorted(actual) == [
        ("good", n, str(n), [[square(n, 0)]]) for n in range(1, 401) if n != 5
    ]
    assert rejected_df.collect() == [
        ("bad", "shp holds shapes of type 3, not polygons")
    ]
