from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from growthmart.plans.maps.jobs import ingest_boundary_shapefiles
from growthmart.schemas import BOUNDARY_ATTRIBUTES
from growthmart.session import run_concurrently
from growthmart.sources import folders
from growthmart.sources.csv_files import read_csv, write_csv
from growthmart.sources.database import Database, open_source
from growthmart.sources.scratch import (
    get_checkpoint_dir,
    stage,
    stage_with_cleanup,
    staging_scope,
)
from growthmart.sources.updatable import KeyedTable, MonthlyTable
from growthmart.sources.zone import Zone
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows
from tests.support.files import make_shapefile_row
from tests.support.stops import stop_at_commit
from tests.support.tables import child, create_df, square, write_tables


def test_multi_table_replace_is_atomic(spark, out_dir):
    zone = Zone(spark, out_dir)
    zone.replace_all({"a": spark.range(1), "b": spark.range(1)})
    with stop_at_commit(1):
        zone.replace_all({"a": spark.range(2), "b": spark.range(2)})
    assert [Zone(spark, out_dir).read(table).count() for table in "ab"] == [1, 1]
    zone.replace_all({"a": spark.range(3), "b": spark.range(3)})
    assert [Zone(spark, out_dir).read(table).count() for table in "ab"] == [3, 3]
    assert len(zone.stale_folders("a")) == 2 and all(
        Path(folder).exists() for folder in zone.stale_folders("a")
    )


def test_snapshots_and_working_copies_are_isolated_from_later_commits(spark, out_dir):
    zone = Zone(spark, out_dir)
    zone.replace("a", spark.range(1))
    snapshot = zone.snapshot()
    working_copy = Zone(spark).start_from(zone)
    zone.replace("a", spark.range(2))
    assert [view.read("a").count() for view in (snapshot, working_copy, zone)] == [
        1,
        1,
        2,
    ]


def test_conflicting_concurrent_commit_is_rejected(spark, out_dir):
    zone = Zone(spark, out_dir)
    with pytest.raises(RuntimeError, match="another job"), zone.begin() as stale_commit:
        stale_commit.append("a", spark.range(5))
        Zone(spark, out_dir).replace("a", spark.range(1))
    assert zone.read("a").count() == 1


def test_working_copy_does_not_modify_source_zone(spark, tmp_path, out_dir):
    source_zone = Zone(spark, write_tables(tmp_path / "in", balita=[child(1)]))
    files = sorted(Path(source_zone.root).rglob("*"))
    with Zone(spark, out_dir).start_from(source_zone).begin() as commit:
        commit.append("balita", source_zone.read("balita").replace(1, 2, "balita_id"))
    assert collect_sorted_column(Zone(spark, out_dir).read("balita"), "balita_id") == [
        1,
        2,
    ]
    assert sorted(Path(source_zone.root).rglob("*")) == files


def test_working_copy_read_fails_when_source_zone_is_missing(
    spark, tmp_path, out_dir, monkeypatch
):
    source_zone = Zone(spark, write_tables(tmp_path / "in", balita=[child(1)]))
    with Zone(spark, out_dir).start_from(source_zone).begin() as commit:
        commit.append("balita", source_zone.read("balita"))
    monkeypatch.setattr(folders, "exists", lambda session, path: False)
    with pytest.raises(FileNotFoundError, match=source_zone.root):
        Zone(spark, out_dir).read("balita")


def test_missing_table_error_includes_table_name(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="balita"):
        Zone(spark, out_dir).read("balita")


def test_upserts_keep_latest_row_per_key_across_compaction(spark, out_dir):
    table, expected = KeyedTable(Zone(spark, out_dir), "t", ["key"], fold_after=2), {}
    for step, keys in enumerate([["a", "b", None], ["a"], [None, "c"], ["b"]]):
        with table.zone.begin() as commit:
            table.upsert(
                commit,
                create_df(spark, [(key, step) for key in keys], "key string, step int"),
            )
        expected |= dict.fromkeys(keys, step)
        assert_same_rows(
            collect_rows(table.read()),
            [{"key": key, "step": step} for key, step in expected.items()],
        )
        assert len(table.zone.current_folders("t")) <= 2


def test_replace_months_preserves_other_partitions(spark, out_dir):
    table = MonthlyTable(Zone(spark, out_dir), "t")
    may = date(2022, 5, 1)
    june = date(2022, 6, 1)
    for rows in ([("old may", may), ("old june", june)], [("new june", june)], []):
        with table.zone.begin() as commit:
            table.replace_months(
                commit, create_df(spark, rows, "text string, month_start date")
            )
    assert collect_sorted_column(table.read(), "text") == ["new june", "old may"]


def test_csv_round_trips_arbitrary_text(spark, out_dir):
    rng = Random(2)
    texts = {"".join(rng.choices('",\\\n\r \t#0é', k=n % 5 + 1)) for n in range(3000)}
    df = create_df(
        spark,
        [(text, text) for text in [*texts, "007", "null", "NaN"]],
        "first string, last string",
    )
    write_csv(df, out_dir)
    assert_same_rows(
        collect_rows(read_csv(spark, out_dir, df.schema)), collect_rows(df)
    )


def test_csv_round_trips_numbers_and_dates_and_nulls_missing_values(spark, out_dir):
    valid_rows = [
        ("a", 0.1 + 0.2, date.min),
        ("b", float("-inf"), date(1582, 10, 10)),
        ("c", 5e-324, date.max),
    ]
    df = create_df(
        spark,
        [*valid_rows, ("", float("nan"), None)],
        "text string, number double, day date",
    )
    write_csv(df, out_dir)
    assert set(map(tuple, read_csv(spark, out_dir, df.schema).collect())) == {
        *valid_rows,
        (None, None, None),
    }


def test_external_csv_is_read_with_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'nik,berat,nama\r\n007,9.5,"two\nlines"\r\n')
    df = read_csv(spark, str(tmp_path / "a.csv"), line_end=None)
    assert collect_rows(df) == [{"nik": 7, "berat": 9.5, "nama": "two\nlines"}]


def test_jdbc_read_partitioned_by_key_range_returns_all_rows(spark, tmp_path):
    # Use Spark's bundled Derby as an embedded in-memory database, so no server or port is needed.
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    children = [
        child(i**2, tgl_lahir=date(2021, 1, 1), bb_lahir=3.1) for i in range(30)
    ]
    source_df = Zone(spark, write_tables(tmp_path, balita=children)).read("balita")
    source_df.toDF(*map(str.upper, source_df.columns)).write.jdbc(url, "balita")
    extracted_df = Database(spark, url, connections=4).read("balita")
    assert extracted_df.rdd.getNumPartitions() == 4
    assert_same_rows(collect_rows(extracted_df), collect_rows(source_df))
    assert isinstance(open_source(spark, url), Database)


def test_staging_uses_session_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())


def test_staging_scope_deletes_only_files_staged_within_it(spark):
    before_df = stage(spark.range(1))
    with staging_scope():
        scoped_dfs = [
            stage(spark.range(2)),
            *run_concurrently(spark, lambda: stage(spark.range(3))),
        ]
        written_df = Zone(spark).replace("a", scoped_dfs[0])
    after_df = stage(spark.range(4))
    assert not any(
        folders.exists(spark, path) for df in scoped_dfs for path in df.inputFiles()
    )
    assert [df.count() for df in (before_df, written_df, after_df)] == [1, 2, 4]


def test_stage_with_cleanup_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(stage(spark.range(5)))
        return intermediate_dfs[0].filter("id < 2")

    assert stage_with_cleanup(spark, build).count() == 2
    assert not any(
        folders.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


POLYGON_WITH_HOLE = [square(0, 0, 4), square(1, 1)[::-1]]
VILLAGES = [
    {
        "gid_4": "V.1",
        "name_4": " Kébon",
        "cc_4": "007",
        "geom": [POLYGON_WITH_HOLE, [square(9, 9)]],
    },
    {"gid_4": "V.2", "geom": [[square(5, 5)]], "deleted": True},
    {"gid_4": "V.3", "geom": None},
]


def expected_records(layer_name):
    null_attributes = dict.fromkeys(BOUNDARY_ATTRIBUTES)
    return [
        {"layer_name": layer_name, "record_no": i + 1, **null_attributes, **VILLAGES[i]}
        for i in (0, 2)
    ]


def test_shapefiles_round_trip_and_invalid_layers_are_reported(
    spark, tmp_path, out_dir
):
    valid_layer = make_shapefile_row("good", VILLAGES)
    short_layer = make_shapefile_row("shorter", VILLAGES[:2])
    # Each layer is deliberately corrupted and named after its expected rejection reason.
    corruptions = {
        "no shx file": {"shx": None},
        "shp is cut off": {"shp": valid_layer["shp"][:-1]},
        "shx is cut off": {"shx": b""},
        "dbf is cut off": {"dbf": valid_layer["dbf"][:-2]},
        "shp is not a shapefile": {"shp": b"x" * 500},
        "record counts differ: shp 3, shx 3, dbf 2": {"dbf": short_layer["dbf"]},
        "record counts differ: shp 2, shx 3, dbf 3": {"shp": short_layer["shp"]},
        "shp holds shapes of type 3, not polygons": {
            "shp": valid_layer["shp"][:108] + bytes([3]) + valid_layer["shp"][109:]
        },
    }
    layers = [
        valid_layer,
        make_shapefile_row("empty", []),
        *[
            {**valid_layer, **overrides, "layer_name": name}
            for name, overrides in corruptions.items()
        ],
    ]
    boundaries_df = ingest_boundary_shapefiles(
        spark, write_tables(tmp_path / "in", boundary_files=layers), out_dir
    )
    assert_same_rows(collect_rows(boundaries_df), expected_records("good"))
    assert dict(Zone(spark, out_dir).read("rejected_layers").collect()) == {
        name: name for name in corruptions
    }


def test_randomly_corrupted_layers_do_not_affect_valid_layers(spark, tmp_path):
    rng = Random(17)
    valid_layer = make_shapefile_row("good", VILLAGES)
    layers = [valid_layer]
    for i in range(600):
        extension = rng.choice(["shp", "shx", "dbf"])
        content = bytearray(valid_layer[extension])
        for _ in range(4):
            content[rng.randrange(min(len(content), 200))] = rng.choice(
                [0, 1, 13, 127, 255]
            )
        layers.append(
            {**valid_layer, "layer_name": f"damaged {i}", extension: bytes(content)}
        )
    boundaries_df = ingest_boundary_shapefiles(
        spark, write_tables(tmp_path, boundary_files=layers)
    )
    assert_same_rows(
        collect_rows(boundaries_df.filter("layer_name = 'good'")),
        expected_records("good"),
    )


def test_reads_shapefiles_from_directory(spark, tmp_path):
    for extension in ("shp", "shx", "dbf"):
        (tmp_path / f"villages.v2.{extension}").write_bytes(
            make_shapefile_row("", VILLAGES)[extension]
        )
    boundaries_df = ingest_boundary_shapefiles(
        spark, str(tmp_path), shapefile_dir=str(tmp_path)
    )
    assert_same_rows(collect_rows(boundaries_df), expected_records("villages.v2"))
