"""End-to-end tests on a synthetic site, from initial load to dashboard and subsequent daily runs."""

from __future__ import annotations

from datetime import date

import pytest

from growthmart.plans.dashboard import jobs as dashboard
from growthmart.plans.loading.jobs import register_incremental_load
from growthmart.plans.refresh.jobs import daily_refresh
from growthmart.plans.uploads.jobs import import_register_files
from growthmart.schemas import STORE_TABLES
from growthmart.sources.zone import Zone
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import make_register_csv, make_shapefile_row
from tests.support.stops import stop_at_commit
from tests.support.tables import (
    append_table_file,
    read_rows,
    register_row,
    square,
    write_tables,
)

SITI = dict(
    nik="1", nama="SITI NUR'AINI", bb_lahir=3.0, tb_lahir=49.0, nama_ortu="AGUS/DEWI"
)
RIZKI = dict(nik="2", nama="m.rizki", jk="L", nama_ortu="-")
FATIH = dict(
    nik="3",
    nama="AL-FATIH",
    jk="L",
    bb_lahir=3.5,
    tb_lahir=50.0,
    desa_kel="DESA DUA",
    posyandu="-",
)
DONI = dict(nik="6", nama="DONI", jk="L", desa_kel="DESA TIGA", posyandu="MELATI")


def weighing_row(child_fields, month, day, scores=(0.0, 0.0, 0.0), **overrides):
    overrides |= dict(
        zip(("zs_bb_u", "zs_tb_u", "zs_bb_tb"), scores),
        tanggal_pengukuran=month and date(2022, month, day),
    )
    return register_row(**child_fields | overrides)


FIRST_BATCH = [
    weighing_row(SITI, 9, 5, berat=0.0),
    *[weighing_row(SITI, 10, 5, (-3.0, -3.0, -3.0))] * 2,
    weighing_row(SITI, 10, 20, (-2.0, -2.0, -2.0), bb_u="-"),
    weighing_row(RIZKI, 10, 5, (1.0, 2.0, 1.0)),
    weighing_row(RIZKI, 10, 20, (2.01, 3.01, 3.0)),
    weighing_row(RIZKI, 11, 5, (None, None, None)),
    weighing_row(FATIH, 10, 5, (-2.5, -3.01, None), bb_u="Kurang"),
    weighing_row(FATIH, None, None),
    weighing_row(FATIH, 11, 5, tinggi=None),
    weighing_row(dict(nik="4", desa_kel="DESA DUA", posyandu=None), 10, 5),
]
SECOND_BATCH = [
    weighing_row(dict(nik="5", posyandu="MAWAR 2"), 11, 5),
    weighing_row(DONI, 11, 5),
    weighing_row(DONI, 12, 5, nama="DONY"),
    weighing_row(SITI, 10, 5, (-2.9, -3.0, -2.9)),
]


def upload_row(file_id, records):
    return dict(
        file_id=file_id,
        received_on=date(2023, 1, file_id),
        content=make_register_csv(records),
    )


def get_sheet_values(metric_rows, sheet_name, metric=None, value_col="figure"):
    sheet_rows = [
        row
        for row in metric_rows
        if row["sheet"] == sheet_name and metric in (None, row["metric"])
    ]
    return {
        row["member"] if metric else row["metric"]: row[value_col] for row in sheet_rows
    }


@pytest.mark.parametrize(
    ("later", "sizes", "facts"),
    [(FIRST_BATCH, [3, 3, 10], 6), (SECOND_BATCH, [4, 5, 13], 10)],
)
def test_second_batch_loads_incrementally(
    spark, tmp_path, out_dir, later, sizes, facts
):
    for day, rows in enumerate([FIRST_BATCH, later], start=1):
        batch = [row | {"received_on": date(2023, 1, day)} for row in rows]
        inserted_df = register_incremental_load(
            spark, write_tables(tmp_path / str(day), dataset=batch), out_dir
        )
    assert [Zone(spark, out_dir).read(table).count() for table in STORE_TABLES] == sizes
    assert (inserted_df.count(), daily_refresh(spark, out_dir).count()) == (
        sizes[2] - 9,
        facts,
    )


def test_initial_load_populates_star_and_dashboard_sheets(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in", dataset=FIRST_BATCH)
    register_incremental_load(spark, data_dir, f"{out_dir}/store")
    rizki = (
        daily_refresh(spark, f"{out_dir}/store", out_dir).filter("nik = '2'").first()
    )
    assert (rizki.nama, rizki.bb_lahir, rizki.tb_lahir) == ("M.Rizki", 3.25, 49.5)
    assert [
        Zone(spark, f"{out_dir}/warehouse").read(table).count()
        for table in ("dim_date", "dim_status")
    ] == [3, 6]

    metric_rows = collect_rows(dashboard.dashboard_tables(spark, data_dir, out_dir))
    assert get_sheet_values(metric_rows, "indicator_cards") == {
        "stunting": 40,
        "wasting": 25,
        "underweight": 40,
        "overweight": 20,
    }
    assert get_sheet_values(metric_rows, "measurements_by_village", "measurements") == {
        "Desa Satu": 4,
        "Desa Dua": 1,
    }
    assert get_sheet_values(metric_rows, "children_by_sex", "children") == {
        "L": 2,
        "P": 1,
    }
    assert get_sheet_values(metric_rows, "status_label_counts", "bb_tb")[None] == 0
    assert get_sheet_values(metric_rows, "monthly_trend", "stunting_rate") == {
        "2022-10": 40,
        "2022-11": None,
    }

    november_rows = collect_rows(
        dashboard.dashboard_tables(spark, data_dir, out_dir, latest=True)
    )
    assert get_sheet_values(november_rows, "children_by_sex", "children") == {"L": 1}
    assert dashboard.children_by_sex(
        spark, f"{out_dir}/store", year=None, latest=True
    ).collect() == [("L", 1)]


def test_pipeline_handles_interruption_duplicate_upload_and_new_batch(
    spark, tmp_path, out_dir
):
    rows_without_november = [
        row for row in FIRST_BATCH if row["tanggal_pengukuran"] != date(2022, 11, 5)
    ]
    records = [*rows_without_november, ["too", "short"], register_row("9" * 17)]
    data_dir = write_tables(tmp_path / "in", register_files=[upload_row(1, records)])
    for extension, content in list(
        make_shapefile_row(
            "", [{"name_4": "Desa Satu", "geom": [[square(4, 6, 2)]]}]
        ).items()
    )[1:]:
        (tmp_path / f"nation.{extension}").write_bytes(content)

    def run_pipeline(**options):
        options |= dict(
            excluded_villages=["Desa Dua"], shapefile=str(tmp_path / "nation.shp")
        )
        return collect_rows(
            dashboard.run_dashboard_pipeline(spark, data_dir, out_dir, **options)
        )

    with stop_at_commit(2):
        run_pipeline()
    metric_rows = run_pipeline()
    assert {row["month_start"] for row in metric_rows} == {date(2022, 10, 1)}
    assert get_sheet_values(metric_rows, "stunting_map", "lon") == {"Desa Satu": 5}
    assert get_sheet_values(metric_rows, "measurements_by_village", "measurements") == {
        "Desa Satu": 4,
        "Desa Dua": 1,
    }
    sort_positions = get_sheet_values(
        metric_rows, "status_label_counts", "bb_u", "sort_position"
    )
    assert sort_positions == {
        "Berat Badan Kurang": 1,
        "Berat Badan Normal": 2,
        "Risiko Lebih": 3,
        "Kurang": 4,
    }
    assert (
        get_sheet_values(metric_rows, "status_label_counts", "bb_tb", "sort_position")[
            None
        ]
        == 5
    )

    append_table_file(data_dir, "register_files", [upload_row(2, records)])
    assert_same_rows(run_pipeline(), metric_rows)
    store = Zone(spark, f"{out_dir}/store")
    assert (store.read("pengukuran").count(), store.read("quarantine").count()) == (
        7,
        1,
    )
    rejected_df = Zone(spark, f"{out_dir}/uploads").read("upload_quarantine")
    assert sorted(rejected_df.select("file_id", "reason").collect()) == [
        (1, "wrong_width"),
        (2, "wrong_width"),
    ]

    append_table_file(data_dir, "register_files", [upload_row(3, SECOND_BATCH)])
    assert {row["month_start"] for row in run_pipeline()} == {date(2022, 12, 1)}
    assert run_pipeline(year=2021) == []


def test_pipeline_matches_running_steps_individually(
    spark, sample_dir, tmp_path, out_dir
):
    records = [
        row | {"received_on": date(2024, 5, 1)}
        for row in collect_rows(import_register_files(spark, sample_dir))
    ]
    input_tables = {
        table: read_rows(sample_dir, table) for table in (*STORE_TABLES, "boundaries")
    }
    register_incremental_load(
        spark, write_tables(tmp_path / "in", dataset=records, **input_tables), out_dir
    )
    expected_df = dashboard.dashboard_tables(
        spark, out_dir, year=None, latest=True, excluded_villages=["Pasarwengi"]
    )
    pipeline_df = dashboard.run_dashboard_pipeline(spark, sample_dir)
    assert_same_rows(
        collect_rows(pipeline_df.select(expected_df.columns)), collect_rows(expected_df)
    )


def test_dashboard_is_empty_without_facts(spark, empty_dir):
    assert dashboard.run_dashboard_pipeline(spark, empty_dir).isEmpty()
