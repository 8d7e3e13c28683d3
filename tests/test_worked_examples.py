"""Test job outputs for a synthetic three-child dataset against hand-calculated values."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from growthmart.cli import JOBS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    child,
    location_row,
    measurement_row,
    read_rows,
    register_row,
    square,
    write_tables,
)

AUG, SEP, OCT, NOV = (date(2022, month, 1) for month in range(8, 12))
AUG5, SEP5, OCT5, NOV5 = (
    month_start.replace(day=5) for month_start in (AUG, SEP, OCT, NOV)
)
NORMAL = "Berat Badan Normal"
DISTRICT = dict(name_1="Prov A", name_2="Kab A", name_3="Kec A", gid_2="R", gid_3="D")

# Measurements 1, 3, 4 and 5 reach the fact table; 2 has no weight, 6 has no matching child and 7 has no date.
SITE = dict(
    lokasi=[
        location_row(1),
        location_row(2, desa_kel="desa satu", posyandu="mawar 1"),
        location_row(3, desa_kel="DESA DUA", posyandu="-"),
        location_row(4, desa_kel="DESA TIGA"),
    ],
    balita=[
        child(1, tgl_lahir=date(2021, 10, 1), bb_lahir=2.4),
        child(
            2,
            nama="DONI",
            jk="L",
            tgl_lahir=date(2020, 1, 1),
            bb_lahir=3.0,
            lokasi_id=3,
        ),
        child(
            3, nik="0002", nama="DONY", jk="L", tgl_lahir=date(2022, 1, 1), lokasi_id=2
        ),
    ],
    pengukuran=[
        measurement_row(1, tanggal_pengukuran=AUG5, zs_tb_u=-1.0, zs_bb_tb=-2.5),
        measurement_row(2, tanggal_pengukuran=SEP5, berat=0.0),
        measurement_row(
            3, tanggal_pengukuran=SEP5, zs_tb_u=-2.5, zs_bb_tb=-3.5, tb_u="-"
        ),
        measurement_row(4, berat=8.5, tinggi=72.0, zs_tb_u=-3.0),
        measurement_row(
            5, 2, berat=12.0, bb_u="Kurang", zs_bb_u=7.0, zs_bb_tb=float("nan")
        ),
        measurement_row(6, 99, tanggal_pengukuran=NOV5),
        measurement_row(7, 2, tanggal_pengukuran=None),
    ],
    dataset=[
        register_row("0001", tanggal_pengukuran=AUG5, received_on=OCT5),
        register_row("0001", tanggal_pengukuran=SEP5, received_on=OCT5, zs_tb_u=-2.5),
        register_row("0001", received_on=OCT5, desa_kel="DESA DUA"),
    ],
    boundaries=[
        dict(DISTRICT, gid_4="A", name_4="Desa Satu", geom=[[square(0, 0, 2)]]),
        dict(DISTRICT, gid_4="B", name_4="Desa Dua", geom=[[square(2, 0, 2)]]),
        dict(DISTRICT, gid_4="C", name_4="Desa Tigo"),
    ],
)

ALL, STUNTING = "true", "indicator = 'stunting'"
# Both neighbours start at 50 and their rates always sum to 100, so each iteration updates the first
# rate from v to 100 - 20 v / 21.
EXPECTED_SMOOTHED_RATE = 2100 / 41 + (50 - 2100 / 41) * (20 / 21) ** 10

# Job name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "clean_locations": (
        "lokasi_id IN (2, 3)",
        "desa_kel posyandu",
        [("Desa Satu", "Mawar 1"), ("Desa Dua", "Tidak Diketahui")],
    ),
    "clean_measurements": (
        ALL,
        "pengukuran_id bb_u tb_u bb_tb",
        [
            (1, NORMAL, "Normal", "Gizi Kurang"),
            (3, NORMAL, "Pendek", "Gizi Buruk"),
            (4, NORMAL, "Pendek", "Gizi Baik"),
            (5, "Kurang", "Normal", None),
            (6, NORMAL, "Normal", "Gizi Baik"),
        ],
    ),
    "build_fact_gizi": (
        ALL,
        "fact_id pengukuran_id lokasi_id jumlahkasus",
        [(1, 1, 1, 1), (2, 3, 1, 2), (3, 4, 1, 1), (4, 5, 3, 1)],
    ),
    "build_dim_status": (
        ALL,
        "bb_tb_status",
        [("Gizi Kurang",), ("Gizi Buruk",), ("Gizi Baik",), (None,)],
    ),
    "build_dim_date": (
        ALL,
        "date_id month sort_position",
        [(AUG5, 8, 1), (SEP5, 9, 2), (OCT5, 10, 3), (NOV5, 11, 4)],
    ),
    "build_dim_pengukuran": (
        ALL,
        "pengukuran_id zs_bb_tb",
        [(1, -2.5), (3, -3.5), (4, 0.0), (5, None), (6, 0.0)],
    ),
    "extract_snapshot": (
        "column_name IN ('nik', 'zs_bb_tb')",
        "row_count filled distinct_values total_chars",
        [(3, 3, 2, 12), (7, 6, 3, None)],
    ),
    "register_to_trend": (
        STUNTING,
        "month_start cases measured",
        [(AUG, 0, 2), (SEP, 2, 2), (OCT, 0, 2)],
    ),
    "indicator_cards": (
        ALL,
        "indicator cases measured",
        [
            ("stunting", 1, 2),
            ("wasting", 0, 1),
            ("underweight", 0, 2),
            ("overweight", 1, 2),
        ],
    ),
    "monthly_trend": (
        ALL,
        "month_start stunting_text wasting_rate",
        [(AUG, "0.00%", 100.0), (SEP, "100.00%", 100.0), (OCT, "50.00%", 0.0)],
    ),
    "measurements_by_village": (
        ALL,
        "desa_kel measurements sort_position",
        [("Desa Dua", 1, 1), ("Desa Satu", 1, 2)],
    ),
    "prevalence_by_village": (
        "indicator = 'wasting'",
        "desa_kel measured rate",
        [("Desa Satu", 1, 0.0), ("Desa Dua", 0, None)],
    ),
    "children_by_sex": (ALL, "jk children", [("L", 1), ("P", 1)]),
    "status_label_counts": (
        "index_name = 'bb_tb'",
        "status_label scored sort_position",
        [(None, 0, 1), ("Gizi Baik", 1, 2)],
    ),
    "period_choices": (
        ALL,
        "year month is_latest",
        [(2022, 8, False), (2022, 9, False), (2022, 10, True)],
    ),
    "latest_month_cards": (
        "cases > 0",
        "month indicator verdict",
        [(10, "stunting", "above"), (10, "overweight", "above")],
    ),
    "date_set_prevalence": (
        ALL,
        "desa_kel in_set facts stunting_rate",
        [("Desa Satu", True, 3, 200 / 3), ("Desa Dua", True, 1, 0.0)],
    ),
    "period_filter_cube": (
        "desa_kel = 'Desa Satu' AND year IS NULL",
        "month facts children",
        [(None, 3, 1), (8, 1, 1), (9, 1, 1), (10, 1, 1)],
    ),
    "boundary_centroids": (
        ALL,
        "gid_4 points area lon lat",
        [("A", 5, 4.0, 1.0, 1.0), ("B", 5, 4.0, 3.0, 1.0), ("C", 0, 0.0, None, None)],
    ),
    "village_geometry_collect": (
        "name_4 > 'Desa Dua'",
        "outlines geom",
        [(1, [[square(0, 0, 2)]]), (1, [])],
    ),
    "district_regency_outlines": (
        ALL,
        "gid villages edges perimeter",
        [("D", 3, 6, 12.0), ("R", 3, 6, 12.0)],
    ),
    "boundary_match_audit": (
        ALL,
        "desa_kel verdict",
        [("Desa Satu", "unique"), ("Desa Dua", "unique"), ("Desa Tiga", "unmatched")],
    ),
    "boundary_name_suggestions": (ALL, "desa_kel gid_4 edits", [("Desa Tiga", "C", 1)]),
    "prevalence_map_by_hierarchy": (
        ALL,
        "gid_4 facts stunting_rate",
        [("A", 1, 100.0), ("B", 1, 0.0), ("C", 0, None)],
    ),
    "stunting_hotspots": (
        ALL,
        "gid_4 rate hotspot_id villages",
        [("A", 200 / 3, "A", 1)],
    ),
    "smoothed_stunting_map": (
        ALL,
        "gid_4 smoothed_rate",
        [
            ("A", EXPECTED_SMOOTHED_RATE),
            ("B", 100 - EXPECTED_SMOOTHED_RATE),
            ("C", 50.0),
        ],
    ),
    "cleaning_funnel": (
        ALL,
        "month_start no_date no_weight no_child facts labels_filled",
        [
            (None, 1, 0, 0, 0, 0),
            (AUG, 0, 0, 0, 1, 3),
            (SEP, 0, 1, 0, 1, 3),
            (OCT, 0, 0, 0, 2, 4),
            (NOV, 0, 0, 1, 0, 0),
        ],
    ),
    "conflicting_readings": (
        ALL,
        "tanggal_pengukuran row_count versions min_berat last_pengukuran_id",
        [(SEP5, 2, 2, 9.0, 3)],
    ),
    "label_score_crosstab": (
        "index_name = 'bb_u'",
        "supplied_label band facts agrees",
        [(None, NORMAL, 3, None), ("Kurang", "Risiko Lebih", 1, False)],
    ),
    "implausible_measurements": (
        ALL,
        "pengukuran_id flag",
        [(4, "shrunk"), (5, "extreme_score")],
    ),
    "duplicate_nik_report": (
        ALL,
        "nik children spellings locations measurements surplus",
        [("0002", 2, 2, 2, 2, 0)],
    ),
    "child_identity_clusters": (
        ALL,
        "balita_id cluster_id cluster_size",
        [(1, 1, 1), (2, 2, 2), (3, 2, 2)],
    ),
    "location_variant_merge": (
        ALL,
        "lokasi_id merged_id children_after",
        [(1, 1, 2), (2, 1, 0), (3, 3, 1), (4, 4, 0)],
    ),
    "delivery_lag_by_centre": (
        ALL,
        "received_month row_count late mean_lag_days max_lag_days",
        [(OCT, 3, 1, 91 / 3, 61)],
    ),
    "star_integrity_audit": (
        "facts_unresolved = 0",
        "dimension unused_rows",
        [
            ("dim_pengukuran", 1),
            ("dim_balita", 1),
            ("dim_lokasi", 2),
            ("dim_status", 0),
            ("dim_date", 1),
        ],
    ),
    "positional_key_drift": (
        ALL,
        "month_start mismatched rate rate_by_position",
        [(AUG, 0, 0.0, 0.0), (SEP, 1, 100.0, 100.0), (OCT, 2, 50.0, 0.0)],
    ),
    "prevalence_rollup": (
        "month(month_start) = 10 AND area_level IN (0, 5)",
        "desa_kel children stunting_rate",
        [(None, 2, 50.0), ("Desa Satu", 1, 100.0), ("Desa Dua", 1, 0.0)],
    ),
    "prevalence_by_age_sex": (
        ALL,
        "age_group jk facts stunting_rate",
        [("6-11", "P", 2, 50.0), ("12-23", "P", 1, 100.0), ("24-35", "L", 1, 0.0)],
    ),
    "case_count_distribution": (
        ALL,
        "lokasi_id jumlahkasus share",
        [(1, 1, 200 / 3), (1, 2, 100 / 3), (3, 1, 100.0)],
    ),
    "trend_year_over_year": (
        STUNTING,
        "month_start rate_year_before rate_12_months",
        [(AUG, None, 0.0), (SEP, None, 50.0), (OCT, None, 50.0)],
    ),
    "score_medians_by_district": (
        ALL,
        "score_name scored median_score",
        [("zs_bb_u", 3, 0.0), ("zs_tb_u", 4, -1.75), ("zs_bb_tb", 3, -2.5)],
    ),
    "weighing_coverage": (
        "month(month_start) = 10",
        "lokasi_id due coverage",
        [(1, 1, 100.0), (2, 1, 0.0), (3, 1, 100.0)],
    ),
    "child_level_prevalence": (
        STUNTING,
        "month_start cases measured",
        [(AUG, 0, 1), (SEP, 1, 1), (OCT, 1, 2)],
    ),
    "stunting_by_birth_weight": (
        ALL,
        "birth_year weight_group children ever_stunted",
        [(2021, "low", 1, 1), (2020, "normal", 1, 0)],
    ),
    "child_latest_status": (
        ALL,
        "balita_id facts first_date berat tb_u",
        [
            (1, 3, AUG5, 8.5, "Pendek"),
            (2, 1, OCT5, 12.0, "Normal"),
            (3, 0, None, None, None),
        ],
    ),
    "status_transitions": (
        "index_name = 'bb_tb'",
        "from_band to_band share",
        [("Gizi Kurang", "Gizi Buruk", 100.0), ("Gizi Buruk", "Gizi Baik", 100.0)],
    ),
    "growth_faltering": (
        ALL,
        "balita_id month_start berat berat_1_before berat_2_before",
        [(1, OCT, 8.5, 9.0, 9.0)],
    ),
    "wasting_episodes": (
        ALL,
        "first_date last_date facts lowest_score recovered_on",
        [(AUG5, SEP5, 2, -3.5, OCT5)],
    ),
    "overdue_children": (
        ALL,
        "balita_id last_date days_unseen as_of",
        [(3, None, 308, NOV5)],
    ),
    "child_location_history": (
        ALL,
        "desa_kel valid_from valid_to visit_days",
        [("DESA SATU", AUG5, OCT5, 2), ("DESA DUA", OCT5, None, 1)],
    ),
    "stream_fact_append": (
        ALL,
        "pengukuran_id lokasi_id jumlahkasus",
        [(1, 1, 1), (3, 1, 2), (4, 1, 1), (5, 3, 1)],
    ),
    "stream_register_dedup": (
        ALL,
        "tanggal_pengukuran first_received copies",
        [(day, OCT5, 1) for day in (AUG5, SEP5, OCT5)],
    ),
    "stream_village_prevalence": (
        f"{STUNTING} AND off_target",
        "desa_kel month_start",
        [("Desa Satu", SEP), ("Desa Satu", OCT)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **SITE)
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_the_job_gives_the_worked_figures
    ]
    pool = ThreadPoolExecutor(max_workers=6)

    def run_job(name):
        return collect_rows(
            JOBS[name](spark, data_dir)
            .filter(EXPECTED[name][0])
            .select(EXPECTED[name][1].split())
        )

    yield {
        name: pool.submit(run_job, name)
        for name in (case.callspec.params["name"] for case in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_the_job_gives_the_worked_figures(results, name):
    _, columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        results[name].result(),
        [dict(zip(columns.split(), row)) for row in expected_rows],
    )


def test_rankings_require_thirty_measurements_and_streaks_require_three_months(
    spark, tmp_path
):
    """Desa Satu qualifies with 2 cases per 10 measurements in each of three months.

    Desa Dua has a higher prevalence but is excluded because it has only 20 measurements over two months.
    """
    dates = [AUG5, SEP5, OCT5]
    measurements = [
        measurement_row(n, tanggal_pengukuran=dates[n % 3], zs_tb_u=-3.0 * (n < 6))
        for n in range(30)
    ]
    measurements += [
        measurement_row(n, 2, tanggal_pengukuran=dates[n % 2], zs_tb_u=-3.0)
        for n in range(30, 50)
    ]
    data_dir = write_tables(tmp_path, **SITE | {"pengukuran": measurements})
    rankings_df, streaks_df = (
        JOBS[name](spark, data_dir)
        for name in ("worst_villages_by_regency", "target_miss_streaks")
    )
    assert [row[4:] for row in rankings_df.collect()] == [("Desa Satu", 6, 30, 20, 1)]
    assert [row[3:] for row in streaks_df.collect()] == [
        ("Desa Satu", "stunting", AUG, OCT, 3)
    ]


@pytest.mark.parametrize("mistyped", [date(2024, 3, 5), date(2032, 9, 5)])
def test_overdue_children_ignores_single_outlier_date(
    spark, sample_dir, tmp_path, mistyped
):
    tables = {table: read_rows(sample_dir, table) for table in ("balita", "pengukuran")}
    tables["pengukuran"].append(
        measurement_row(
            -1, tables["balita"][0]["balita_id"], tanggal_pengukuran=mistyped
        )
    )
    modified_dir = write_tables(tmp_path, **tables)
    before, after = (
        collect_rows(JOBS["overdue_children"](spark, data_dir))
        for data_dir in (sample_dir, modified_dir)
    )
    assert before
    assert_same_rows(after, before)
