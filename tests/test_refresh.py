"""Tests for refresh side effects: zones, partition layout, reruns and catalog updates."""

from __future__ import annotations

import re
from datetime import date
from itertools import groupby

import pytest

from growthmart.plans.loading.jobs import register_corrections_upsert
from growthmart.plans.refresh import jobs, sql
from growthmart.schemas import GROWTH_INDICES, MONTH, STAR_TABLES, STORE_TABLES
from growthmart.sources.updatable import MonthlyTable
from growthmart.sources.zone import Zone
from tests.support.compare import assert_same_table, collect_sorted_column, run_sql
from tests.support.scans import scans_of
from tests.support.shuffles import shuffles_of_writes
from tests.support.stops import stop_at_commit
from tests.support.tables import (
    child,
    append_table_file,
    location_row,
    measurement_row,
    register_row,
    write_tables,
)

SEPTEMBER = date(2022, 9, 5)


@pytest.fixture
def data_dir(tmp_path):
    stored_rows = [
        measurement_row(1, berat=0.0),
        measurement_row(2, zs_tb_u=-3.0),
        measurement_row(3, tanggal_pengukuran=SEPTEMBER),
    ]
    late_row = register_row("0001", tanggal_pengukuran=date(2022, 10, 20))
    return write_tables(
        tmp_path / "in",
        lokasi=[location_row(1)],
        balita=[child(1)],
        pengukuran=stored_rows,
        dataset=[late_row],
    )


def test_interrupted_refresh_preserves_previous_star_until_rerun(
    spark, data_dir, out_dir
):
    def get_published_scores():
        joined_df = spark.sql(
            "SELECT * FROM mart.fact_gizi JOIN mart.dim_pengukuran USING (pengukuran_id)"
        )
        return sorted(
            map(tuple, joined_df.select("pengukuran_id", "zs_tb_u").collect())
        )

    jobs.daily_refresh(spark, data_dir, out_dir, database="mart")
    append_table_file(data_dir, "pengukuran", [measurement_row(4, zs_tb_u=1.5)])
    with stop_at_commit(4):
        jobs.daily_refresh(spark, data_dir, out_dir, database="mart")
    assert get_published_scores() == [(2, -3.0), (3, 0.0)]
    assert Zone(spark, f"{out_dir}/warehouse").read("fact_gizi").count() == 2

    jobs.daily_refresh(spark, data_dir, out_dir, database="mart")
    assert get_published_scores() == [(2, -3.0), (3, 0.0), (4, 1.5)]
    zones = {
        "raw": STORE_TABLES,
        "clean": STORE_TABLES,
        "ready": STAR_TABLES,
        "warehouse": STAR_TABLES,
    }
    assert all(
        Zone(spark, f"{out_dir}/{zone}").holds(table)
        for zone, tables in zones.items()
        for table in tables
    )


def test_refresh_with_csv_zones_matches_reference_query(spark, awkward_dir):
    joined_df = jobs.daily_refresh(spark, awkward_dir, file_format="csv")
    assert_same_table(joined_df.toArrow(), run_sql(awkward_dir, sql.JOINED_STAR))


@pytest.mark.parametrize(
    ("name", "carry_labels"), [("spark", [False]), ("cluster", [True] * 3)]
)
def test_large_refresh_does_not_shuffle_by_month(
    request, name, carry_labels, tmp_path, out_dir, monkeypatch
):
    """Facts are shuffled without labels to assign IDs. Disabling broadcasts adds child and status join shuffles."""
    session = request.getfixturevalue(name)
    monkeypatch.setattr("growthmart.operators.sizing.TASK_BYTES", 1)
    # The label that sorts first appears only on a measurement with no matching child.
    measurements = [
        measurement_row(1, 99, bb_u="A"),
        measurement_row(2, bb_u="C"),
        measurement_row(3, tanggal_pengukuran=SEPTEMBER),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        lokasi=[location_row(1)],
        balita=[child(1)],
        pengukuran=measurements,
    )
    with shuffles_of_writes() as shuffles:
        joined_df = jobs.daily_refresh(session, data_dir, out_dir)
    measurement_shuffles = [
        columns for columns in shuffles if "pengukuran_id" in columns
    ]
    assert [
        not columns.isdisjoint(GROWTH_INDICES) for columns in measurement_shuffles
    ] == carry_labels
    assert not any(columns & {MONTH, "berat"} for columns in measurement_shuffles)
    assert_same_table(joined_df.toArrow(), run_sql(data_dir, sql.JOINED_STAR))

    star = Zone(session, f"{out_dir}/warehouse")
    assert collect_sorted_column(star.read("dim_status"), "status_gizi_id") == [1, 2]
    for table in ("fact_gizi", "dim_pengukuran"):
        partitions = {path.split("/")[-2] for path in star.read(table).inputFiles()}
        assert partitions == {f"{MONTH}=2022-09-01", f"{MONTH}=2022-10-01"}


def test_warehouse_reload_overwrites_existing_rows(spark, data_dir, out_dir):
    for _ in range(2):
        assert collect_sorted_column(
            jobs.warehouse_replace_load(spark, data_dir, out_dir), "nik"
        ) == ["0001"]
    assert [
        Zone(spark, f"{out_dir}/warehouse").read(table).count() for table in STAR_TABLES
    ] == [2, 1, 2, 1, 2, 2]


def test_refresh_rewrites_only_changed_months_and_is_idempotent(
    spark, data_dir, out_dir
):
    with stop_at_commit(3):
        jobs.refresh_changed_months(spark, data_dir, out_dir)
    for _ in range(2):
        restated_df = jobs.refresh_changed_months(spark, data_dir, out_dir).filter(
            "indicator = 'stunting'"
        )
        assert list(map(tuple, restated_df.collect())) == [
            (date(2022, 10, 1), "stunting", 1, 100.0, 50.0)
        ]
    mart = Zone(spark, f"{out_dir}/monthly")
    assert collect_sorted_column(
        MonthlyTable(mart, "monthly_facts").read(), "pengukuran_id"
    ) == [2, 3, 4]
    assert collect_sorted_column(
        mart.commits()[-1].added("monthly_facts"), "pengukuran_id"
    ) == [2, 4]


def test_old_measurements_are_skipped_until_new_child_matches_orphaned_row(
    spark, tmp_path, out_dir, capsys
):
    duplicate = measurement_row(1, zs_tb_u=-3.0)
    orphan = measurement_row(3, balita_id=3, tanggal_pengukuran=SEPTEMBER)
    stored_rows = [duplicate, duplicate, measurement_row(2, balita_id=None), orphan]

    def load_and_refresh(nik):
        tables = dict(
            lokasi=[location_row(1)],
            balita=[child(1)],
            pengukuran=stored_rows,
            dataset=[register_row(nik)] * 2,
        )
        restated_df = jobs.refresh_changed_months(
            spark, write_tables(tmp_path / nik, **tables), out_dir
        )
        stunting_rows = restated_df.filter("indicator = 'stunting'").collect()
        return {
            row.month_start.month: (row.facts_added, row.rate_after)
            for row in stunting_rows
        }

    with scans_of("pengukuran.parquet") as scans:
        assert load_and_refresh("0002") == {10: (1, pytest.approx(200 / 3))}
    # One scan each for the ID bounds, the initial publish, the load's existing-date lookup and the new facts.
    assert len(scans) == 4
    scans[-1].explain("formatted")
    filters = re.findall(r"PushedFilters: .*pengukuran_id.*", capsys.readouterr().out)
    assert filters and all(
        "GreaterThan(pengukuran_id,3)" in pushed and "Or(" not in pushed
        for pushed in filters
    )
    assert load_and_refresh("0003") == {9: (1, 0.0), 10: (1, 50.0)}
    assert load_and_refresh("0004") == {10: (1, 40.0)}


def test_corrections_propagate_to_monthly_facts(spark, data_dir, tmp_path, out_dir):
    jobs.refresh_changed_months(spark, data_dir, out_dir)
    correction = register_row("0001", tanggal_pengukuran=SEPTEMBER, zs_tb_u=-2.5)
    register_corrections_upsert(
        spark, write_tables(tmp_path / "sent", dataset=[correction]), f"{out_dir}/store"
    )
    assert jobs.refresh_changed_months(spark, data_dir, out_dir).isEmpty()
    monthly_facts = MonthlyTable(Zone(spark, f"{out_dir}/monthly"), "monthly_facts")
    assert collect_sorted_column(monthly_facts.read(), "zs_tb_u") == [-3.0, -2.5, 0.0]
    assert collect_sorted_column(
        monthly_facts.zone.commits()[-2].added("monthly_facts"), "zs_tb_u"
    ) == [-2.5]

    voided_dir = write_tables(
        tmp_path / "voided", dataset=[correction | {"berat": 0.0}]
    )
    register_corrections_upsert(spark, voided_dir, f"{out_dir}/store")
    jobs.refresh_changed_months(spark, data_dir, out_dir)
    assert collect_sorted_column(monthly_facts.read(), "zs_tb_u") == [-3.0, 0.0]


def test_catalog_switches_to_new_star_atomically(spark, data_dir, out_dir, monkeypatch):
    jobs.daily_refresh(spark, data_dir, out_dir, database="switching")
    # This label sorts first, so all status IDs shift.
    append_table_file(
        data_dir, "pengukuran", [measurement_row(4, bb_u="A", tb_u="Baru")]
    )
    original_sql, observed_states = spark.sql, []

    def run_and_record_state(statement):
        original_sql(statement)
        joined_df = original_sql(
            "SELECT * FROM switching.fact_gizi LEFT JOIN switching.dim_status USING (status_gizi_id)"
        )
        observed_states.append(
            dict(joined_df.select("pengukuran_id", "tb_u_status").collect())
        )

    monkeypatch.setattr(spark, "sql", run_and_record_state)
    jobs.daily_refresh(spark, data_dir, out_dir, database="switching")
    old_state = {2: "Pendek", 3: "Normal"}
    new_state = {2: "Pendek", 3: "Normal", 4: "Baru"}
    assert [state for state, _ in groupby(observed_states)] == [old_state, new_state]


def test_missing_birth_measurements_are_imputed_with_median_including_zeros(
    spark, tmp_path
):
    weights = [0.0, 2.0, 3.0, 10.0, None, float("nan")]
    children = [
        child(i, bb_lahir=weight, nama_ortu="-") for i, weight in enumerate(weights)
    ]
    cleaned_rows = sorted(
        jobs.clean_children(spark, write_tables(tmp_path, balita=children)).collect()
    )
    assert [row["bb_lahir"] for row in cleaned_rows] == [0.0, 2.0, 3.0, 10.0, 2.5, 2.5]
    assert {(row["tb_lahir"], row["nama_ortu"]) for row in cleaned_rows} == {
        (None, "Tidak Diketahui")
    }
