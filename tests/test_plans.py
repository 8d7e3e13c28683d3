"""Tests for physical plan properties that determine whether a job scales to large data."""

from __future__ import annotations

import re
from datetime import date

import pytest

from growthmart.functions.periods import Period
from growthmart.plans.dashboard import board
from growthmart.plans.dashboard import jobs as dashboard
from growthmart.plans.follow_up import jobs as follow_up
from growthmart.plans.loading.register import find_new_measurements
from growthmart.plans.maps import jobs as maps
from growthmart.plans.prevalence import jobs as prevalence
from growthmart.plans.quality import jobs as quality
from growthmart.plans.refresh import warehouse
from growthmart.plans.uploads import jobs as uploads
from growthmart.sources.zone import Zone
from tests.support.scans import scans_of
from tests.support.tables import child, location_row, measurement_row, write_tables

LAZY_REPORTS = [
    dashboard.monthly_trend,
    dashboard.prevalence_by_village,
    dashboard.latest_month_cards,
    maps.boundary_centroids,
    maps.boundary_name_suggestions,
    uploads.register_files_report,
    quality.implausible_measurements,
    prevalence.prevalence_rollup,
    prevalence.weighing_coverage,
    follow_up.status_transitions,
    follow_up.wasting_episodes,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_REPORTS, ids=lambda job: job.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    cluster, awkward_dir, plan_of, job
):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition",
        plan_of(job(cluster, awkward_dir)),
    )


def test_scan_pushes_down_period_filter_and_prunes_columns(spark, awkward_dir, plan_of):
    plan = plan_of(dashboard.indicator_cards(spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(tanggal_pengukuran,2022-10-01), LessThanOrEqual(tanggal_pengukuran,2022-10-31)"
        in plan
    )
    assert all("string" not in schema for schema in re.findall("ReadSchema: .*", plan))


def test_star_view_prunes_partitions_by_month(spark, tmp_path, plan_of):
    measurements = [
        measurement_row(month, tanggal_pengukuran=date(2022, month, 5))
        for month in (9, 10, 11)
    ]
    store = Zone(
        spark, write_tables(tmp_path, balita=[child(1)], pengukuran=measurements)
    )
    star = warehouse.get_or_build_warehouse(store, Zone(spark))
    view = warehouse.star_view(star, "dim_pengukuran", period=Period(2022, 10))
    assert len(re.findall(r"PartitionFilters: .*>= 2022-10-01", plan_of(view))) == 2
    assert [row.pengukuran_id for row in view.collect()] == [10]


def test_large_child_and_location_dimensions_share_one_fact_shuffle(
    cluster, tmp_path, plan_of
):
    children = [child(1), child(2, lokasi_id=None), child(3, lokasi_id=9)]
    measurements = [measurement_row(i, balita_id=i % 3 + 1) for i in range(6)]
    store = Zone(
        cluster,
        write_tables(
            tmp_path, lokasi=[location_row(1)], balita=children, pengukuran=measurements
        ),
    )
    view = warehouse.star_view(
        warehouse.get_or_build_warehouse(store, Zone(cluster)),
        "dim_balita",
        "dim_lokasi",
    )
    assert len(re.findall(r"Exchange\nInput .*fact_id", plan_of(view))) == 1
    actual = [
        (row.nik, row.lokasi_id, row.desa_kel)
        for row in view.orderBy("pengukuran_id").collect()
    ]
    assert (
        actual
        == [("0001", 1, "Desa Satu"), ("0002", None, None), ("0003", 9, None)] * 2
    )


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory):
    """Write synthetic measurements with a duplicate, null z-scores, a mistyped year, a null date and a null child ID."""
    null_scores = dict(zs_bb_u=None, zs_tb_u=None, zs_bb_tb=None)
    measurements = [
        *[measurement_row(1)] * 2,
        measurement_row(2, 2, **null_scores),
        measurement_row(3, tanggal_pengukuran=date(222, 3, 5)),
        measurement_row(4, tanggal_pengukuran=None),
        measurement_row(5, None, tanggal_pengukuran=date(2023, 1, 5), bb_u="A"),
    ]
    tables = dict(
        lokasi=[location_row(1)],
        balita=[child(1), child(2, lokasi_id=None)],
        pengukuran=measurements,
    )
    return write_tables(tmp_path_factory.mktemp("site"), **tables)


def test_date_and_status_dimensions_share_one_scan(spark, site_dir):
    with scans_of("pengukuran.parquet") as scans:
        star = warehouse.publish(Zone(spark, site_dir), Zone(spark))
    assert [
        star.read(table).count() for table in ("fact_gizi", "dim_date", "dim_status")
    ] == [4, 3, 2]
    # The other two scans feed the fact table and the measurement dimension.
    assert len(scans) == 3


def test_hot_child_keys_are_counted_without_computing_labels(
    spark, site_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(
        "growthmart.operators.joins.fits_broadcast", lambda table: False
    )
    with scans_of("pengukuran.parquet") as scans:
        star = warehouse.publish(Zone(spark, site_dir), Zone(spark))
    (count_scan,) = [scan for scan in scans if "bucket" in scan.columns]
    assert "Join" not in plan_of(count_scan)
    assert star.read("fact_gizi").count() == 4


def test_default_month_lookup_does_not_scan_facts(spark, site_dir):
    star = warehouse.publish(Zone(spark, site_dir), Zone(spark))
    with scans_of("/fact_gizi/") as scans:
        months = [board.get_default_month(star, year) for year in (None, 2022, 2023)]
    assert months == [Period(2022, 10), Period(2022, 10), None]
    assert not scans


def test_village_sheets_and_map_share_one_aggregation(spark, site_dir):
    with scans_of("/dim_lokasi/") as scans:
        metrics_df = dashboard.run_dashboard_pipeline(spark, site_dir)
    rates_df = metrics_df.filter(
        "sheet != 'indicator_cards' AND metric IN ('stunting', 'rate')"
    )
    assert set(rates_df.select("sheet", "member", "figure").collect()) == {
        ("prevalence_by_village", "Desa Satu", 0.0),
        ("prevalence_by_village", None, None),
        ("stunting_map", "Desa Satu", 0.0),
    }
    assert len(scans) == 1


def test_top_villages_limit_is_applied_before_shuffle(cluster, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(prevalence.worst_villages_by_regency(cluster, awkward_dir)),
    )


def test_small_batch_filters_store_with_broadcast_semi_join(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        find_new_measurements(
            *map(Zone(spark, awkward_dir).read, ("dataset", "balita", "pengukuran"))
        )
    )
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan
