from __future__ import annotations

from datetime import date

import pytest

from growthmart import cli
from growthmart.sources.zone import Zone
from tests.support.compare import collect_rows
from tests.support.tables import child, location_row, measurement_row, write_tables


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in ("daily_refresh", "monthly_trend", "stream_child_status")
    )


def test_options_are_parsed_using_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["date_set_prevalence", "in", "--first-day", "2020-01-31"]
    ).first_day == date(2020, 1, 31)
    assert parse(["stunting_risk_model", "in", "--no-retrain"]).retrain is False
    assert parse(
        ["dashboard_tables", "in", "--label-order", '{"tb_u": ["A"]}']
    ).label_order == {"tb_u": ["A"]}
    with pytest.raises(SystemExit):
        parse(["indicator_cards", "in", "--year", "last"])


def test_save_result_writes_table(spark, tmp_path, out_dir):
    measurements = [
        measurement_row(year, tanggal_pengukuran=date(year, 3, 5))
        for year in (2020, 2021)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        lokasi=[location_row(1)],
        balita=[child(1)],
        pengukuran=measurements,
    )
    cli.main(
        [
            "measurements_by_village",
            data_dir,
            "--year",
            "all",
            "--month",
            "3",
            "--save-result",
            out_dir,
        ]
    )
    saved_df = Zone(spark, out_dir).read("measurements_by_village")
    assert collect_rows(saved_df) == [
        {"desa_kel": "Desa Satu", "measurements": 2, "sort_position": 1}
    ]


@pytest.mark.parametrize("tables", [["balita"], ["balita", "lokasi"]])
def test_snapshot_includes_only_requested_tables(spark, empty_dir, out_dir, tables):
    cli.main(["extract_snapshot", empty_dir, "--out-dir", out_dir, "--tables", *tables])
    assert (
        list(
            filter(
                Zone(spark, f"{out_dir}/raw", "csv").holds,
                ["balita", "lokasi", "pengukuran"],
            )
        )
        == tables
    )
