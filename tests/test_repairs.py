"""Tests for the deduplication and date recovery jobs on a synthetic store."""

from __future__ import annotations

from datetime import date

from growthmart.plans.quality import jobs, sql
from growthmart.sources.zone import Zone
from tests.support.compare import assert_same_table, run_sql
from tests.support.shuffles import shuffles_of_writes
from tests.support.stops import stop_at_commit
from tests.support.tables import child, measurement_row, write_tables


def read_column_mapping(store, table, key_col, value_col):
    rows = store.read(table).select(key_col, value_col).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_repair_deduplicates_children_and_their_measurements(spark, tmp_path, out_dir):
    child_id_by_measurement = {10: 2, 11: 1, 12: 3, 13: None, 14: None, 15: 99, 16: 99}
    measurements = [
        measurement_row(i, child_id, zs_tb_u=float("nan"))
        for i, child_id in child_id_by_measurement.items()
    ]
    children = [child(1), child(2, nik="0001"), child(3)]
    data_dir = write_tables(
        tmp_path / "in",
        balita=children,
        pengukuran=[*measurements, measurement_row(17, 2)],
    )
    store = Zone(spark, out_dir)

    with stop_at_commit(1):
        jobs.store_duplicate_repair(spark, data_dir, out_dir)
    assert (store.read("balita").count(), store.read("pengukuran").count()) == (3, 8)
    for expected_copies in (2, 1):
        assert (
            min(jobs.store_duplicate_repair(spark, data_dir, out_dir).collect()).copies
            == expected_copies
        )
        remaining = read_column_mapping(
            store, "pengukuran", "pengukuran_id", "balita_id"
        )
        assert remaining == {10: 1, 12: 3, 13: None, 14: None, 15: 99, 16: 99, 17: 1}
        assert read_column_mapping(store, "balita", "balita_id", "nik") == {
            1: "0001",
            3: "0003",
        }
        assert read_column_mapping(
            store, "removed_children", "balita_id", "replaced_by"
        ) == {2: 1}
        assert read_column_mapping(
            store, "removed_measurements", "pengukuran_id", "replaced_by"
        ) == {11: 10}


def test_child_table_above_broadcast_threshold_adds_no_measurement_shuffle(
    spark, tmp_path
):
    """One shuffle groups the duplicates, and one partitions the remaining rows by month."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    children = [*map(child, range(1, 5000)), child(5000, nik="0001")]
    measurements = [
        measurement_row(i, child_id)
        for i, child_id in enumerate([1, 2, 5000, 7000, 7000])
    ]
    with shuffles_of_writes() as shuffles:
        repaired_df = jobs.store_duplicate_repair(
            session, write_tables(tmp_path, balita=children, pengukuran=measurements)
        )
    assert sum("berat" in columns for columns in shuffles) == 2
    actual = sorted(
        repaired_df.select("pengukuran_id", "balita_id", "copies").collect()
    )
    assert actual == [(0, 1, 2), (1, 2, 1), (3, 7000, 1), (4, 7000, 1)]


def test_duplicates_on_skewed_date_are_removed_and_logged_with_original_child_id(
    cluster, tmp_path, out_dir
):
    scores = [None, float("nan"), 1.5]
    measurements = [
        measurement_row(i, 1 + i % 2, zs_tb_u=scores[i % 3]) for i in range(900)
    ]
    measurements += [measurement_row(i, 99) for i in range(900, 1300)] + [
        measurement_row(1300, 3),
        measurement_row(1301, 3),
    ]
    children = [child(1), child(2, nik="0001"), child(3)]
    data_dir = write_tables(
        tmp_path / "in", files=3, balita=children, pengukuran=measurements
    )
    repaired_df = jobs.store_duplicate_repair(cluster, data_dir, out_dir)
    assert_same_table(
        repaired_df.toArrow(), run_sql(data_dir, sql.REPAIRED_MEASUREMENTS)
    )
    removed_df = (
        Zone(cluster, out_dir)
        .read("removed_measurements")
        .select("pengukuran_id", "balita_id", "replaced_by")
    )
    assert sorted(removed_df.collect()) == [
        *[(i, 1 + i % 2, i % 3) for i in range(3, 900)],
        (1301, 3, 1300),
    ]


def test_recorded_ages_fill_missing_dates_and_flag_conflicts(spark, tmp_path, out_dir):
    """A year rounds up to 366 days and a month to 31. The third child's two recorded ages conflict."""
    one_year = "1 Tahun - 0 Bulan - 0 Hari"
    one_month = "0 Tahun - 1 Bulan - 0 Hari"
    jan_2 = date(2022, 1, 2)
    rows = [
        (1, one_year, jan_2),
        (1, one_month, None),
        (2, one_year, jan_2),
        (3, one_year, jan_2),
        (3, one_month, jan_2),
    ]
    measurements = [
        measurement_row(i, child_id, usia_saat_ukur=age, tanggal_pengukuran=day)
        for i, (child_id, age, day) in enumerate(rows)
    ]
    children = [child(1), child(2, tgl_lahir=date(2020, 1, 1)), child(3)]
    data_dir = write_tables(tmp_path / "in", balita=children, pengukuran=measurements)
    store = Zone(spark, out_dir)

    birth_date = date(2021, 1, 1)
    measurement_date = date(2021, 2, 1)
    conflict = (2, None, "birth_disputed", birth_date)
    for findings in (
        {
            (1, None, "birth_filled", birth_date),
            (1, 1, "weighing_dated", measurement_date),
            conflict,
        },
        {conflict},
    ):
        assert (
            set(jobs.store_date_recovery(spark, data_dir, out_dir).collect())
            == findings
        )
        assert read_column_mapping(store, "balita", "balita_id", "tgl_lahir") == {
            1: birth_date,
            2: date(2020, 1, 1),
            3: None,
        }
        dates_by_id = read_column_mapping(
            store, "pengukuran", "pengukuran_id", "tanggal_pengukuran"
        )
        assert dates_by_id == dict.fromkeys(range(5), jan_2) | {1: measurement_date}
