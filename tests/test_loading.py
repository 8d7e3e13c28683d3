"""Test load guarantees beyond the returned rows: ID assignment, quarantine, constraint checks and restarts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from growthmart.plans.loading import jobs, register, sql
from growthmart.plans.loading.constraints import ConstraintError
from growthmart.schemas import PRIMARY_KEY
from growthmart.sources.zone import Zone
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_column,
    collect_rows,
    run_sql,
)
from tests.support.scans import scans_of
from tests.support.stops import stop_at_commit
from tests.support.tables import (
    child,
    append_table_file,
    location_row,
    measurement_row,
    read_rows,
    register_row,
    write_tables,
)

NOVEMBER = date(2022, 11, 5)

# Synthetic store and incoming batch. Some national IDs name the scenario that their row covers.
STORE = {
    "lokasi": [location_row(10)],
    "balita": [child(20, lokasi_id=10)],
    "pengukuran": [measurement_row(30, 20)],
}
INCOMING_ROWS = [
    register_row("0020", berat=9.1),
    register_row("0020", tanggal_pengukuran=NOVEMBER),
    register_row("0020", tanggal_pengukuran=NOVEMBER),
    register_row("0020", tanggal_pengukuran=None),
    register_row("new post", posyandu="MAWAR 2"),
    register_row("unnamed post", posyandu=None),
    register_row("two spellings", desa_kel="DESA TIGA", nama="DONI"),
    register_row(
        "two spellings", desa_kel="DESA TIGA", nama="DONY", tanggal_pengukuran=NOVEMBER
    ),
    register_row("1" * 17, jk="LK"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("loading"), dataset=INCOMING_ROWS, **STORE
    )


def read_stored_ids(spark, store_dir):
    return [
        collect_sorted_column(Zone(spark, store_dir).read(table), key)
        for table, key in PRIMARY_KEY.items()
    ]


def test_incremental_load_continues_id_sequence_and_quarantines_overlong_values(
    spark, data_dir, out_dir
):
    inserted_df = jobs.register_incremental_load(spark, data_dir, out_dir)
    assert collect_sorted_column(inserted_df, "nama") == [
        "DONI",
        "DONI",
        "DONY",
        "DONY",
        "SITI",
        "SITI",
    ]
    assert read_stored_ids(spark, out_dir) == [
        [10, 11],
        [20, 21, 22],
        list(range(30, 37)),
    ]
    store = Zone(spark, out_dir)
    assert collect_rows(
        store.read("pengukuran").filter("pengukuran_id = 30")
    ) == read_rows(data_dir, "pengukuran")
    assert collect_sorted_column(store.read("quarantine"), "reason") == [
        "nik is longer than 16; jk is longer than 1"
    ]


def test_first_load_is_atomic_and_idempotent(spark, data_dir, out_dir):
    with stop_at_commit(2):
        jobs.register_first_load(spark, data_dir, out_dir)
    assert read_stored_ids(spark, out_dir) == [[], [], []]
    first_run_rows, rerun_rows = (
        collect_rows(jobs.register_first_load(spark, data_dir, out_dir))
        for _ in range(2)
    )
    assert_same_rows(rerun_rows, first_run_rows)
    assert read_stored_ids(spark, out_dir) == [
        [1, 2, 3, 4],
        [1, 2, 3, 4],
        list(range(1, 9)),
    ]


def test_lossless_load_keeps_every_child_and_ignores_replayed_rows(
    spark, data_dir, tmp_path, out_dir
):
    summary_df = jobs.register_lossless_load(spark, data_dir, out_dir)
    assert {nik: counts for nik, *counts in summary_df.collect()} == {
        "0020": [1, 0, 2],
        "new post": [0, 1, 1],
        "unnamed post": [0, 1, 1],
        "two spellings": [0, 2, 4],
    }
    loaded_ids = read_stored_ids(spark, out_dir)
    replay_summary_df = jobs.register_lossless_load(spark, data_dir, out_dir)
    assert {row[1:] for row in replay_summary_df.collect()} == {(1, 0, 0), (2, 0, 0)}
    jobs.register_lossless_load(
        spark, write_tables(tmp_path / "resent", dataset=INCOMING_ROWS * 2), out_dir
    )
    assert read_stored_ids(spark, out_dir) == loaded_ids
    assert Zone(spark, out_dir).read("quarantine").count() == 1


def test_load_with_foreign_key_violation_is_not_committed(
    spark, data_dir, out_dir, monkeypatch
):
    original_new_children = register.new_children
    monkeypatch.setattr(
        register,
        "new_children",
        lambda *args: original_new_children(*args).withColumn(
            "lokasi_id", -col("lokasi_id")
        ),
    )
    with pytest.raises(
        ConstraintError, match="2 rows break foreign_key on balita.lokasi_id"
    ):
        jobs.load_new_children(spark, data_dir, out_dir)
    assert read_stored_ids(spark, out_dir) == [[10], [20], [30]]


def test_ids_are_contiguous_across_tasks(cluster, awkward_dir, out_dir):
    jobs.register_incremental_load(cluster, awkward_dir, out_dir)
    for before, after in zip(
        read_stored_ids(cluster, awkward_dir), read_stored_ids(cluster, out_dir)
    ):
        assert len(after) > len(before)
        assert after == before + list(
            range(before[-1] + 1, before[-1] + 1 + len(after) - len(before))
        )


def test_catch_up_resumes_at_first_uncommitted_month(spark, awkward_dir, out_dir):
    with stop_at_commit(2):
        jobs.register_monthly_catch_up(spark, awkward_dir, out_dir)
    assert collect_sorted_column(
        Zone(spark, out_dir).read("load_progress"), "load_month"
    ) == [date(2023, 10, 1)]
    progress_df = jobs.register_monthly_catch_up(spark, awkward_dir, out_dir)
    assert_same_table(
        progress_df.toArrow(), run_sql(awkward_dir, sql.MONTHLY_LOAD_PROGRESS)
    )
    assert len(Zone(spark, out_dir).commits()) == 2


@pytest.mark.parametrize("name", ["spark", "cluster"])
def test_catch_up_looks_up_existing_keys_once(request, name, tmp_path, out_dir):
    # The October measurement is stored twice, plus once under the ID that the next child will be assigned.
    existing_rows = [
        measurement_row(30, 20),
        measurement_row(31, 20),
        measurement_row(32, 21),
        measurement_row(33, None),
    ]
    existing_rows += [measurement_row(34, 20, tanggal_pengukuran=None)]
    known_child_rows = [
        register_row("0020", tanggal_pengukuran=day)
        for day in (date(2022, 10, 5), NOVEMBER, NOVEMBER, None)
    ]
    new_child_rows = [
        register_row("new"),
        register_row("new", tanggal_pengukuran=NOVEMBER),
        register_row("1" * 17),
    ]
    rows_by_month = {
        10: known_child_rows,
        11: known_child_rows + new_child_rows,
        12: [*new_child_rows, register_row(None)],
    }
    dataset = [
        row | {"received_on": date(2023, month, 1)}
        for month, rows in rows_by_month.items()
        for row in rows
    ]
    data_dir = write_tables(
        tmp_path / "in", dataset=dataset, **{**STORE, "pengukuran": existing_rows}
    )
    session = request.getfixturevalue(name)
    with scans_of("pengukuran.parquet") as measurement_scans, scans_of(
        "balita.parquet"
    ) as child_scans:
        progress = sorted(
            jobs.register_monthly_catch_up(session, data_dir, out_dir).collect()
        )
    assert [row[1:] for row in progress] == [
        (4, 0, 0, 0, 2),
        (7, 1, 0, 1, 2),
        (4, 1, 0, 1, 0),
    ]
    assert read_stored_ids(session, out_dir) == [
        [10],
        [20, 21, 22],
        list(range(30, 39)),
    ]
    assert collect_sorted_column(
        Zone(session, out_dir).read("quarantine"), "received_on"
    ) == [date(2023, 11, 1)]
    # One scan finds the max ID and one looks up the incoming keys. Unless broadcast, the children are also counted.
    assert (len(measurement_scans), len(child_scans)) == (
        2,
        2 if name == "spark" else 3,
    )


def test_late_arriving_row_in_completed_month_creates_no_duplicates(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path / "in", dataset=INCOMING_ROWS, **STORE)
    jobs.register_monthly_catch_up(spark, data_dir, out_dir)
    append_table_file(
        data_dir,
        "dataset",
        [register_row("0020", tanggal_pengukuran=date(2022, 12, 5))],
    )
    assert jobs.register_monthly_catch_up(spark, data_dir, out_dir).collect() == [
        (date(2023, 10, 1), 10, 1, 1, 2, 7)
    ]
    assert [
        Zone(spark, out_dir).read(table).count()
        for table in ("pengukuran", "quarantine")
    ] == [8, 1]


def test_upsert_rewrites_only_affected_partitions_and_preserves_id_sequence(
    spark, tmp_path, out_dir
):
    def load_batch(job, batch_name, *months, berat=9.0):
        rows = [
            register_row("0020", tanggal_pengukuran=date(2022, month, 5), berat=berat)
            for month in months
        ]
        job(spark, write_tables(tmp_path / batch_name, dataset=rows, **STORE), out_dir)

    store = Zone(spark, out_dir)
    load_batch(jobs.register_incremental_load, "first", 1, 2)
    files_before = set(store.read("pengukuran").inputFiles())
    load_batch(jobs.register_corrections_upsert, "correction", 1, 10, berat=9.5)
    assert [
        "2022-01-01" in file
        for file in files_before - set(store.read("pengukuran").inputFiles())
    ] == [True]
    load_batch(jobs.register_corrections_upsert, "again", 10, berat=9.7)
    load_batch(jobs.register_incremental_load, "later", 1, 3)
    rows = (
        store.read("pengukuran")
        .select(F.month("tanggal_pengukuran"), "berat")
        .collect()
    )
    assert sorted(rows) == [(1, 9.5), (2, 9.0), (3, 9.0), (10, 9.7)]
    assert read_stored_ids(spark, out_dir)[2] == [30, 31, 32, 33]


def test_incremental_load_prunes_partitions_to_incoming_months(
    spark, data_dir, tmp_path, out_dir, monkeypatch, capsys
):
    jobs.register_incremental_load(spark, data_dir, out_dir)
    original_unstored = register.unstored
    captured_dfs = []
    monkeypatch.setattr(
        register,
        "unstored",
        lambda *args: captured_dfs.append(args[1]) or original_unstored(*args),
    )
    jobs.register_incremental_load(
        spark, write_tables(tmp_path / "in", dataset=INCOMING_ROWS[1:2]), out_dir
    )
    assert [
        "2022-11-01" in file
        for file in captured_dfs[0].inputFiles()
        if "month_start=" in file
    ] == [True]
    captured_dfs[0].explain("formatted")
    assert (
        "GreaterThanOrEqual(tanggal_pengukuran,2022-11-01)" in capsys.readouterr().out
    )


def test_compaction_preserves_rows_and_merges_a_month_into_one_file(
    spark, data_dir, out_dir
):
    jobs.register_incremental_load(spark, data_dir, out_dir)
    store = Zone(spark, out_dir)
    rows_before = collect_rows(store.read("pengukuran"))
    monthly_counts_df = jobs.store_compaction(spark, data_dir, out_dir).select(
        "month_start", "measurements"
    )
    assert dict(monthly_counts_df.collect()) == {
        None: 1,
        date(2022, 10, 1): 3,
        date(2022, 11, 1): 3,
    }
    assert_same_rows(collect_rows(store.read("pengukuran")), rows_before)
    assert len(store.read("pengukuran", ["2022-10-01"]).inputFiles()) == 1


def test_upsert_preserves_ids_and_is_idempotent(spark, tmp_path, out_dir):
    existing_rows = [measurement_row(30, 20), measurement_row(35, None, berat=7.0)]
    data_dir = write_tables(
        tmp_path / "in", dataset=INCOMING_ROWS, **{**STORE, "pengukuran": existing_rows}
    )

    def read_weights():
        return sorted(
            map(
                tuple,
                Zone(spark, out_dir)
                .read("pengukuran")
                .select("pengukuran_id", "berat")
                .collect(),
            )
        )

    with stop_at_commit(1):
        jobs.register_corrections_upsert(spark, data_dir, out_dir)
    assert read_weights() == [(30, 9.0), (35, 7.0)]
    assert collect_sorted_column(
        jobs.register_corrections_upsert(spark, data_dir, out_dir), "change_kind"
    ) == ["insert", "update"]
    assert jobs.register_corrections_upsert(spark, data_dir, out_dir).isEmpty()
    assert read_weights() == [(30, 9.1), (35, 7.0), (36, 9.0)]


def test_rejected_rows_are_written_with_all_columns(spark, data_dir, out_dir):
    jobs.register_load_outcomes(spark, data_dir, out_dir)
    outcomes = {
        "new post": "unknown_post",
        "unnamed post": "null_location",
        "1" * 17: "too_long",
    }
    rejected_rows = [
        row for row in read_rows(data_dir, "dataset") if row["nik"] in outcomes
    ]
    expected = [{**row, "outcome": outcomes[row["nik"]]} for row in rejected_rows]
    assert_same_rows(collect_rows(Zone(spark, out_dir).read("lost_rows")), expected)


def test_constraint_audit_counts_key_violations(spark, tmp_path):
    invalid_dir = write_tables(
        tmp_path,
        dataset=[register_row(None), register_row("1", nama="é" * 50)],
        lokasi=[location_row(1), location_row(1), location_row(None)],
        balita=[
            child(1),
            child(2, nik="0001", lokasi_id=9),
            child(3, nik=None, lokasi_id=None),
            child(4, nik=None),
        ],
    )
    audit_df = jobs.constraint_audit(spark, invalid_dir)
    assert sorted(map(tuple, audit_df.filter("violations > 0").collect())) == [
        ("balita", "lokasi_id", "foreign_key", 1, True),
        ("balita", "nik", "duplicate", 2, False),
        ("dataset", "nik", "not_null", 1, True),
        ("lokasi", "lokasi_id", "primary_key", 3, True),
    ]
