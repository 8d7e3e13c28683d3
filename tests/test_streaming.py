"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date
from shutil import copytree, ignore_patterns

import pytest

from growthmart.plans.loading.jobs import register_incremental_load
from growthmart.schemas import PRIMARY_KEY
from growthmart.sources.zone import Zone
from growthmart.streaming import jobs, sql
from tests.support.compare import (
    assert_same_table,
    collect_sorted_column,
    collect_rows,
    run_sql,
)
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

REFERENCE_QUERIES = {
    jobs.stream_register_dedup: sql.DISTINCT_REGISTER,
    jobs.stream_fact_append: sql.LIVE_FACTS,
    jobs.stream_village_prevalence: sql.VILLAGE_MONTH_RATES,
    jobs.stream_child_status: sql.WEIGHT_STATUS,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    spark, awkward_dir, out_dir, job
):
    with stop_at_commit(2):
        job(spark, awkward_dir, out_dir, files_per_batch=1)
    with stop_at_commit(1, once_marked=True):
        job(spark, awkward_dir, out_dir, files_per_batch=1)
    resumed_df = job(spark, awkward_dir, out_dir, files_per_batch=1)
    assert_same_table(
        resumed_df.toArrow(), run_sql(awkward_dir, REFERENCE_QUERIES[job])
    )
    assert len(Zone(spark, out_dir).commits()) == 3


def test_ingest_resumes_with_unique_ids_and_returns_source_weights_and_heights(
    spark, awkward_dir, out_dir
):
    with stop_at_commit(1, once_marked=True):
        jobs.stream_register_ingest(spark, awkward_dir, out_dir, files_per_batch=2)
    ingested = jobs.stream_register_ingest(
        spark, awkward_dir, out_dir, files_per_batch=2
    ).toArrow()
    assert_same_table(
        ingested.drop_columns(["berat", "tinggi"]),
        run_sql(awkward_dir, sql.INGESTED_DAYS),
    )

    def to_measurement_set(rows):
        return {
            repr(
                [
                    row["nik"],
                    row["tanggal_pengukuran"],
                    row["berat"] or 0,
                    row["tinggi"] or 0,
                ]
            )
            for row in rows
        }

    assert to_measurement_set(ingested.to_pylist()) <= to_measurement_set(
        read_rows(awkward_dir, "dataset")
    )
    for table, key in PRIMARY_KEY.items():
        ids = collect_sorted_column(Zone(spark, out_dir).read(table), key)
        assert len(ids) == len(set(ids))


def test_late_rows_and_corrections_update_child_status_between_runs(
    spark, tmp_path, out_dir
):
    def make_measurement(month, berat, received_day):
        dates = {
            "tanggal_pengukuran": date(2023, month, 5),
            "received_on": date(2023, 10, received_day),
        }
        return register_row("007", berat=berat, **dates)

    def run_status_stream():
        (row,) = collect_rows(jobs.stream_child_status(spark, data_dir, out_dir))
        return row["berat"], row["previous_berat"], row["gained"]

    data_dir = str(tmp_path / "in")
    (tmp_path / "in" / "dataset.parquet").mkdir(parents=True)
    assert jobs.stream_child_status(spark, data_dir, out_dir).isEmpty()
    append_table_file(data_dir, "dataset", [make_measurement(9, 9.0, received_day=10)])
    assert run_status_stream() == (9.0, None, None)
    append_table_file(
        data_dir,
        "dataset",
        [
            make_measurement(7, 8.0, received_day=11),
            make_measurement(9, 9.9, received_day=2),
        ],
        days_old=400,
    )
    assert run_status_stream() == (9.0, 8.0, True)
    append_table_file(
        data_dir,
        "dataset",
        [
            make_measurement(8, 8.5, received_day=12),
            make_measurement(9, 8.4, received_day=12),
        ],
    )
    assert run_status_stream() == (8.4, 8.5, False)
    assert run_status_stream() == (8.4, 8.5, False)


def test_stream_rejects_tables_copied_without_checkpoint(
    spark, awkward_dir, tmp_path, out_dir
):
    jobs.stream_fact_append(spark, awkward_dir, out_dir)
    copy_dir = copytree(out_dir, tmp_path / "copy", ignore=ignore_patterns("_streams"))
    with pytest.raises(FileNotFoundError, match="_streams/live_facts is missing"):
        jobs.stream_fact_append(spark, awkward_dir, str(copy_dir))


def test_fact_stream_processes_successive_incremental_loads(spark, tmp_path, out_dir):
    store_dir = str(tmp_path / "store")
    ids_per_run = []
    seed_tables = dict(
        lokasi=[location_row(1)], balita=[child(1)], pengukuran=[measurement_row(1)]
    )
    for month in (11, 12):
        batch = [register_row("0001", tanggal_pengukuran=date(2022, month, 5))]
        data_dir = write_tables(tmp_path / f"in {month}", dataset=batch, **seed_tables)
        with stop_at_commit(1):
            register_incremental_load(spark, data_dir, store_dir)
        register_incremental_load(spark, data_dir, store_dir)
        ids_per_run.append(
            collect_sorted_column(
                jobs.stream_fact_append(spark, store_dir, out_dir), "pengukuran_id"
            )
        )
    assert ids_per_run == [[1, 2], [1, 2, 3]]


def test_redelivered_file_does_not_duplicate_quarantined_rows(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in")
    for day in (1, 2):
        append_table_file(
            data_dir,
            "dataset",
            [register_row("1" * 17, received_on=date(2023, 10, day))],
        )
        jobs.stream_register_ingest(spark, data_dir, out_dir)
    assert Zone(spark, out_dir).read("quarantine").count() == 1


def test_batch_of_duplicates_rewrites_only_affected_partitions(
    spark, tmp_path, out_dir
):
    rows = [
        register_row("1", tanggal_pengukuran=day)
        for day in (None, date(2022, 9, 5), date(2022, 10, 5))
    ]
    data_dir = write_tables(tmp_path / "in", dataset=rows)
    files_before = set(
        jobs.stream_register_dedup(spark, data_dir, out_dir).inputFiles()
    )
    append_table_file(data_dir, "dataset", rows[:2])
    deduplicated_df = jobs.stream_register_dedup(spark, data_dir, out_dir)
    assert collect_sorted_column(deduplicated_df, "copies") == [1, 2, 2]
    assert [
        "2022-10-01" in file
        for file in files_before & set(deduplicated_df.inputFiles())
    ] == [True]
