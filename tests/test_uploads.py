"""Test the upload jobs against a reference implementation built on Python's csv module."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import date

from growthmart.functions.growth import BANDS
from growthmart.plans.uploads import jobs
from growthmart.plans.uploads.records import parse_records
from growthmart.schemas import READING_COLUMNS, REGISTER_SCHEMA, REGISTER_COLUMNS
from growthmart.sources.zone import Zone
from growthmart.streaming.jobs import stream_upload_import
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows
from tests.support.files import make_register_csv
from tests.support.stops import stop_at_commit
from tests.support.tables import append_table_file, read_rows, write_tables


def as_number(text):
    return (
        float(text)
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
        else None
    )


def as_date(text):
    try:
        return (
            date.fromisoformat(text[:10])
            if re.match(r"\d{4}-\d\d-\d\d( |\Z)", text)
            else None
        )
    except ValueError:
        return None


FIELD_PARSERS = {
    field.name: {"double": as_number, "date": as_date}.get(field.dataType.typeName())
    for field in REGISTER_SCHEMA
}


def records_in(file):
    """Return the file's CSV data records, or None if the register header is missing or invalid."""
    buffer = io.StringIO((file["content"] or "").removeprefix("\ufeff"), newline="")
    records = [record for record in csv.reader(buffer) if record]
    return records[1:] if records[:1] == [list(REGISTER_COLUMNS)] else None


def accepted_in(file):
    numbered_records = enumerate(records_in(file) or [], start=1)
    return {
        record_no: dict(zip(REGISTER_COLUMNS, record))
        for record_no, record in numbered_records
        if len(record) == 24 and record[0]
    }


def cast_record(record):
    return {
        name: FIELD_PARSERS[name](text) if FIELD_PARSERS[name] else text or None
        for name, text in record.items()
    }


def expected_imported_rows(files):
    return [
        {"file_id": file["file_id"], "record_no": record_no, **cast_record(record)}
        for file in files
        for record_no, record in accepted_in(file).items()
    ]


def test_import_casts_accepted_records_to_schema(setting):
    assert_same_rows(
        collect_rows(jobs.import_register_files(*setting)),
        expected_imported_rows(read_rows(setting[1], "register_files")),
    )


def test_file_report_accounts_for_every_record(setting):
    files = read_rows(setting[1], "register_files")
    expected = []
    for file in files:
        records, accepted = records_in(file), accepted_in(file).values()
        values_to_parse = [
            (text, FIELD_PARSERS[name])
            for record in accepted
            for name, text in record.items()
            if FIELD_PARSERS[name]
        ]
        same_content_ids = [
            other["file_id"]
            for other in files
            if other["content"] == file["content"] is not None
        ]
        expected.append(
            {
                "file_id": file["file_id"],
                "verdict": (
                    "missing"
                    if file["content"] is None
                    else "bad_header" if records is None else "read"
                ),
                "wrong_width": sum(len(record) != 24 for record in records or []),
                "no_nik": sum(
                    len(record) == 24 and not record[0] for record in records or []
                ),
                "accepted": len(accepted),
                "unreadable_values": sum(
                    text not in ("", "-") and parser(text) is None
                    for text, parser in values_to_parse
                ),
                "first_file_id": min(same_content_ids, default=None),
            }
        )
    assert_same_rows(collect_rows(jobs.register_files_report(*setting)), expected)


def test_inferred_type_matches_all_non_empty_values(setting):
    type_checks = {
        "empty": lambda text: False,
        "bigint": lambda text: re.fullmatch(r"[+-]?\d{1,18}", text),
        "double": lambda text: " " not in text and as_number(text) is not None,
        "date": lambda text: len(text) == 10 and as_date(text),
        "string": lambda text: True,
    }
    expected = []
    for file in filter(accepted_in, read_rows(setting[1], "register_files")):
        records = accepted_in(file).values()
        for name in REGISTER_COLUMNS:
            values = [record[name] for record in records if record[name]]
            inferred_type = next(
                type_name
                for type_name, check in type_checks.items()
                if all(map(check, values))
            )
            expected.append(
                dict(
                    file_id=file["file_id"],
                    column_name=name,
                    filled=len(values),
                    detected_type=inferred_type,
                )
            )
    assert_same_rows(collect_rows(jobs.detect_csv_types(*setting)), expected)


def test_uploaded_measurements_are_cast_and_cleaned(setting):
    expected = []
    for file in read_rows(setting[1], "register_files"):
        for record_no, record in accepted_in(file).items():
            measurement = cast_record(
                {
                    name: "" if record[name] == "-" else record[name]
                    for name in READING_COLUMNS
                }
            )
            for growth_index, bands in BANDS.items():
                z_score = measurement[f"zs_{growth_index}"]
                candidate_labels = [
                    label
                    for lower_bound, label in bands.items()
                    if z_score is not None and lower_bound <= z_score < 9999
                ]
                measurement[growth_index] = measurement[growth_index] or (
                    candidate_labels[-1] if candidate_labels else None
                )
            if (
                record["tanggal_pengukuran"] not in ("", "-")
                and measurement["berat"]
                and measurement["tinggi"]
            ):
                expected.append(
                    {
                        "file_id": file["file_id"],
                        "record_no": record_no,
                        "nik": record["nik"],
                        **measurement,
                    }
                )
    assert_same_rows(collect_rows(jobs.clean_uploaded_measurements(*setting)), expected)


def expected_centre_counts(files):
    niks_by_centre_month = defaultdict(list)
    for row in expected_imported_rows(
        {file["content"]: file for file in files}.values()
    ):
        measurement_date = row["tanggal_pengukuran"]
        niks_by_centre_month[
            row["pukesmas"], measurement_date and measurement_date.replace(day=1)
        ].append(row["nik"])
    return [
        {
            "pukesmas": centre,
            "month_start": month,
            "records": len(niks),
            "children": len(set(niks)),
        }
        for (centre, month), niks in niks_by_centre_month.items()
    ]


def test_stream_deduplicates_files_by_content(setting):
    assert_same_rows(
        collect_rows(stream_upload_import(*setting)),
        expected_centre_counts(read_rows(setting[1], "register_files")),
    )


def test_stream_deduplicates_files_across_batches_and_restarts(
    spark, awkward_dir, out_dir
):
    with stop_at_commit(2, once_marked=True):
        stream_upload_import(spark, awkward_dir, out_dir, files_per_batch=1)
    resumed_df = stream_upload_import(spark, awkward_dir, out_dir, files_per_batch=1)
    assert_same_rows(
        collect_rows(resumed_df),
        expected_centre_counts(read_rows(awkward_dir, "register_files")),
    )


def test_large_file_is_fully_imported_by_multiple_tasks(spark, tmp_path):
    content = make_register_csv(
        [
            {"nik": str(record_no), "nama": "two\nlines"}
            for record_no in range(1, 20_001)
        ]
    )
    data_dir = write_tables(
        tmp_path, register_files=[{"file_id": 1, "content": content}]
    )
    register_df = jobs.import_register_files(spark, data_dir)
    assert register_df.filter("nik = CAST(record_no AS string)").count() == 20_000
    assert len(register_df.inputFiles()) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_import_is_incremental_and_records_quarantine_reasons(spark, tmp_path, out_dir):
    partly_valid_csv = make_register_csv(
        [{"nik": "007"}, [], ["too", "short"], {"nama": "NO ID"}, {"nik": "008"}]
    )
    files = [
        {"file_id": 1, "content": partly_valid_csv},
        {"file_id": 2, "content": None},
        {"file_id": 3, "content": "a,b\n1,2"},
    ]
    data_dir = write_tables(tmp_path / "in", register_files=files)
    assert collect_sorted_column(
        jobs.import_register_files(spark, data_dir, out_dir), "record_no"
    ) == [1, 4]

    append_table_file(
        data_dir,
        "register_files",
        [{"file_id": 4, "content": make_register_csv([{"nik": "009"}])}],
    )
    assert collect_sorted_column(
        jobs.import_register_files(spark, data_dir, out_dir), "nik"
    ) == ["007", "008", "009"]
    assert sorted(
        map(tuple, Zone(spark, out_dir).read("upload_quarantine").collect())
    ) == [
        (1, 2, "wrong_width", "too,short"),
        (1, 3, "no_nik", ",NO ID" + "," * 22),
        (2, None, "missing", None),
        (3, None, "bad_header", "a,b\n1,2"),
    ]


def test_large_file_in_large_input_is_split_across_partitions(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr("growthmart.plans.uploads.records.LONG_FILE_BYTES", 10_000)
    monkeypatch.setattr("growthmart.operators.sizing.TASK_BYTES", 0)
    files = [
        {
            "file_id": num_records,
            "content": make_register_csv([{"nik": "1"}] * num_records),
        }
        for num_records in (3, 10_000)
    ]
    records_df = parse_records(
        Zone(cluster, write_tables(tmp_path, register_files=files)).read(
            "register_files"
        )
    )
    partition_sizes = collect_sorted_column(
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 10_003 and max(partition_sizes) < 5000
