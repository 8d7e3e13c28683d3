"""Streaming entry points that process the files added to ``data_dir`` since their last run, then return.

Rerun a job with the same ``out_dir`` to resume after an interruption or to pick up new files. Without an
``out_dir`` the job is a trial run in scratch space. ``files_per_batch`` limits the size of a micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from growthmart.functions.growth import is_valid_measurement
from growthmart.plans.facts import join_children, read_locations
from growthmart.plans.loading.register import (
    LOSSLESS_RULES,
    append_register,
    highest_id,
)
from growthmart.plans.refresh.cleaning import clean_measurements
from growthmart.plans.refresh.star import build_labelled_facts
from growthmart.plans.uploads import records
from growthmart.plans.uploads.reports import count_records_by_centre
from growthmart.schemas import SCORE_COLUMNS, MEASUREMENT_DATE
from growthmart.sources.months import collect_months
from growthmart.sources.updatable import KeyedTable
from growthmart.sources.zone import Commit, Zone
from growthmart.streaming import updates
from growthmart.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    read_table_stream,
)


def stream_register_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest register rows into the store as they arrive, ignoring replays and without dropping any child.

    A new ``out_dir`` starts as a shallow clone of the store in ``data_dir``. Returns each national ID
    and date that has gained a measurement relative to that baseline.
    """
    source = Zone(spark, data_dir)
    baseline_children_df = source.read("balita")
    baseline_measurements_df = source.read("pengukuran")
    baseline_max_id = highest_id(source, "pengukuran")
    store = Zone(spark, out_dir).start_from(source)
    stream_df = read_table_stream(spark, data_dir, "dataset", files_per_batch)
    process_available_batches(
        stream_df,
        store,
        "register_ingest",
        partial(append_register, rules=LOSSLESS_RULES),
    )

    measurements_df = store.read("pengukuran")
    new_measurements_df = measurements_df.filter(
        measurements_df.pengukuran_id > baseline_max_id
    )
    return updates.find_new_measurement_days(
        new_measurements_df,
        store.read("balita"),
        baseline_measurements_df,
        baseline_children_df,
    )


def stream_upload_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Import CSV uploads as they arrive, deduplicated by content, and return record counts per health centre."""
    target = Zone(spark, out_dir)

    def import_new_files(commit: Commit, files_df: DataFrame) -> None:
        seen_contents_df = (
            target.read("seen_contents") if target.holds("seen_contents") else None
        )
        commit.append(
            "seen_contents", updates.deduplicate_uploads(files_df, seen_contents_df)
        )
        records.append_files(
            commit, files_df.join(commit.added("seen_contents"), "file_id", "left_semi")
        )

    process_available_batches(
        read_table_stream(spark, data_dir, "register_files", files_per_batch),
        target,
        "upload_import",
        import_new_files,
    )
    return count_records_by_centre(target.read(records.REGISTER_TABLE))


def stream_register_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate register rows across deliveries, tracking when and how often each was received.

    Duplicates share a measurement date, so a batch is merged into only the affected month partitions.
    """
    target = Zone(spark, out_dir)
    table = "distinct_register"

    def merge_duplicates(commit: Commit, batch_df: DataFrame) -> None:
        months = collect_months(batch_df)
        existing_df = target.read(table, months) if target.holds(table) else None
        commit.amend(table, updates.count_duplicates(batch_df, existing_df), months)

    process_available_batches(
        read_table_stream(spark, data_dir, "dataset", files_per_batch),
        target,
        table,
        merge_duplicates,
    )
    return target.read(table)


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean measurements as they arrive and append them to ``live_facts``, ahead of the daily refresh."""
    children_df = Zone(spark, data_dir).read("balita")
    target = Zone(spark, out_dir)

    def append_facts(commit: Commit, measurements_df: DataFrame) -> None:
        commit.append("live_facts", build_labelled_facts(measurements_df, children_df))

    stream_df = clean_measurements(
        read_table_stream(spark, data_dir, "pengukuran", files_per_batch)
    )
    process_available_batches(
        stream_df.drop("usia_saat_ukur", "berat", "tinggi"),
        target,
        "live_facts",
        append_facts,
    )
    return target.read("live_facts")


def stream_village_prevalence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each village's monthly rates and target alerts. Late data updates the month it was measured in."""
    source = Zone(spark, data_dir)
    children_df = source.read("balita")
    locations_df = read_locations(source)
    table = KeyedTable(
        Zone(spark, out_dir), "village_prevalence", updates.VILLAGE_RATE_KEY
    )

    def upsert_rates(commit: Commit, measurements_df: DataFrame) -> None:
        facts_df = join_children(measurements_df, children_df, "lokasi_id")
        table.upsert(
            commit,
            updates.compute_village_rates(
                facts_df, locations_df, table.read() if table.exists() else None
            ),
        )

    stream_df = clean_measurements(
        read_table_stream(spark, data_dir, "pengukuran", files_per_batch)
    )
    process_available_batches(
        stream_df.select(
            "pengukuran_id", "balita_id", MEASUREMENT_DATE, *SCORE_COLUMNS
        ),
        table.zone,
        table.name,
        upsert_rates,
    )
    return table.read()


def stream_child_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each child's latest and previous weight, handling late-arriving rows and corrections."""
    table = KeyedTable(Zone(spark, out_dir), "child_status", ["nik"])

    def upsert_child_status(commit: Commit, batch_df: DataFrame) -> None:
        table.upsert(
            commit,
            updates.get_latest_weighings(
                batch_df, table.read() if table.exists() else None
            ),
        )

    stream_df = read_table_stream(spark, data_dir, "dataset", files_per_batch).filter(
        is_valid_measurement()
    )
    process_available_batches(
        stream_df.select("nik", MEASUREMENT_DATE, "received_on", "berat", "tinggi"),
        table.zone,
        table.name,
        upsert_child_status,
    )
    return updates.compute_weight_status(table.read())
