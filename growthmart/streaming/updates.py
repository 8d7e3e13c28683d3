"""Incremental updates applied to the streaming tables for each micro-batch.

Each update first reduces its batch with map-side aggregation and then merges it with the stored rows
for the affected keys. A keyed state function would instead send all of a hot key's rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from growthmart.functions.numeric import percent
from growthmart.functions.periods import month_start
from growthmart.operators.joins import join_on_keys
from growthmart.plans.facts import join_children
from growthmart.plans.quality.duplicates import find_children_with_shared_nik
from growthmart.plans.tallies import unpivot_indicators, excess, aggregate_by_location
from growthmart.plans.uploads.records import content_hash
from growthmart.schemas import MONTH, NIK_DAY_KEY, REGISTER_COLUMNS, MEASUREMENT_DATE

VILLAGE_RATE_KEY = ("desa_kel", MONTH, "indicator")


def count_duplicates(register: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return each distinct register row's count and first and last received dates, merged with ``stored``."""
    received = col("received_on")
    rows = register.withColumns(
        {"first_received": received, "last_received": received, "copies": lit(1)}
    )
    rows = rows if stored is None else rows.drop("received_on").unionByName(stored)
    return rows.groupBy(*REGISTER_COLUMNS).agg(
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("copies").alias("copies"),
    )


def compute_village_rates(
    facts: DataFrame, locations: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Return the updated counts, rate and alert flag for each village, month and indicator in ``facts``."""
    key = VILLAGE_RATE_KEY
    monthly_counts = aggregate_by_location(
        facts, locations, ["desa_kel"], month_start=month_start()
    )
    totals = unpivot_indicators(monthly_counts, "desa_kel", MONTH)
    if stored is not None:
        stored_totals = stored.select(*key, struct("cases", "measured").alias("so_far"))
        totals = join_on_keys(
            totals, stored_totals, key, "left", null_safe=True
        ).withColumns(
            {
                name: col(name) + zeroifnull(f"so_far.{name}")
                for name in ("cases", "measured")
            }
        )
    rate = percent(col("cases"), col("measured"))
    return totals.select(
        *key,
        "cases",
        "measured",
        rate.alias("rate"),
        (excess() > 0).alias("off_target"),
    )


def get_latest_weighings(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return ``(nik, last, previous)``: the current readings for the latest two days per national ID in ``batch``.

    Only two days need to be stored: an earlier day can never become one of the latest two, and each
    reading keeps its ``received_on`` so that later corrections can be compared with it.
    """
    readings = batch.select(
        "nik",
        struct(MEASUREMENT_DATE, "received_on", "berat", "tinggi").alias("reading"),
    )
    if stored is not None:
        affected = stored.join(batch.select("nik").distinct(), "nik", "left_semi")
        stored_readings = affected.select(
            "nik", explode(array("last", "previous")).alias("reading")
        ).dropna()
        readings = readings.unionByName(stored_readings)
    recency = row_number().over(Window.partitionBy("nik").orderBy(desc("day")))
    return (
        readings.groupBy("nik", col(f"reading.{MEASUREMENT_DATE}").alias("day"))
        .agg(F.max("reading").alias("reading"))
        .withColumn("recency", recency)
        .filter(col("recency") <= 2)
        .groupBy("nik")
        .agg(
            F.max("reading").alias("last"),
            F.max(when(col("recency") == 2, col("reading"))).alias("previous"),
        )
    )


def compute_weight_status(weighings: DataFrame) -> DataFrame:
    """Flatten the output of `get_latest_weighings` and flag whether each child gained weight."""
    return weighings.select(
        "nik",
        col(f"last.{MEASUREMENT_DATE}").alias("last_date"),
        "last.berat",
        "last.tinggi",
        col(f"previous.{MEASUREMENT_DATE}").alias("previous_date"),
        col("previous.berat").alias("previous_berat"),
        (col("last.berat") > col("previous.berat")).alias("gained"),
    )


def deduplicate_uploads(files: DataFrame, seen_digests: DataFrame | None) -> DataFrame:
    """Return ``(digest, file_id)`` for the first file per unseen digest and for every file without content.

    Only digests are shuffled, so even a million uploads of one file add only their hashes to the shuffle.
    """
    hashed = files.select(content_hash().alias("digest"), "file_id")
    empty_file_id = when(col("digest").isNull(), col("file_id"))
    deduped = (
        hashed.groupBy("digest", empty_file_id)
        .agg(F.min("file_id").alias("file_id"))
        .select(hashed.columns)
    )
    return (
        deduped
        if seen_digests is None
        else deduped.join(seen_digests, "digest", "left_anti")
    )


def find_new_measurement_days(
    new_measurements: DataFrame,
    children: DataFrame,
    prior_measurements: DataFrame,
    prior_children: DataFrame,
) -> DataFrame:
    """Return one row per national ID and day in ``new_measurements`` that has no prior measurement.

    A load only inserts days that are new for a child, so only IDs shared by several children need checking.
    """
    sizes = F.max(struct("berat", "tinggi")).alias("sizes")
    candidate_days = (
        join_children(new_measurements, children, "nik")
        .groupBy(*NIK_DAY_KEY)
        .agg(sizes)
    )
    prior_days = (
        join_children(
            prior_measurements, find_children_with_shared_nik(prior_children), "nik"
        )
        .select(*NIK_DAY_KEY)
        .distinct()
    )
    known_niks = prior_children.select("nik", lit(True).alias("was_known")).distinct()
    return (
        join_on_keys(
            candidate_days, prior_days, NIK_DAY_KEY, "left_anti", null_safe=True
        )
        .join(known_niks, "nik", "left")
        .select(*NIK_DAY_KEY, isnull("was_known").alias("new_child"), "sizes.*")
    )
