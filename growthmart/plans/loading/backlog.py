"""Backfill a backlog of register batches, one calendar month of arrivals at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from growthmart.functions.periods import date_literal, month_start
from growthmart.operators.sizing import fits_broadcast
from growthmart.plans.loading.constraints import within_length_limits
from growthmart.plans.loading.register import (
    append_register,
    fingerprint,
    fan_out_to_children,
    get_max_ids,
    row_digest,
    filter_new_rows,
)
from growthmart.schemas import CHILD_DAY_KEY, NIK_DAY_KEY, STORE_TABLES
from growthmart.session import run_concurrently
from growthmart.sources.months import collect_months
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Zone

PROGRESS_TABLE = "load_progress"
LOADED_TABLE = "loaded_rows"
_INSERT_COUNT_COLUMNS = ("locations_added", "children_added", "measurements_added")


def backfill(register: DataFrame, store: Zone) -> DataFrame:
    """Incrementally load each ``received_on`` month in order, and return one row of metrics per month.

    A month's data and progress record are committed atomically, so a restart resumes at the first month
    without a record. Loaded rows are also tracked: if a completed month receives more rows, only those
    are loaded, and its insert counts are summed across loads. Only the list of months is collected.
    """
    # Partition once up front, so reading a month or its few quarantined rows doesn't need a full scan.
    partition_columns = {
        "load_month": month_start("received_on"),
        "fits": within_length_limits(),
    }
    arrivals = stage(
        register.withColumns(partition_columns), partition_by=list(partition_columns)
    )
    months = arrivals.groupBy("load_month").agg(
        count("*").alias("rows_read"),
        count_if(~col("fits")).alias("rows_set_aside"),
        fingerprint().alias("delivery"),
    )
    months = months.withColumn(
        "delivery", concat_ws("-", col("load_month").cast("string"), "delivery")
    )
    backlog = sorted(months.collect())
    if not backlog:
        return months.drop("delivery").withColumns(
            dict.fromkeys(_INSERT_COUNT_COLUMNS, lit(0).cast("bigint"))
        )
    if pending_months := [
        month for month in backlog if store.find(month.delivery) is None
    ]:
        _load_months(arrivals, store, pending_months)
    month_totals = {
        name: F.sum(name).over(Window.partitionBy("load_month"))
        for name in _INSERT_COUNT_COLUMNS
    }
    progress = store.read(PROGRESS_TABLE).withColumns(month_totals)
    return progress.filter(
        col("delivery").isin([month.delivery for month in backlog])
    ).drop("delivery")


@staging_scope()
def _load_months(arrivals: DataFrame, store: Zone, waiting: Sequence[Row]) -> None:
    """Load the pending months in order, looking up pre-existing child and measurement keys once for all of them."""
    snapshot = store.snapshot()
    last_ids, commit_count = get_max_ids(snapshot), len(snapshot.commits())
    if len(waiting) == 1:
        _load_month(arrivals, store, waiting[0], last_ids, {})
        return
    measurement_months = [
        collect_months(arrivals.filter(_in_load_months(month))) for month in waiting
    ]
    existing = snapshot.read("balita"), snapshot.read(
        "pengukuran", set().union(*measurement_months)
    )
    child_keys, day_keys = _stage_existing_keys(
        arrivals.filter(_in_load_months(*waiting)), *existing, last_ids["balita"]
    )
    for month, months in zip(waiting, measurement_months):
        keys = {
            "balita": _get_existing_keys_for_month(
                month, child_keys, store.appended("balita", commit_count)
            ),
            "pengukuran": _get_existing_keys_for_month(
                month, day_keys, store.appended("pengukuran", commit_count, months)
            ),
        }
        insert_counts = _load_month(arrivals, store, month, last_ids, keys)
        last_ids = {
            table: last_ids[table] + insert_counts[table] for table in STORE_TABLES
        }


def _stage_existing_keys(
    arrivals: DataFrame, children: DataFrame, measurements: DataFrame, max_child_id: int
) -> list[DataFrame]:
    """Stage the existing child keys and child-day keys that match each ``load_month``'s incoming rows.

    Keys with a child id above ``max_child_id`` are kept under a null month, since any new child may get that id.
    """
    incoming_keys = stage(
        fan_out_to_children(
            arrivals.select("load_month", *NIK_DAY_KEY).distinct(), children
        )
    )
    existing_keys = measurements.select(*CHILD_DAY_KEY).dropna()
    if not fits_broadcast(incoming_keys.drop("nik")):
        # Deduplicate on the map side, so a hot child-day key doesn't skew the shuffle join.
        existing_keys = existing_keys.distinct()
    day_keys = (
        existing_keys.join(incoming_keys.drop("nik"), list(CHILD_DAY_KEY), "left")
        .filter(isnotnull("load_month") | (col("balita_id") > max_child_id))
        .hint("rebalance", "load_month")
    )
    child_keys = incoming_keys.select("load_month", "nik", "balita_id").distinct()
    return run_concurrently(
        arrivals.sparkSession,
        *[partial(stage, keys, "load_month") for keys in (child_keys, day_keys)],
    )


def _get_existing_keys_for_month(
    month: Row, initial_keys: DataFrame, appended: DataFrame
) -> DataFrame:
    """Union the month's ``initial_keys``, staged when the backfill started, with the keys appended since."""
    month_keys = initial_keys.filter(
        _in_load_months(month) | isnull("load_month")
    ).drop("load_month")
    return month_keys.unionByName(appended.select(month_keys.columns))


def _in_load_months(*months: Row) -> Column:
    return col("load_month").isin([date_literal(month.load_month) for month in months])


@staging_scope()
def _load_month(
    arrivals: DataFrame,
    store: Zone,
    month: Row,
    last_ids: Mapping[str, int],
    stored_keys: Mapping[str, DataFrame],
) -> dict[str, int]:
    batch = arrivals.filter(_in_load_months(month)).drop("load_month")
    if prior_commits := [
        commit
        for commit in store.commits()
        if commit.label.startswith(f"{month.load_month}-")
    ]:
        loaded_digests = store.read_folders(
            LOADED_TABLE,
            [commit.folder(LOADED_TABLE, "append") for commit in prior_commits],
        )
        batch = stage(filter_new_rows(batch, loaded_digests))
    batch, overlong = batch.drop("fits"), batch.filter(~col("fits")).drop("fits")
    with store.begin(month.delivery) as commit:
        insert_counts, _ = run_concurrently(
            store.spark,
            partial(
                append_register,
                commit,
                batch,
                last_ids=last_ids,
                stored_keys=stored_keys,
                overlong=overlong,
            ),
            partial(
                commit.append, LOADED_TABLE, batch.select(row_digest().alias("digest"))
            ),
        )
        metrics = {"rows_read": month.rows_read, "rows_set_aside": month.rows_set_aside}
        metrics |= {
            name: insert_counts[table]
            for name, table in zip(_INSERT_COUNT_COLUMNS, STORE_TABLES)
        }
        progress_record = store.spark.range(0, 1, 1, 1).select(
            lit(month.delivery).alias("delivery"),
            date_literal(month.load_month).alias("load_month"),
            *[lit(value).cast("bigint").alias(name) for name, value in metrics.items()],
        )
        commit.append(PROGRESS_TABLE, progress_record)
    return insert_counts
