"""Entry points that load the register (the table ``dataset`` in ``data_dir``) into the store.

``out_dir`` is the target store. A new store starts as a working copy of the store tables in
``data_dir``, which are never modified; an existing store is updated. It can be the ``data_dir`` of any
other job. Without an ``out_dir`` the job is a dry run in scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, zeroifnull

from growthmart.functions.periods import month_start
from growthmart.operators.joins import skew_aware_join
from growthmart.plans.loading import backlog, constraints, corrections, outcomes
from growthmart.plans.loading.register import LOSSLESS_RULES, load_register
from growthmart.schemas import CHILD_COLUMNS, LEVELS, MONTH, STORE_TABLES
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Zone


def register_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the three store tables and populate them from the register.

    Returns every child with its health post and measurement count.
    """
    store = Zone(spark, out_dir)
    store.create_missing(*STORE_TABLES)
    load_register(Zone(spark, data_dir).read("dataset"), store)
    measurement_counts = store.read("pengukuran").groupBy("balita_id").count()
    children = _join_location_levels(store.read("balita"), store.read("lokasi"))
    return children.join(measurement_counts, "balita_id", "left").select(
        *children.columns, zeroifnull("count").alias("measurements")
    )


def register_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the register's new locations, children and measurements to the store.

    The load is insert-only, so corrections to an existing child and day are ignored. Returns the
    appended measurements, each with its child's national ID and name.
    """
    register, store = _open_register_and_store(spark, data_dir, out_dir)
    added = load_register(register, store).added("pengukuran")
    child_names = store.read("balita").select("balita_id", "nik", "nama")
    enriched = skew_aware_join(
        added, child_names, ["balita_id"], spread_by=["pengukuran_id"], unique=True
    )
    return enriched.select(
        "pengukuran_id",
        *child_names.columns,
        *added.drop("pengukuran_id", "balita_id").columns,
    )


def load_new_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append and return the health posts of villages that are not yet in the store."""
    return load_register(
        *_open_register_and_store(spark, data_dir, out_dir), through="lokasi"
    ).added("lokasi")


def load_new_children(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new locations, then new children, and return those children with their health posts."""
    register, store = _open_register_and_store(spark, data_dir, out_dir)
    added = load_register(register, store, through="balita").added("balita")
    return _join_location_levels(added, store.read("lokasi"))


def register_lossless_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the register idempotently, keeping children whose health post is new or has null location levels.

    Returns, per national ID, the prior child count and the number of children and measurements added.
    A replay reports zero additions.
    """
    register, store = _open_register_and_store(spark, data_dir, out_dir)
    prior_commits = {commit.name for commit in store.commits()}
    load_commit = load_register(register, store, LOSSLESS_RULES)
    children, measurements = (
        load_commit.added(table).filter(lit(load_commit.name not in prior_commits))
        for table in STORE_TABLES[1:]
    )
    counts_by_nik = (
        store.read("balita")
        .join(
            children.select("balita_id", lit(True).alias("is_new")), "balita_id", "left"
        )
        .join(measurements.groupBy("balita_id").count(), "balita_id", "left")
        .groupBy("nik")
        .agg(
            count_if(isnull("is_new")).alias("children_before"),
            count("is_new").alias("children_added"),
            F.sum(zeroifnull("count")).alias("measurements_added"),
        )
    )
    return counts_by_nik.join(
        register.filter(constraints.within_length_limits()).select("nik").distinct(),
        "nik",
    )


def register_monthly_catch_up(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the register month by month, resuming after an interruption, and return each month's metrics."""
    return backlog.backfill(*_open_register_and_store(spark, data_dir, out_dir))


def register_corrections_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest reading per child and day, applying corrections that an insert-only load would ignore.

    Returns the changes, which are also appended to the table ``measurement_changes`` in the same commit.
    """
    register, store = _open_register_and_store(spark, data_dir, out_dir)
    with staging_scope(), store.begin("corrections") as commit:
        commit.append("measurement_changes", corrections.find_changes(register, store))
        corrections.apply_changes(commit, commit.added("measurement_changes"))
    return commit.added("measurement_changes")


def store_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the stored measurements into one folder per month, so loads and reports can prune partitions.

    Run it once on an imported store, and again when many small loads have accumulated. The data is unchanged.
    Returns the measurement count and minimum and maximum id per month, with undated rows under a null month.
    """
    store = Zone(spark, out_dir).start_from(Zone(spark, data_dir))
    with store.begin("compaction") as commit:
        commit.replace_by_month("pengukuran", store.read("pengukuran"))
    return (
        store.read("pengukuran")
        .groupBy(month_start().alias(MONTH))
        .agg(
            count("*").alias("measurements"),
            F.min("pengukuran_id").alias("first_id"),
            F.max("pengukuran_id").alias("last_id"),
        )
    )


def register_load_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count register rows by load outcome: loaded, already stored, too long, or without a matching location.

    Nothing is loaded. Rows that would be rejected are written in full to ``lost_rows``.
    """
    source = Zone(spark, data_dir)
    register = source.read("dataset")
    children = source.read("balita")
    unmatched_niks = stage(
        outcomes.find_unmatched_niks(register, source.read("lokasi"), children)
    )
    Zone(spark, out_dir).replace(
        "lost_rows", outcomes.lost_rows(register, unmatched_niks)
    )
    return outcomes.count_outcomes(
        register, unmatched_niks, children, source.read("pengukuran")
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the store's keys and the register's text lengths before a load, returning one row per rule."""
    source = Zone(spark, data_dir)
    return constraints.audit_constraints(
        source.read("dataset"), {table: source.read(table) for table in STORE_TABLES}
    )


def _open_register_and_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, Zone]:
    """Return the register in ``data_dir`` and the target store."""
    source = Zone(spark, data_dir)
    return source.read("dataset"), Zone(spark, out_dir).start_from(source)


def _join_location_levels(children: DataFrame, locations: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        children, locations, ["lokasi_id"], spread_by=["balita_id"], unique=True
    )
    return joined.select("balita_id", *CHILD_COLUMNS, "lokasi_id", *LEVELS)
