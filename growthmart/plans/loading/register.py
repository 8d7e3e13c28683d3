"""Insert-if-absent load: find and append a register's new locations, children and measurements."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    isnull,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from growthmart.operators.joins import join_on_keys, skew_aware_join, prefilter_keys
from growthmart.operators.numbering import number_rows
from growthmart.plans.loading import constraints
from growthmart.schemas import (
    CHILD_COLUMNS,
    CHILD_DAY_KEY,
    LEVELS,
    NIK_DAY_KEY,
    PARENT_TABLE,
    PRIMARY_KEY,
    READING_COLUMNS,
    REGISTER_COLUMNS,
    STORE_TABLES,
    WEIGHING_TABLES,
)
from growthmart.session import run_concurrently
from growthmart.sources.months import collect_months
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Commit, Zone


@dataclass(frozen=True)
class LoadRules:
    """Matching rules that determine whether a register row already exists in the store.

    Locations are matched on ``location_key``. With ``null_safe``, a null location level or date
    matches another null; otherwise nulls never match.
    """

    name: str
    location_key: tuple[str, ...]
    null_safe: bool


# Health posts are only inserted for new villages, so children at a new post in an existing village are
# dropped, as are those with a null location level. Undated rows are reinserted by every batch.
STANDARD_RULES = LoadRules("standard", location_key=LEVELS[:5], null_safe=False)

# Every child matches a location, and reloading the same rows is idempotent.
LOSSLESS_RULES = LoadRules("lossless", location_key=LEVELS, null_safe=True)


def stage_enrolments(register: DataFrame) -> DataFrame:
    """Stage the distinct child and location combinations from rows within the length limits.

    This is a small fraction of the register, and the only part needed to derive locations and children.
    """
    return stage(
        register.filter(constraints.within_length_limits())
        .select(*CHILD_COLUMNS, *LEVELS)
        .distinct()
    )


def find_new_locations(
    enrolments: DataFrame, locations: DataFrame, rules: LoadRules = STANDARD_RULES
) -> DataFrame:
    """Return the distinct enrolment locations that have no match in ``locations``."""
    existing_keys = locations.select(*rules.location_key).distinct()
    incoming = enrolments.select(*LEVELS).distinct()
    return join_on_keys(
        incoming, existing_keys, rules.location_key, "left_anti", rules.null_safe
    ).select(*LEVELS)


def new_children(
    enrolments: DataFrame,
    locations: DataFrame,
    children: DataFrame,
    rules: LoadRules = STANDARD_RULES,
) -> DataFrame:
    """Return one child per distinct combination of attributes and location, for national IDs not in ``children``."""
    existing_keys = prefilter_keys(children, enrolments, ["nik"])
    new_enrolments = skew_aware_join(
        enrolments, existing_keys, ["nik"], "left_anti", spread_by=enrolments.columns
    )
    joined = skew_aware_join(
        new_enrolments,
        locations,
        LEVELS,
        spread_by=CHILD_COLUMNS,
        null_safe=rules.null_safe,
        keys_like=enrolments,
    )
    return joined.select(*CHILD_COLUMNS, "lokasi_id")


def find_new_measurements(
    register: DataFrame,
    children: DataFrame,
    measurements: DataFrame,
    rules: LoadRules = STANDARD_RULES,
) -> DataFrame:
    """Return each distinct reading for every child with its national ID, excluding existing child-day keys.

    New keys are found using only the distinct key columns, so the wide reading rows are joined only once.
    """
    incoming_keys = stage(
        fan_out_to_children(register.select(*NIK_DAY_KEY).distinct(), children)
    )
    new_keys = unstored(incoming_keys, measurements, rules.null_safe)
    readings = (
        register.filter(constraints.within_length_limits())
        .select("nik", *READING_COLUMNS)
        .distinct()
    )
    new_readings = skew_aware_join(
        readings,
        new_keys,
        NIK_DAY_KEY,
        spread_by=READING_COLUMNS,
        null_safe=True,
        keys_like=register,
    )
    return new_readings.select("balita_id", *READING_COLUMNS)


def fan_out_to_children(days: DataFrame, children: DataFrame) -> DataFrame:
    """Fan out rows keyed by national ID and day to every ``balita_id`` with that ID.

    Days per ID are bounded by the calendar but children per ID are unbounded, so the children side is salted.
    """
    return skew_aware_join(
        children.select("nik", "balita_id"), days, ["nik"], spread_by=["balita_id"]
    )


def unstored(
    delivered: DataFrame, measurements: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return the ``delivered`` rows (one per child and day) that have no match in ``measurements``."""
    existing_keys = prefilter_keys(measurements, delivered, CHILD_DAY_KEY, null_safe)
    return join_on_keys(delivered, existing_keys, CHILD_DAY_KEY, "left_anti", null_safe)


def highest_id(store: Zone, table: str) -> int:
    """Return a store table's maximum id, or 0 if the table is empty.

    Every load assigns ids above the current maximum, so a full scan is needed only if the last load added no rows.
    """
    max_id_expr = F.max(PRIMARY_KEY[table])
    if latest_folders := [
        folder
        for folder in store.current_folders(table)
        if not folder.endswith(".amend")
    ][-1:]:
        if (
            max_id := store.read_folders(table, latest_folders)
            .agg(max_id_expr)
            .first()[0]
        ) is not None:
            return max_id
    return store.read(table).agg(max_id_expr).first()[0] or 0


def get_max_ids(store: Zone, tables: Collection[str] = STORE_TABLES) -> dict[str, int]:
    """Return the `highest_id` of each table."""
    return dict(
        zip(
            tables,
            run_concurrently(
                store.spark, *[partial(highest_id, store, table) for table in tables]
            ),
        )
    )


def row_digest() -> Column:
    """Return a content hash of a register row, used to deduplicate across batches."""
    return unhex(md5(to_json(struct(*REGISTER_COLUMNS))))


def filter_new_rows(register: DataFrame, seen_digests: DataFrame) -> DataFrame:
    """Return the register rows whose `row_digest` is not in the ``digest`` column of ``seen_digests``."""
    return (
        register.withColumn("digest", row_digest())
        .join(seen_digests, "digest", "left_anti")
        .select(register.columns)
    )


def fingerprint() -> Column:
    """Return an aggregate hash of a batch's rows and arrival dates, independent of row order and file layout."""
    columns = (*REGISTER_COLUMNS, "received_on")
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return md5(
        concat_ws(
            " ",
            count("*").cast("string"),
            F.sum(row_hash.cast("decimal(28,0)")).cast("string"),
        )
    )


def load_register(
    register: DataFrame,
    store: Zone,
    rules: LoadRules = STANDARD_RULES,
    through: str = "pengukuran",
    *,
    last_ids: Mapping[str, int] | None = None,
) -> Commit:
    """Load a batch into the store exactly once, and return the commit containing the added rows.

    An interrupted load leaves no visible changes and is safe to retry. A completed load is detected by
    its fingerprint and skipped, since repeating it would duplicate undated rows under the standard rules.
    The same rows received on a different day count as a new batch. For ``last_ids``, see `append_register`.
    """
    label = f"{rules.name}-{through}-{register.agg(fingerprint()).first()[0]}"
    if existing_commit := store.find(label):
        return existing_commit
    with store.begin(label) as commit:
        append_register(commit, register, rules, through, last_ids=last_ids)
    return commit


@staging_scope()
def append_register(
    commit: Commit,
    register: DataFrame,
    rules: LoadRules = STANDARD_RULES,
    through: str = "pengukuran",
    *,
    last_ids: Mapping[str, int] | None = None,
    stored_keys: Mapping[str, DataFrame] | None = None,
    overlong: DataFrame | None = None,
) -> dict[str, int]:
    """Append a register's new locations, then children, then measurements, stopping after table ``through``.

    Rows that exceed a length limit go to the ``quarantine`` table, unless already present. New ids start
    after each table's maximum, and only the measurement partitions for the batch's months are read. If the
    new rows violate a key constraint, the error aborts the commit and the store is unchanged.
    Returns the number of rows added to each table.

    Callers can pass precomputed inputs to avoid rereading them: ``last_ids`` (any subset of `get_max_ids`),
    the register's ``overlong`` rows, and ``stored_keys`` (per table, all existing keys the register could match).
    """
    spark = register.sparkSession
    store = commit.zone.snapshot()
    table_names = STORE_TABLES[: STORE_TABLES.index(through) + 1]
    keys = stored_keys or {}
    tables = {
        table: keys[table] if table in keys else store.read(table)
        for table in table_names
    }
    needs_measurements = "pengukuran" in table_names and "pengukuran" not in keys
    known_ids = dict(last_ids or {})
    enrolments, measurements, max_ids, _ = run_concurrently(
        spark,
        partial(stage_enrolments, register),
        lambda: (
            store.read("pengukuran", collect_months(register))
            if needs_measurements
            else keys.get("pengukuran")
        ),
        lambda: known_ids | get_max_ids(store, tables.keys() - known_ids),
        partial(_quarantine, commit, register if overlong is None else overlong),
    )
    find_new = {
        "lokasi": lambda: find_new_locations(enrolments, tables["lokasi"], rules),
        "balita": lambda: new_children(
            enrolments, tables["lokasi"], tables["balita"], rules
        ),
        "pengukuran": lambda: find_new_measurements(
            register, tables["balita"], measurements, rules
        ),
    }
    insert_counts = {}

    def validate_and_count(table: str, new_rows: DataFrame) -> None:
        insert_counts[table] = constraints.validate_keys(
            table, new_rows, max_ids[table], tables.get(PARENT_TABLE.get(table))
        )

    # Rows are staged once ids are assigned, so one table is written and validated while the next is computed.
    pending_tasks = []
    for table in tables:
        assign_ids = partial(
            number_rows, find_new[table](), PRIMARY_KEY[table], after=max_ids[table]
        )
        new_rows, *_ = run_concurrently(spark, assign_ids, *pending_tasks)
        tables[table] = tables[table].unionByName(
            new_rows.select(tables[table].columns)
        )
        append = commit.append_by_month if table in WEIGHING_TABLES else commit.append
        pending_tasks = [
            partial(append, table, new_rows),
            partial(validate_and_count, table, new_rows),
        ]
    run_concurrently(spark, *pending_tasks)
    return insert_counts


def _quarantine(commit: Commit, register: DataFrame) -> None:
    overlong = constraints.find_overlong_rows(register)
    if commit.zone.holds("quarantine"):
        overlong = filter_new_rows(
            overlong,
            commit.zone.read("quarantine")
            .select(row_digest().alias("digest"))
            .distinct(),
        )
    commit.append("quarantine", overlong)
