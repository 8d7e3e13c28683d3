"""Refresh the raw, clean, ready and warehouse zones, and query the published star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from growthmart.functions.periods import ALL_TIME, Period
from growthmart.operators.joins import HotKeys, skew_aware_join
from growthmart.operators.sizing import fits_broadcast, underutilizes_cores
from growthmart.plans.refresh.cleaning import CLEANERS
from growthmart.plans.refresh.star import write_star
from growthmart.schemas import (
    MONTH,
    STAR_TABLES,
    STATUS_COLUMN_BY_INDEX,
    STORE_TABLES,
    MEASUREMENT_DATE,
)
from growthmart.session import run_concurrently
from growthmart.sources import folders
from growthmart.sources.database import Database
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Commit, Zone

# Join key between the fact table and each dimension.
DIMENSION_KEYS = {
    "dim_pengukuran": "pengukuran_id",
    "dim_balita": "balita_id",
    "dim_lokasi": "lokasi_id",
    "dim_status": "status_gizi_id",
    "dim_date": "date_id",
}
_CHILD, _POST = ("balita_id",), ("lokasi_id",)
_CHILD_POST_KEY = _CHILD + _POST


@staging_scope()
def refresh(source: Zone | Database, site: Zone, file_format: str = "parquet") -> Zone:
    """Rebuild the warehouse from the store via the raw, clean and ready zones under ``site``, and return it.

    Each zone is updated in one atomic commit. An interrupted run leaves the previous tables intact and can be retried.
    """
    raw, clean, ready = (
        site.subzone(name, file_format) for name in ("raw", "clean", "ready")
    )
    extract(source, raw)
    with clean.begin() as commit:
        run_concurrently(
            site.spark,
            *[partial(_clean_table, commit, raw, table) for table in STORE_TABLES],
        )
    with ready.begin() as commit:
        _replace_star(commit, *map(clean.read, STORE_TABLES))
    return load(ready, site.subzone("warehouse"))


def extract(
    source: Zone | Database, raw: Zone, tables: Sequence[str] = STORE_TABLES
) -> None:
    """Overwrite the raw zone's tables with a full extract of the source."""
    raw.replace_all({table: source.read(table) for table in tables})


def load(ready: Zone, warehouse: Zone) -> Zone:
    """Replace the six warehouse tables with those in the ready zone. Parquet files are linked, not copied."""

    def load_table(commit: Commit, table: str) -> None:
        if ready.file_format == warehouse.file_format:
            commit.link(table, ready)
        else:
            df = ready.read(table)
            _replace_table(commit, table, df, source=df)

    with warehouse.begin("star") as commit:
        run_concurrently(
            warehouse.spark,
            *[partial(load_table, commit, table) for table in STAR_TABLES],
        )
    return warehouse


@staging_scope()
def publish(store: Zone, target: Zone, label: str = "star") -> Zone:
    """Atomically create or replace the star schema directly from a store, skipping the intermediate zones."""
    store = store.snapshot()
    with target.begin(label) as commit:
        _replace_star(
            commit, *[CLEANERS[table](store.read(table)) for table in STORE_TABLES]
        )
    return target


def get_or_build_warehouse(store: Zone, site: Zone) -> Zone:
    """Return the warehouse published under ``site``, building it from the store if it doesn't exist."""
    warehouse = site.subzone("warehouse")
    return warehouse if warehouse.holds("fact_gizi") else publish(store, warehouse)


def refresh_if_stale(store: Zone, site: Zone) -> Zone:
    """Return the warehouse under ``site``, rebuilding it unless it reflects the working store's latest commit."""
    warehouse = site.subzone("warehouse")
    label = f"star-of-{store.commits()[-1].name}"
    is_current = [commit.label for commit in warehouse.commits()[-1:]] == [label]
    return warehouse if is_current else publish(store, warehouse, label)


def register_catalog_views(warehouse: Zone, database: str) -> None:
    """Register ``database.fact_gizi`` and the five dimensions as Spark catalog views over the published tables.

    The catalog can only update one view at a time, so each view is first redefined to follow the one-row pointer
    view ``star_folders``. Updating the pointer switches all six atomically: even after an interruption, readers
    see either the old star schema or the new one.
    """
    spark = warehouse.spark
    pointer_view = f"{_quote_identifier(database)}.star_folders"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    new_folders = {table: warehouse.current_folders(table)[0] for table in STAR_TABLES}

    def replace_view(table: str, query: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{table} AS {query}"
        )

    def select_if_current(table: str, folder: str) -> str:
        return f"SELECT * FROM parquet.{_quote_identifier(folder)} WHERE (SELECT {table} FROM {pointer_view}) = {_quote_literal(folder)}"

    if spark.catalog.tableExists(pointer_view):
        for table, old_folder in spark.table(pointer_view).first().asDict().items():
            candidates = [
                folder
                for folder in sorted({old_folder, new_folders[table]})
                if folders.exists(spark, folder)
            ]
            replace_view(
                table,
                " UNION ALL ".join(
                    select_if_current(table, folder) for folder in candidates
                ),
            )
    replace_view(
        "star_folders",
        "SELECT "
        + ", ".join(
            f"{_quote_literal(folder)} AS {table}"
            for table, folder in new_folders.items()
        ),
    )
    for table, folder in new_folders.items():
        replace_view(table, f"SELECT * FROM parquet.{_quote_identifier(folder)}")


def star_view(
    warehouse: Zone, *dimensions: str, period: Period = ALL_TIME
) -> DataFrame:
    """Join the period's facts to the requested dimensions only, since Spark won't eliminate unused joins."""
    warehouse = warehouse.snapshot()
    view = warehouse.read("fact_gizi").filter(period.holds(MONTH))
    dims_by_key = {(DIMENSION_KEYS[name],): warehouse.read(name) for name in dimensions}
    shuffle_keys = [
        key
        for key, dim in dims_by_key.items()
        if MONTH not in dim.columns and not fits_broadcast(dim)
    ]
    hot_keys = {}
    if _CHILD in shuffle_keys and _POST in shuffle_keys:
        dims_by_key[_CHILD_POST_KEY], hot_keys[_CHILD_POST_KEY] = (
            _build_child_post_lookup(
                view, dims_by_key.pop(_CHILD), dims_by_key.pop(_POST)
            )
        )
    if unprofiled_keys := [key for key in shuffle_keys if key in dims_by_key]:
        hot_keys.update(
            zip(unprofiled_keys, HotKeys.measure_each(view, unprofiled_keys))
        )
    # Join broadcast dimensions last so their columns aren't carried through the shuffles.
    for key in sorted(
        dims_by_key,
        key=lambda key: (MONTH not in dims_by_key[key].columns, key not in hot_keys),
    ):
        if MONTH in dims_by_key[key].columns:
            # One-to-one with the facts, so there is no skew. Partition pruning limits the scan to the period.
            view = view.join(
                dims_by_key[key].filter(period.holds(MONTH)).drop(MONTH),
                list(key),
                "left",
            )
        else:
            join_options = {
                "null_safe": key == _CHILD_POST_KEY,
                "unique": True,
                "hot": hot_keys.get(key),
            }
            view = skew_aware_join(
                view,
                dims_by_key[key],
                key,
                "left",
                spread_by=["pengukuran_id"],
                **join_options,
            )
    return view


def read_published_facts(
    warehouse: Zone, *dimensions: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return `star_view` with the store's column names, which the reports expect."""
    column_mapping = {
        "date_id": MEASUREMENT_DATE,
        **{status: index for index, status in STATUS_COLUMN_BY_INDEX.items()},
    }
    return star_view(warehouse, *dimensions, period=period).withColumnsRenamed(
        column_mapping
    )


def _build_child_post_lookup(
    facts: DataFrame, children: DataFrame, locations: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Return both dimensions' columns for each distinct (child, health post) pair in the facts, plus the hot keys.

    Each child has one post, so there are far fewer pairs than facts. The lookup lets the facts be shuffled
    once instead of twice.
    """
    pair_counts = stage(facts.groupBy(*_CHILD_POST_KEY).count())
    with_locations = skew_aware_join(
        pair_counts.drop("count"),
        locations,
        _POST,
        "left",
        spread_by=_CHILD,
        unique=True,
    )
    return with_locations.join(children, list(_CHILD), "left"), HotKeys.measure(
        pair_counts, _CHILD_POST_KEY, "count"
    )


def _clean_table(commit: Commit, raw: Zone, table: str) -> None:
    commit.replace(table, CLEANERS[table](raw.read(table)))


def _replace_star(
    commit: Commit, locations: DataFrame, children: DataFrame, measurements: DataFrame
) -> None:
    write_star(
        partial(_replace_table, commit, source=measurements),
        locations,
        children,
        measurements,
    )


def _replace_table(
    commit: Commit, table: str, rows: DataFrame, source: DataFrame
) -> None:
    """Overwrite a star schema table. In Parquet, the two large tables are partitioned by month.

    If ``source`` is small, rows are repartitioned by month to avoid small files. If it is large, each task has
    enough rows to write its own files, which avoids a full shuffle.
    """
    commit.replace(
        table,
        rows,
        MONTH if MONTH in rows.columns else None,
        gather=underutilizes_cores(source),
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
