"""A folder of tables with atomic, multi-table commits.

Plain files have no transactions: an interrupted overwrite loses the table, and a retried append
duplicates rows. Every write therefore goes to a new subfolder, which becomes visible to readers
only once the job has written a commit marker::

    balita.parquet                          the externally supplied base table, if any
    balita/00000001-3f9c21aa.append/        rows appended by a job
    balita/00000002-b07e5d13.replace/       rows that supersede all earlier data
    pengukuran/00000003-5d20c4e7.amend/     rows that supersede earlier data in the same months
    dim_date/00000004-a81b03f6.link         a pointer to another zone's folder, which supersedes all earlier data
    _origin                                 for a working copy, the zone that it was cloned from
    _commits/00000001-3f9c21aa.<label>      one marker per completed job, covering all its tables

Nothing is overwritten, renamed or deleted, so commits are also atomic on object stores. A zone
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from growthmart.functions.periods import month_start
from growthmart.schemas import MONTH, SCHEMAS, STORE_TABLES, WEIGHING_TABLES
from growthmart.session import run_concurrently
from growthmart.sources import folders
from growthmart.sources.csv_files import read_csv, write_csv
from growthmart.sources.months import (
    Months,
    in_months,
    create_month_partitions,
    month_partition_path,
    list_month_partitions,
    exclude_months,
)
from growthmart.sources.scratch import create_scratch_folder

_SNAPSHOT_SUFFIXES = (".replace", ".link")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the planner knows is empty."""
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


class Zone:
    """A collection of Parquet or CSV tables stored under ``root``, which defaults to a scratch folder."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ) -> None:
        if file_format not in ("parquet", "csv"):
            raise ValueError(
                f"file_format must be 'parquet' or 'csv', not {file_format!r}"
            )
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark)
        self.file_format = file_format
        self.schemas: dict[str, StructType] = dict(SCHEMAS)
        self._pinned: list[Commit] | None = None

    def snapshot(self, commit_count: int | None = None) -> Zone:
        """Return a consistent view of all tables, as of now or as of the first ``commit_count`` commits."""
        view = copy.copy(self)
        view._pinned = self.commits()[:commit_count]
        return view

    def subzone(self, name: str, file_format: str = "parquet") -> Zone:
        """Return an independent zone in a subfolder of this one."""
        return Zone(self.spark, f"{self.root}/{name}", file_format)

    def start_from(self, origin: Zone) -> Zone:
        """Initialize this zone as a shallow clone of ``origin``, whose files are read in place and never modified.

        Later commits to the origin aren't visible. This is a no-op if the zone is already in use.
        """
        target_root, origin_root = (
            folders.qualify_path(self.spark, zone.root) for zone in (self, origin)
        )
        if target_root != origin_root and not self.commits() and self._origin() is None:
            tables = [table for table in STORE_TABLES if origin.holds(table)]
            origin_metadata = {
                "root": origin_root,
                "commits": len(origin.commits()),
                "tables": tables,
            }
            folders.write_note(
                self.spark, f"{self.root}/_origin", json.dumps(origin_metadata)
            )
        return self

    def holds(self, table: str) -> bool:
        """Return whether the table exists."""
        return bool(self.current_folders(table)) or self._handed_over(table) is not None

    def read(self, table: str, months: Months | None = None) -> DataFrame:
        """Read the table, optionally filtered to measurement ``months``. Later commits don't affect the result."""
        current_paths = self.current_folders(table)
        layer_dfs, amended_months = (
            self._written(table, current_paths, months)
            if current_paths
            else ([], set())
        )
        is_replaced = bool(current_paths) and current_paths[0].endswith(
            _SNAPSHOT_SUFFIXES
        )
        if (
            not is_replaced
            and (base_df := self._handed_over(table, months)) is not None
        ):
            layer_dfs.append(exclude_months(base_df, amended_months))
        if not layer_dfs:
            raise FileNotFoundError(f"there is no table {table!r} in {self.root}")
        df = reduce(DataFrame.unionByName, reversed(layer_dfs))
        return df if months is None else df.filter(in_months(months))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace one table and read it back."""
        self.replace_all({table: df})
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame], label: str = "run") -> None:
        """Create or replace several tables in one commit."""
        with self.begin(label) as commit:
            run_concurrently(
                self.spark,
                *[partial(commit.replace, name, df) for name, df in tables.items()],
            )

    def create_missing(self, *tables: str) -> None:
        """Create an empty table with the declared schema for each of ``tables`` that doesn't exist yet."""
        missing_tables = {
            table: create_empty_df(self.spark, SCHEMAS[table])
            for table in tables
            if not self.holds(table)
        }
        if missing_tables:
            self.replace_all(missing_tables)

    @contextmanager
    def begin(self, label: str = "run") -> Iterator[Commit]:
        """Begin a transaction whose writes are committed atomically if the block exits without an error."""
        commit_count = len(self.commits())
        commit = Commit(self, f"{commit_count + 1:08d}-{uuid.uuid4().hex[:8]}", label)
        yield commit
        if len(self.commits()) != commit_count:
            raise RuntimeError(
                f"another job changed {self.root} in the meantime; run this one again"
            )
        folders.write_note(self.spark, f"{self.root}/_commits/{commit.name}.{label}")

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        if self._pinned is not None:
            return self._pinned
        markers = folders.list_folder(self.spark, f"{self.root}/_commits")
        return [Commit(self, *marker.split(".", 1)) for marker in markers]

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with this label, if any. A restarted job uses it to skip finished work."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def current_folders(self, table: str) -> list[str]:
        """Return the table's committed folders, oldest first, starting from its last replacement."""
        current_paths: list[str] = []
        for folder in self._committed(table):
            current_paths = (
                [folder]
                if folder.endswith(_SNAPSHOT_SUFFIXES)
                else [*current_paths, folder]
            )
        return [
            folders.read_text_file(self.spark, path) if path.endswith(".link") else path
            for path in current_paths
        ]

    def arrivals(self, table: str) -> list[str]:
        """Return the paths of the data as originally ingested: the base table or first write, plus later appends."""
        committed_paths = self._committed(table)
        base_path = f"{self.root}/{table}.{self.file_format}"
        if folders.exists(self.spark, base_path):
            initial_paths = [base_path]
        else:
            origin_metadata = self._origin()
            initial_paths = (
                Zone(self.spark, origin_metadata["root"])
                .snapshot(origin_metadata["commits"])
                .arrivals(table)
                if origin_metadata
                else []
            )
        return list(
            dict.fromkeys(
                (initial_paths or committed_paths[:1])
                + [path for path in committed_paths if path.endswith(".append")]
            )
        )

    def appended(
        self, table: str, after_commit: int, months: Months | None = None
    ) -> DataFrame:
        """Return rows appended after commit number ``after_commit``, optionally filtered to measurement ``months``."""
        append_paths = [
            path
            for path in self._committed(table)
            if path.endswith(".append") and _parse_commit_number(path) > after_commit
        ]
        (df,), _ = self._written(table, append_paths, months)
        return df if months is None else df.filter(in_months(months))

    def amended_months(self, table: str, after_commit: int) -> set[str | None]:
        """Return the months amended after commit number ``after_commit``."""
        amend_paths = [
            path
            for path in self._committed(table)
            if path.endswith(".amend") and _parse_commit_number(path) > after_commit
        ]
        return {
            month
            for path in amend_paths
            for month in list_month_partitions(self.spark, path)
        }

    def last_replaced(self, table: str) -> int:
        """Return the number of the commit that last replaced the table, or 0 if it was never replaced."""
        return max(
            (
                _parse_commit_number(path)
                for path in self._committed(table)
                if path.endswith(_SNAPSHOT_SUFFIXES)
            ),
            default=0,
        )

    def stale_folders(self, table: str) -> list[str]:
        """Return superseded and uncommitted folders, which a retention policy may delete after a job has finished."""
        all_paths = [
            f"{self.root}/{table}/{name}"
            for name in folders.list_folder(self.spark, f"{self.root}/{table}")
        ]
        last_replace_commit = self.last_replaced(table)
        return sorted(
            set(all_paths)
            - {
                path
                for path in self._committed(table)
                if _parse_commit_number(path) >= last_replace_commit
            }
        )

    def read_folders(self, table: str, paths: list[str]) -> DataFrame:
        """Read the given folders of a table, applying its schema if known."""
        return self._load(table, paths, recursiveFileLookup=table in WEIGHING_TABLES)

    def _written(
        self, table: str, current_paths: list[str], months: Months | None
    ) -> tuple[list[DataFrame], Months]:
        """Return the live data in ``current_paths`` and the amended months, pruning month partitions where useful."""
        layer_dfs, scan_paths, amended_months = [], [], set()
        for folder in reversed(current_paths):
            is_amendment = folder.endswith(".amend")
            partition_months = (
                list_month_partitions(self.spark, folder)
                if is_amendment or amended_months or months is not None
                else set()
            )
            if partition_months:
                scan_paths += [
                    month_partition_path(folder, month)
                    for month in partition_months - amended_months
                    if months is None or month in months
                ]
            elif amended_months:
                layer_dfs.append(
                    exclude_months(self.read_folders(table, [folder]), amended_months)
                )
            else:
                scan_paths.append(folder)
            if is_amendment:
                amended_months |= partition_months
        layer_dfs.append(
            self.read_folders(table, sorted(scan_paths))
            if scan_paths
            else create_empty_df(self.spark, self.schemas[table])
        )
        return layer_dfs, amended_months

    def _load(self, table: str, paths: list[str], **options: bool) -> DataFrame:
        schema = self.schemas.get(table)
        if self.file_format == "csv":
            return read_csv(self.spark, paths, schema)
        return self.spark.read.load(paths, format="parquet", schema=schema, **options)

    def _committed(self, table: str) -> list[str]:
        folder_names = folders.list_folder(self.spark, f"{self.root}/{table}")
        commit_names = (
            {commit.name for commit in self.commits()} if folder_names else set()
        )
        return [
            f"{self.root}/{table}/{name}"
            for name in folder_names
            if name.partition(".")[0] in commit_names
        ]

    def _origin(self) -> dict | None:
        origin_json = folders.read_text_file(self.spark, f"{self.root}/_origin")
        return None if origin_json is None else json.loads(origin_json)

    def _handed_over(
        self, table: str, months: Months | None = None
    ) -> DataFrame | None:
        base_path = f"{self.root}/{table}.{self.file_format}"
        if folders.exists(self.spark, base_path):
            return self._load(table, [base_path])
        if (origin_metadata := self._origin()) is None:
            return None
        origin = Zone(self.spark, origin_metadata["root"]).snapshot(
            origin_metadata["commits"]
        )
        # If a cloned table is now missing from the origin, fail rather than return only the rows written since.
        return (
            origin.read(table, months)
            if table in origin_metadata["tables"] or origin.holds(table)
            else None
        )


class Commit:
    """One job's writes to a zone, with at most one write per mode and table."""

    def __init__(self, zone: Zone, name: str, label: str) -> None:
        self.zone = zone
        self.name = name
        self.label = label

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows to a table."""
        self._write(table, "append", df, partition_by)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> None:
        """Replace the entire table with ``df``.

        If ``gather`` is false, rows aren't shuffled by ``partition_by`` and each task writes its own file per partition.
        """
        self._write(table, "replace", df, partition_by, gather)

    def append_by_month(self, table: str, df: DataFrame) -> None:
        """Append rows to one of the `WEIGHING_TABLES`, partitioned by month."""
        self._write_by_month(table, "append", df)

    def replace_by_month(self, table: str, df: DataFrame) -> None:
        """Replace one of the `WEIGHING_TABLES` entirely with ``df``, partitioned by month."""
        self._write_by_month(table, "replace", df)

    def amend(self, table: str, df: DataFrame, months: Months) -> None:
        """Replace the given months of one of the `WEIGHING_TABLES` with ``df``. Other partitions are left untouched."""
        self._write_by_month(table, "amend", df)
        create_month_partitions(self.zone.spark, self.folder(table, "amend"), months)

    def link(self, table: str, source: Zone) -> None:
        """Replace the table with a pointer to its latest replacement in ``source``, without copying any files."""
        (folder,) = source.current_folders(table)
        folders.write_note(
            self.zone.spark,
            self.folder(table, "link"),
            folders.qualify_path(self.zone.spark, folder),
        )

    def added(self, table: str) -> DataFrame:
        """Return the rows that this commit appends to a table. They are readable as soon as they are written."""
        return self.zone.read_folders(table, [self.folder(table, "append")])

    def folder(self, table: str, mode: str) -> str:
        """Return this commit's output path for a table and write mode."""
        return f"{self.zone.root}/{table}/{self.name}.{mode}"

    def _write_by_month(self, table: str, mode: str, df: DataFrame) -> None:
        _write_partitioned(
            df.withColumn(MONTH, month_start()), self.folder(table, mode), MONTH
        )

    def _write(
        self,
        table: str,
        mode: str,
        df: DataFrame,
        partition_by: str | None,
        gather: bool = True,
    ) -> None:
        path = self.folder(table, mode)
        self.zone.schemas[table] = df.schema
        if self.zone.file_format == "csv":
            write_csv(df, path)
        elif partition_by:
            _write_partitioned(df, path, partition_by, gather)
        else:
            df.write.parquet(path)


def _write_partitioned(
    df: DataFrame, path: str, partition_col: str, gather: bool = True
) -> None:
    # Rebalancing splits a large partition over many tasks and keeps a small one to a single file.
    (df.hint("rebalance", partition_col) if gather else df).write.partitionBy(
        partition_col
    ).parquet(path)


def _parse_commit_number(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])
