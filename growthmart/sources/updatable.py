"""Zone tables that support incremental updates at a cost proportional to the changed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from growthmart.schemas import MONTH
from growthmart.sources.months import (
    Months,
    create_month_partitions,
    list_month_partitions,
)
from growthmart.sources.zone import Commit, Zone


class KeyedTable:
    """A merge-on-read table. An upsert writes only a delta, and a read returns the latest row per key.

    The table is compacted every ``fold_after`` upserts, so no key has more than that many row versions to merge.
    """

    def __init__(
        self, zone: Zone, name: str, key: Sequence[str], fold_after: int = 16
    ) -> None:
        self.zone = zone
        self.name = name
        self.key = list(key)
        self.fold_after = fold_after

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self.zone.current_folders(self.name))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._layers())

    def upsert(self, commit: Commit, updates_df: DataFrame) -> None:
        """Insert ``updates_df``, replacing existing rows with the same key. It must not contain duplicate keys."""
        if len(self.zone.current_folders(self.name)) < self.fold_after:
            commit.append(self.name, updates_df)
        else:
            commit.replace(self.name, self._newest([*self._layers(), updates_df]))

    def _layers(self) -> list[DataFrame]:
        return [
            self.zone.read_folders(self.name, [path])
            for path in self.zone.current_folders(self.name)
        ]

    def _newest(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        combined_df = reduce(
            DataFrame.unionByName,
            [df.withColumn("_layer", lit(i)) for i, df in enumerate(layer_dfs)],
        )
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_layer"))
        )
        return (
            combined_df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_layer", "_age")
        )


class MonthlyTable:
    """A Parquet table partitioned by ``month_start``, whose partitions can be replaced individually."""

    def __init__(self, zone: Zone, name: str) -> None:
        self.zone = zone
        self.name = name

    def replace_months(
        self, commit: Commit, df: DataFrame, months: Months = ()
    ) -> None:
        """Replace the partitions for ``months`` and for any month in ``df``. Other partitions are left untouched."""
        commit.append(self.name, df, partition_by=MONTH)
        create_month_partitions(
            self.zone.spark, commit.folder(self.name, "append"), months
        )

    def read(self) -> DataFrame:
        """Return the latest version of each month. Filtering on ``month_start`` enables partition pruning."""
        layer_dfs, replaced_months = [], set()
        for path in reversed(self.zone.current_folders(self.name)):
            months = list_month_partitions(self.zone.spark, path)
            if months - replaced_months or not layer_dfs:
                stored_df = self.zone.read_folders(self.name, [path])
                layer_dfs.append(
                    stored_df.filter(
                        ~col(MONTH).cast("string").isin(sorted(replaced_months))
                    )
                )
            replaced_months |= months
        return reduce(DataFrame.unionByName, layer_dfs)
