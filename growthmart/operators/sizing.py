"""Tuning heuristics based on Spark's DataFrame size estimates. None of them affects query results."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

# Maximum estimated (compressed) bytes that a single task should hold in a hash table or decode.
TASK_BYTES = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: file sizes scaled to the selected columns. It is far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of partitions for a shuffle of ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough per partition for a shuffle hash join, which avoids sorting both sides."""
    return estimate_size_bytes(df) <= TASK_BYTES * get_shuffle_partitions(df)


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether ``df`` is too small for its scan to use all cores, so needs repartitioning before costly work."""
    return (
        estimate_size_bytes(df)
        <= TASK_BYTES * df.sparkSession.sparkContext.defaultParallelism
    )


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate how many shuffle partitions a file-backed table needs for each to be sorted in memory."""
    return max(get_shuffle_partitions(df), estimate_size_bytes(df) // TASK_BYTES + 1)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a file-backed table into partitions of about `TASK_BYTES`, however many small files it has."""
    return df.coalesce(estimate_size_bytes(df) // TASK_BYTES + 1)


def _get_sql_conf(df: DataFrame) -> Any:
    """Return the session's resolved SQLConf, with units such as ``10m`` parsed and overrides applied."""
    return df.sparkSession._jsparkSession.sessionState().conf()
