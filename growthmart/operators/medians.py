"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
)

from growthmart.functions.numeric import signed_log
from growthmart.operators.joins import join_on_keys, skew_aware_join
from growthmart.operators.sizing import TASK_BYTES, estimate_size_bytes
from growthmart.sources.scratch import stage

# Spark's built-in median holds a group's distinct values in one task's memory, which is safe up to this many rows.
IN_MEMORY_ROWS = 200_000

# Bins widen with their distance from zero: 500 bins cover all z-scores, and 200,000 cover the full double range.
_BINS_PER_LOG_UNIT = 128
# Each refinement pass splits the median bin into this many sub-bins.
_REFINEMENT = 4096


def describe_by_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    in_memory_rows: int = IN_MEMORY_ROWS,
) -> DataFrame:
    """Compute ``count``, exact ``median`` and sample ``stddev`` for each group and ``column`` with non-null values.

    Group sizes are computed first. Groups of up to ``in_memory_rows`` rows use a single aggregation, and only
    larger ones use the more expensive `binned_medians`. Null is a valid group key.
    """
    rows = stage(rows)
    large_groups = stage(
        rows.groupBy(*group_cols)
        .count()
        .filter(col("count") > in_memory_rows)
        .withColumnRenamed("count", "_size")
    )
    if large_groups.isEmpty():
        return _aggregate(rows, group_cols, columns, F.median)
    with_size = skew_aware_join(
        rows,
        large_groups,
        group_cols,
        "left",
        spread_by=columns,
        null_safe=True,
        unique=True,
    )
    small_rows = with_size.filter(isnull("_size"))
    large_rows = with_size.filter(isnotnull("_size"))
    medians = binned_medians(
        large_rows.unpivot(list(group_cols), list(columns), "column", "value"),
        [*group_cols, "column"],
        "value",
    )
    partial_stats = _aggregate(
        large_rows, group_cols, columns, lambda _: lit(None)
    ).drop("median")
    large_group_stats = join_on_keys(
        partial_stats, medians, [*group_cols, "column"], null_safe=True
    )
    return _aggregate(small_rows, group_cols, columns, F.median).unionByName(
        large_group_stats
    )


def binned_medians(rows: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Compute each group's ``median`` of non-null values, averaging the two middle values for even counts.

    Equal values are counted map-side, a per-group histogram locates the one or two narrow bins containing
    the median, and only the distinct values in those bins are sorted. If the input is too large for one task,
    two finer histograms narrow the bins first. Null is a valid group key.
    """
    value_counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(count("*").alias("_rows"))
    )
    candidates = value_counts.withColumns(
        {"_below": lit(0), "_total": lit(None).cast("bigint")}
    )
    bin_window = Window.partitionBy(*group_cols).orderBy("_bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_exprs = {
        "_up_to": F.min("_below").over(group_window) + F.sum("_rows").over(bin_window),
        "_total": coalesce("_total", F.sum("_rows").over(group_window)),
    }
    for level in range(1 if estimate_size_bytes(rows) <= TASK_BYTES else 3):
        binned = candidates.withColumn(
            "_bin",
            floor(signed_log(col(value)) * _BINS_PER_LOG_UNIT * _REFINEMENT**level),
        )
        median_bins = (
            binned.groupBy(*group_cols, "_bin")
            .agg(
                F.sum("_rows").alias("_rows"),
                F.min("_below").alias("_below"),
                F.min("_total").alias("_total"),
            )
            .withColumns(rank_exprs)
            .filter(_contains_median_rank())
            .select(
                *group_cols,
                "_bin",
                "_total",
                (col("_up_to") - col("_rows")).alias("_below"),
            )
        )
        candidates = join_on_keys(
            binned.drop("_below", "_total"),
            median_bins,
            [*group_cols, "_bin"],
            null_safe=True,
        )
    value_window = Window.partitionBy(*group_cols, "_bin").orderBy(value)
    return (
        candidates.withColumn(
            "_up_to", col("_below") + F.sum("_rows").over(value_window)
        )
        .filter(_contains_median_rank())
        .groupBy(*group_cols)
        .agg((F.min(value) / 2 + F.max(value) / 2).alias("median"))
    )


def _aggregate(
    rows: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    median: Callable[[str], Column],
) -> DataFrame:
    stat_exprs = [
        struct(
            lit(name).alias("column"),
            count(name).alias("count"),
            median(name).alias("median"),
            stddev_samp(name).alias("stddev"),
        )
        for name in columns
    ]
    stats = (
        rows.groupBy(*group_cols)
        .agg(array(*stat_exprs).alias("figures"))
        .select(*group_cols, inline("figures"))
    )
    return stats.filter(col("count") > 0)


def _contains_median_rank() -> Column:
    """Check whether the ``_rows`` sorted rows ending at rank ``_up_to`` include a median rank of ``_total`` rows."""
    end_rank, total = col("_up_to"), col("_total")
    return (end_rank * 2 >= total) & ((end_rank - col("_rows")) * 2 <= total)
