"""Detect exact duplicate rows in a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from growthmart.operators.joins import HotKeys, skew_aware_join
from growthmart.sources.scratch import stage


def with_duplicate_counts(
    df: DataFrame,
    id_col: str,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Add ``copies`` (row count) and ``first_id`` (smallest ``id_col``) per group of ``key_cols`` and ``value_cols``.

    Null equals null and NaN equals NaN. Rows are shuffled into ``num_partitions`` by ``key_cols`` and counted
    with a window. Hot keys, which are too large for one task, are aggregated map-side and joined back instead.
    """
    group_cols = list(dict.fromkeys([*key_cols, *value_cols]))
    agg_exprs = {"first_id": F.min(id_col), "copies": count("*")}
    hot_keys = HotKeys.measure(df, key_cols)
    is_hot_key = hot_keys.pieces() > 1

    window = Window.partitionBy(*group_cols)
    regular_rows = df.filter(~is_hot_key).repartition(num_partitions, *key_cols)
    with_counts = regular_rows.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )
    if not hot_keys.total_pieces:
        return with_counts
    hot_rows = df.filter(is_hot_key)
    hot_counts = stage(
        hot_rows.groupBy(*group_cols).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    )
    return with_counts.unionByName(
        skew_aware_join(
            hot_rows,
            hot_counts,
            group_cols,
            spread_by=[id_col],
            null_safe=True,
            unique=True,
        )
    )
