"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows.

Anonymous walk-ins are recorded under a single placeholder child, so that child, its national ID and its
health post are all hot keys, far too large for a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    try_element_at,
    xxhash64,
)

from growthmart.functions.numeric import collection_literal
from growthmart.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    fits_hash_join,
    get_shuffle_partitions,
)

# A share (the target row count per salt) is a quarter of a shuffle partition, so several can safely land in one task.
SHARES_PER_PARTITION = 4
MAX_SHARES = 16_384
BUCKETS_PER_SHARE = 16
MIN_SHARE_ROWS = 200

_SALT = "_salt"


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner or left-sided join on same-named columns, using null-safe equality if ``null_safe``."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def prefilter_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the distinct keys of ``table`` to check ``rows`` against.

    If the keys of ``rows`` can be broadcast, a semi join filters the table during the scan to avoid shuffling the rest.
    """
    keys = table.select(*on)
    lookup_keys = rows.select(*on)
    return (
        join_on_keys(keys, lookup_keys, on, "left_semi", null_safe)
        if fits_broadcast(lookup_keys)
        else keys
    ).distinct()


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a table, and the number of salt values (``pieces``) to split each one across.

    Keys are counted by hash bucket. This takes one pass whose output is bounded by the number of
    buckets regardless of key cardinality, and it can't miss a hot key. The few regular keys that share
    a bucket with a hot key are salted too, which is harmless.
    """

    on: tuple[str, ...]
    bucket: Column
    pieces_by_bucket: dict[int, int]

    @classmethod
    def measure(
        cls, rows: DataFrame, on: Sequence[str], weight_col: str | None = None
    ) -> HotKeys:
        """Detect the hot keys in ``rows``, optionally weighting each row by ``weight_col``.

        This triggers a Spark job, unless the result for the same input is still cached.
        """
        return cls.measure_each(rows, [on], weight_col)[0]

    @classmethod
    def measure_each(
        cls,
        rows: DataFrame,
        keys: Sequence[Sequence[str]],
        weight_col: str | None = None,
    ) -> list[HotKeys]:
        """Detect hot keys for several sets of key columns in a single pass."""
        num_shares = min(
            get_shuffle_partitions(rows) * SHARES_PER_PARTITION, MAX_SHARES
        )
        # Equal values of different types hash differently, so cast both sides of a join to these types.
        typed_keys = [
            [col(name).cast(rows.schema[name].dataType) for name in on] for on in keys
        ]
        buckets = [
            pmod(xxhash64(*columns), lit(num_shares * BUCKETS_PER_SHARE))
            for columns in typed_keys
        ]
        count = (col(weight_col) if weight_col else lit(1)).alias("count")
        bucketed = rows.select(
            posexplode(array(*buckets)).alias("key", "bucket"), count
        )
        cache_entry = _get_hot_key_cache(
            bucketed.semanticHash(), estimate_size_bytes(bucketed)
        )
        if not cache_entry:
            sizes = bucketed.groupBy("key", "bucket").sum("count").collect()
            target_rows = max(
                sum(size for *_, size in sizes) / len(keys) / num_shares, MIN_SHARE_ROWS
            )
            hot_buckets = [
                (key, bucket, math.ceil(size / target_rows))
                for key, bucket, size in sizes
                if size > target_rows
            ]
            cache_entry[:] = [
                {
                    bucket: num_salts
                    for key, bucket, num_salts in hot_buckets
                    if key == i
                }
                for i in range(len(keys))
            ]
        return [
            cls(tuple(on), bucket, salt_counts)
            for on, bucket, salt_counts in zip(keys, buckets, cache_entry)
        ]

    @property
    def total_pieces(self) -> int:
        """The total number of salt values across all hot keys; 0 if there are no hot keys."""
        return sum(self.pieces_by_bucket.values())

    def pieces(self) -> Column:
        """Return the number of salt values for each row's key; 1 for a regular key."""
        buckets = collection_literal(list(self.pieces_by_bucket), "array<bigint>")
        salt_counts = collection_literal(
            list(self.pieces_by_bucket.values()), "array<bigint>"
        )
        return coalesce(
            try_element_at(map_from_arrays(buckets, salt_counts), self.bucket), lit(1)
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str,
        spread_by: Sequence[str],
        null_safe: bool = False,
        hashed: bool = False,
    ) -> DataFrame:
        """Perform a salted join: salt the hot keys in ``rows`` and replicate their ``table`` rows for each salt."""
        on = self.on
        if self.total_pieces:
            # Derive the salt from the row's own values, so it is deterministic across task retries.
            rows = rows.withColumn(_SALT, pmod(xxhash64(*spread_by), self.pieces()))
            table = table.withColumn(
                _SALT, explode(sequence(lit(0), self.pieces() - 1))
            )
            on = (*on, _SALT)
        return join_on_keys(
            rows, table.hint("shuffle_hash") if hashed else table, on, how, null_safe
        ).drop(_SALT)


@lru_cache(maxsize=64)
def _get_hot_key_cache(plan_hash: int, size: int) -> list[dict[int, int]]:
    """Return the mutable hot-key cache entry for a plan hash and size. It affects only the plan, never the result."""
    return []


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    null_safe: bool = False,
    unique: bool = False,
    keys_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``table``: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    If the table is within the broadcast threshold, Spark broadcasts it and skew doesn't matter.
    Otherwise hot keys are detected first and salted. The result is the same either way.

    ``spread_by`` names the columns hashed into the salt, which should vary within a key. ``unique`` declares that
    ``table`` has no duplicate keys, so its partitions are balanced and, if small, allow a shuffle hash join.
    ``keys_like`` is a DataFrame with roughly the same key distribution as ``rows`` that is cheaper to count,
    such as the input of an earlier shuffle. ``hot`` supplies precomputed hot keys.
    """
    if fits_broadcast(table):
        return join_on_keys(rows, table, on, how, null_safe)
    hot = hot or HotKeys.measure(rows if keys_like is None else keys_like, on)
    return hot.join(
        rows, table, how, spread_by, null_safe, hashed=unique and fits_hash_join(table)
    )
