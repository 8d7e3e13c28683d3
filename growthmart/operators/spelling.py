"""Fuzzy join on edit distance that avoids an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    xxhash64,
)

from growthmart.operators.sizing import get_shuffle_partitions


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_text: str,
    right_text: str,
    max_edits: int,
) -> DataFrame:
    """Join rows with equal ``on`` keys and text within Levenshtein distance ``max_edits``, adding it as ``edits``.

    Uses symmetric delete blocking: two strings within k edits become equal after at most k deletions from each.
    The sides are joined on these deletion variants, and only rows that share one are compared. No match is missed,
    and a large ``on`` group is distributed across its variants. Each side's strings should be unique per group.
    """

    def explode_variants(df: DataFrame, text_col: str) -> DataFrame:
        # An explicit partition count stops AQE from coalescing partitions based on their size before the explode.
        repartitioned = df.repartition(get_shuffle_partitions(df), *on, text_col)
        exploded = repartitioned.withColumn(
            "_remnant", explode(_deletion_variants(col(text_col), max_edits))
        )
        return exploded.withColumn("_remnant", xxhash64("_remnant"))

    # Exploding variants multiplies the rows, so first drop right-side strings with no candidate of similar length.
    length_range = sequence(
        length(left_text) - max_edits, length(left_text) + max_edits
    )
    candidate_lengths = left.select(
        *on, explode(length_range).alias("_length")
    ).distinct()
    candidates = right.withColumn("_length", length(right_text)).join(
        candidate_lengths, [*on, "_length"], "left_semi"
    )
    return (
        explode_variants(left, left_text)
        .join(explode_variants(candidates, right_text), [*on, "_remnant"])
        .drop("_remnant", "_length")
        .withColumn("edits", levenshtein(left_text, right_text))
        .filter(col("edits") <= max_edits)
        .distinct()
    )


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return the distinct strings obtained by deleting up to ``max_deletions`` characters from ``text``."""

    def delete_one_char(word: Column) -> Column:
        return transform(
            sequence(lit(1), length(word) + 1),
            lambda pos: overlay(word, lit(""), pos, 1),
        )

    variants = array(text)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants
