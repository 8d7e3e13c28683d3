"""Column profiling: statistics for detecting lost or altered data in a copy of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row, non-null and distinct counts of each column, plus total characters for string columns."""
    frequency = col("count")
    stats = (
        _value_counts(df)
        .groupBy("place")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(col("is_filled"), frequency)).alias("filled"),
            count_if("is_filled").alias("distinct_values"),
            F.sum(col("chars") * frequency).alias("chars"),
        )
    )
    # The list of columns comes from the schema, so that an empty table has a profile too.
    col_indices = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        col("id").cast("int").alias("place")
    )
    is_string = get(lit([dtype == "string" for _, dtype in df.dtypes]), "place")
    return col_indices.join(stats, "place", "left").select(
        get(lit(df.columns), "place").alias("column_name"),
        *[
            zeroifnull(name).alias(name)
            for name in ("row_count", "filled", "distinct_values")
        ],
        when(is_string, zeroifnull("chars")).alias("total_chars"),
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return ``(place, is_filled, chars, count)`` for each distinct value of each column, in a single scan.

    Each cell is unpivoted to a narrow row with its column index (``place``) and one slot per data type.
    Multiple ``count_distinct`` aggregates would instead replicate the full-width row for every column.
    """
    slots = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(sorted({"string", *dict(df.dtypes).values()}))
    }

    def build_cell(index: int, name: str, dtype: str) -> Column:
        values = [
            (col(name) if slot_type == dtype else lit(None).cast(slot_type)).alias(slot)
            for slot_type, slot in slots.items()
        ]
        return struct(lit(index).alias("place"), *values)

    cells = df.select(
        inline(
            array(
                *[build_cell(index, *column) for index, column in enumerate(df.dtypes)]
            )
        )
    )
    is_not_null = greatest(lit(False), *map(isnotnull, slots.values()))
    counts = cells.groupBy(cells.columns).count()
    return counts.select(
        "place",
        is_not_null.alias("is_filled"),
        length(slots["string"]).alias("chars"),
        "count",
    )
