"""Referential integrity checks for the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from growthmart.functions.indicators import STUNTING, Indicator
from growthmart.functions.numeric import percent
from growthmart.functions.periods import month_start
from growthmart.operators.numbering import number_rows
from growthmart.plans.facts import join_children
from growthmart.plans.refresh.warehouse import DIMENSION_KEYS
from growthmart.schemas import MONTH
from growthmart.sources.zone import Zone


def check_star_integrity(warehouse: Zone) -> DataFrame:
    """Count each dimension's total, duplicate-key and unreferenced rows, and the facts with null or orphaned keys."""
    warehouse = warehouse.snapshot()
    facts = warehouse.read("fact_gizi")
    key = col("key")

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def check_dimension(name: str, key_col: str) -> DataFrame:
        fact_counts = facts.groupBy(col(key_col).alias("key")).agg(
            count("*").alias("facts")
        )
        dimension_counts = (
            warehouse.read(name)
            .groupBy(col(key_col).alias("key"))
            .agg(count("*").alias("rows"))
        )
        return fact_counts.join(dimension_counts, "key", "full").agg(
            lit(name).alias("dimension"),
            sum_if("rows", lit(True)).alias("row_count"),
            sum_if("rows", col("rows") > 1).alias("repeated_key_rows"),
            sum_if("rows", isnull("facts")).alias("unused_rows"),
            sum_if("facts", key.isNull()).alias("facts_without_key"),
            sum_if("facts", key.isNotNull() & isnull("rows")).alias("facts_unresolved"),
        )

    return reduce(
        DataFrame.unionByName,
        [check_dimension(name, key_col) for name, key_col in DIMENSION_KEYS.items()],
    )


def measure_positional_drift(
    measurements: DataFrame, children: DataFrame, indicator: Indicator = STUNTING
) -> DataFrame:
    """Compare each month's true rate with the rate obtained by joining facts to scores on row position.

    ``measurements`` must be cleaned. A fact is ``mismatched`` if the row whose position equals its ID is a different
    measurement, and ``unmatched`` if no row has that position.
    """
    scored = measurements.withColumns(
        {MONTH: month_start(), "is_case": indicator.is_case()}
    )
    lookup = scored.select(
        col("pengukuran_id").alias("found_id"), col("is_case").alias("found_case")
    )
    return (
        join_children(scored, children)
        .join(
            number_rows(lookup, "pengukuran_id", ["found_id"]), "pengukuran_id", "left"
        )
        .groupBy(MONTH)
        .agg(
            count("*").alias("facts"),
            count_if(col("found_id") != col("pengukuran_id")).alias("mismatched"),
            count_if(isnull("found_id")).alias("unmatched"),
            percent(count_if("is_case"), count("is_case")).alias("rate"),
            percent(count_if("found_case"), count("found_case")).alias(
                "rate_by_position"
            ),
        )
    )
