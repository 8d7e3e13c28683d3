"""Aggregated counts (tallies) per group: total facts, plus case and measurement counts for each indicator.

Reports aggregate by health post before joining location names. Map-side aggregation reduces the facts
regardless of skew across posts, and only the small result is joined to the location table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from growthmart.functions.indicators import (
    INDICATORS,
    MET_MESSAGE,
    MISSED_MESSAGE,
    Indicator,
    excess_over_target,
    format_percent_trimmed,
    format_target_message,
)
from growthmart.functions.numeric import percent

RATE_COLUMNS = ("indicator", "cases", "measured", "rate")


def count_aggs(indicators: Sequence[Indicator] = INDICATORS) -> list[Column]:
    """Return aggregate expressions that count facts and each indicator's cases and measurements."""
    return [
        count("*").alias("facts"),
        *[
            count_if(indicator.is_case()).alias(indicator.cases)
            for indicator in indicators
        ],
        *[count(indicator.score).alias(indicator.measured) for indicator in indicators],
    ]


def sum_aggs(indicators: Sequence[Indicator] = INDICATORS) -> list[Column]:
    """Return aggregate expressions that roll counts up to a coarser grain."""
    count_columns = [
        "facts",
        *[
            name
            for indicator in indicators
            for name in (indicator.cases, indicator.measured)
        ],
    ]
    return [F.sum(name).alias(name) for name in count_columns]


def rate_exprs(indicators: Sequence[Indicator] = INDICATORS) -> list[Column]:
    """Return one prevalence percentage expression per indicator, computed from the aggregated counts."""
    return [
        percent(col(indicator.cases), col(indicator.measured)).alias(indicator.rate)
        for indicator in indicators
    ]


def aggregate_counts(
    facts: DataFrame,
    *group_by: str | Column,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Aggregate counts per group, or globally if ``group_by`` is empty."""
    return facts.groupBy(*group_by).agg(*count_aggs(indicators))


def aggregate_by_location(
    facts: DataFrame,
    locations: DataFrame,
    levels: Sequence[str],
    indicators: Sequence[Indicator] = INDICATORS,
    **group_by: Column,
) -> DataFrame:
    """Aggregate counts by location ``levels`` and any ``group_by`` columns. Unmatched posts get null location names."""
    post_counts = aggregate_counts(
        facts.withColumns(group_by), "lokasi_id", *group_by, indicators=indicators
    )
    return (
        post_counts.join(locations, "lokasi_id", "left")
        .groupBy(*levels, *group_by)
        .agg(*sum_aggs(indicators))
    )


def unpivot_indicators(
    tallies: DataFrame, *id_columns: str, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Unpivot counts to one row per group and indicator: ``id_columns``, `RATE_COLUMNS`, ``caption`` and ``target``."""
    indicator_structs = [
        struct(
            lit(indicator.name).alias("indicator"),
            col(indicator.cases).alias("cases"),
            col(indicator.measured).alias("measured"),
            lit(indicator.caption).alias("caption"),
            indicator.exact_target().alias("target"),
        )
        for indicator in indicators
    ]
    unpivoted = tallies.select(*id_columns, inline(array(*indicator_structs)))
    return unpivoted.withColumn("rate", percent(col("cases"), col("measured")))


def excess() -> Column:
    """Compare an `unpivot_indicators` row's rate to its target: positive if above, negative if below."""
    return excess_over_target(col("cases"), col("measured"), col("target"))


def with_target_messages(indicator_rows: DataFrame) -> DataFrame:
    """Add ``percent_label``, ``met_message`` and ``missed_message`` to the output of `unpivot_indicators`.

    A rate exactly equal to its target gets both messages.
    """
    message_args = (col("caption"), col("percent_label"), col("target"))
    return indicator_rows.withColumn(
        "percent_label", format_percent_trimmed(col("cases"), col("measured"))
    ).withColumns(
        {
            "met_message": when(
                excess() <= 0, format_target_message(MET_MESSAGE, *message_args)
            ),
            "missed_message": when(
                excess() >= 0, format_target_message(MISSED_MESSAGE, *message_args)
            ),
        }
    )
