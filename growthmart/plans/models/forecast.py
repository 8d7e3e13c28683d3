"""Forecast each regency's rates with a multiplicative model: level * drift * monthly seasonal factor.

Small regencies have too few cases to estimate drift or seasonality reliably, so both are shrunk towards
pooled estimates across all regencies. All series are fitted together using aggregations and window functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    first,
    least,
    lit,
    log,
    map_from_entries,
    month,
    sequence,
    struct,
    when,
    zeroifnull,
)

from growthmart.functions.periods import month_index, month_start
from growthmart.plans.tallies import unpivot_indicators, aggregate_by_location
from growthmart.schemas import MONTH, REGENCY

SERIES_KEY = (*REGENCY, "indicator")

# Half-life, in months, of the exponential weights used to estimate the level.
LEVEL_HALF_LIFE = 6
# Prior strength: the case count at which the per-series and pooled estimates have equal weight.
PRIOR_CASES = 300
# Fraction of last year's drift that is expected to persist.
DRIFT_DAMPING = 0.7


def build_monthly_series(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return monthly counts and rates per non-null regency and indicator, omitting months with no measurements."""
    monthly_counts = aggregate_by_location(
        facts, locations, REGENCY, month_start=month_start()
    ).dropna(subset=REGENCY)
    series = unpivot_indicators(monthly_counts, *REGENCY, MONTH).filter(
        col("measured") > 0
    )
    return series.select(*SERIES_KEY, MONTH, "cases", "measured", "rate")


def forecast(series: DataFrame, first_month: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months starting at ``first_month`` using only earlier data, and join the actual rates."""
    start = lit(first_month.replace(day=1))
    history = series.filter(col(MONTH) < start).withColumns(
        {"step": month_index(MONTH) - month_index(start), "season": month(MONTH)}
    )
    factors = _compute_seasonal_factors(history).join(
        _compute_drift(history), list(SERIES_KEY)
    )
    seasonal_factor = coalesce(col("seasons")[month(MONTH)], lit(1.0))
    log_trend = log("drift") * DRIFT_DAMPING * col("step") / 12

    # Keep weights and trends in log space, relative to the series maximum, so sums over old months don't underflow.
    series_window = Window.partitionBy(*SERIES_KEY)
    log_weight = (
        (col("step") - F.max("step").over(series_window))
        * math.log(2)
        / LEVEL_HALF_LIFE
    )
    exposure = F.sum(
        exp(col("log_share") - col("log_unit")) * col("measured") * seasonal_factor
    )
    log_level = log(F.sum(exp("log_weight") * col("cases")) / exposure) - first(
        "log_unit"
    )
    levels = (
        history.join(factors, list(SERIES_KEY))
        .withColumns({"log_weight": log_weight, "log_share": log_weight + log_trend})
        .withColumn("log_unit", F.max("log_share").over(series_window))
        .groupBy(*SERIES_KEY)
        .agg(
            log_level.alias("log_level"),
            first("seasons").alias("seasons"),
            first("drift").alias("drift"),
        )
    )
    estimate = least(
        zeroifnull(100 * exp(col("log_level") + log_trend) * seasonal_factor),
        lit(100.0),
    )
    return (
        levels.withColumn("step", explode(sequence(lit(0), lit(horizon - 1))))
        .withColumn(MONTH, add_months(start, col("step")))
        .select(*SERIES_KEY, MONTH, estimate.alias("estimate"))
        .join(series, [*SERIES_KEY, MONTH], "left")
        .select(
            *SERIES_KEY, MONTH, "estimate", "measured", col("rate").alias("actual_rate")
        )
        .fillna(0, ["measured"])
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Build each series' ``seasons`` map of calendar month to seasonal factor, relative to a 12-month rolling rate."""
    rolling_window = Window.partitionBy(*SERIES_KEY).orderBy("step").rangeBetween(-6, 5)
    expected = (
        col("measured")
        * F.sum("cases").over(rolling_window)
        / F.sum("measured").over(rolling_window)
    )
    ratios = _compute_shrunk_ratios(
        history.withColumn("expected", expected), ["season"]
    )
    return ratios.groupBy(*SERIES_KEY).agg(
        map_from_entries(collect_list(struct("season", "ratio"))).alias("seasons")
    )


def _compute_drift(history: DataFrame) -> DataFrame:
    """Compute each series' ``drift`` as the year-over-year ratio for the last twelve months."""
    previous_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("step").rangeBetween(-12, -12)
    )
    expected = when(
        col("step") >= -12,
        col("measured") * F.max("rate").over(previous_year_window) / 100,
    )
    return _compute_shrunk_ratios(
        history.withColumn("expected", expected), []
    ).withColumnRenamed("ratio", "drift")


def _compute_shrunk_ratios(history: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Shrink each series' observed-to-expected ratio towards the indicator's pooled ratio, itself shrunk towards 1."""
    cases = col("cases")
    expected = col("expected")
    series_totals = history.groupBy(*SERIES_KEY, *group_cols).agg(
        F.sum(when(expected.isNotNull(), cases).otherwise(0)).alias("cases"),
        F.sum(zeroifnull(expected)).alias("expected"),
    )
    pooled_ratio = (F.sum(cases) + PRIOR_CASES / 10) / (
        F.sum(expected) + PRIOR_CASES / 10
    )
    # Small enough to broadcast: at most one row per indicator and calendar month.
    priors = broadcast(
        series_totals.groupBy("indicator", *group_cols).agg(pooled_ratio.alias("wider"))
    )
    ratio = (cases + PRIOR_CASES * col("wider")) / (expected + PRIOR_CASES)
    return series_totals.join(priors, ["indicator", *group_cols]).select(
        *SERIES_KEY, *group_cols, ratio.alias("ratio")
    )
