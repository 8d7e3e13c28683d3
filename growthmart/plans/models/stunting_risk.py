"""Predict the probability that a child who is not stunted at year end is measured as stunted the next year.

A logistic regression is trained on every earlier month that a child ended without stunting. Examples with less
than a year of follow-up use a shorter prediction horizon, and the horizon is itself a feature.
This allows a site to be scored with only a few months of measurements.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    when,
)

from growthmart.functions.growth import is_plausible
from growthmart.functions.indicators import STUNTING
from growthmart.functions.periods import month_index
from growthmart.plans.models import linear
from growthmart.schemas import MEASUREMENT_DATE
from growthmart.sources.scratch import stage

LOOK_AHEAD_MONTHS = 12


def build_child_months(measurements: DataFrame, children: DataFrame) -> DataFrame:
    """Build trailing 12-month features and future outcomes for each child and month with a plausible z-score.

    ``measurements`` must be cleaned. ``next_seen`` and ``next_stunted`` are month indexes, null if there is none.
    """
    z_score = col(STUNTING.score)
    month = col("month")
    trailing_window = (
        Window.partitionBy("balita_id").orderBy(month).rangeBetween(-11, 0)
    )
    future_window = (
        Window.partitionBy("balita_id")
        .orderBy(month.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        measurements.filter(is_plausible(z_score))
        .groupBy("balita_id", month_index(MEASUREMENT_DATE).alias("month"))
        .agg(
            F.max(
                struct(MEASUREMENT_DATE, "pengukuran_id", z_score.alias("last_score"))
            ).alias("last"),
            bool_or(STUNTING.is_case()).alias("stunted"),
        )
        .select(
            "balita_id",
            month,
            f"last.{MEASUREMENT_DATE}",
            "last.last_score",
            avg("last.last_score").over(trailing_window).alias("mean_score"),
            F.max("stunted").over(trailing_window).alias("was_stunted"),
            F.min(month).over(future_window).alias("next_seen"),
            F.min(when(col("stunted"), month))
            .over(future_window)
            .alias("next_stunted"),
        )
        .join(children.select("balita_id", "tgl_lahir"), "balita_id")
    )


def train(child_months: DataFrame, last_known_year: int) -> linear.Model:
    """Train on the output of `build_child_months`, using only data up to the end of ``last_known_year``.

    Each row yields two examples: one with the longest observed horizon and one with a sampled horizon up to that.
    Examples are binned by rounded feature values and weighted by count, which bounds the training set size.
    """
    elapsed_months = _december_month_index(last_known_year) - col("month")
    max_horizon = least(elapsed_months, lit(LOOK_AHEAD_MONTHS))
    horizons = array(max_horizon, pmod(F.hash("balita_id", "month"), max_horizon) + 1)
    examples = child_months.filter((elapsed_months > 0) & _is_at_risk()).withColumn(
        "span", explode(horizons)
    )
    features = _build_features(col("span"))
    label = _is_stunted_by(col("month") + col("span")).cast("double").alias("label")
    rounded_features = [
        F.round(feature, 1).alias(name) for name, feature in features.items()
    ]
    binned_examples = stage(examples.groupBy(label, *rounded_features).count().dropna())

    label_counts = dict(binned_examples.groupBy("label").agg(F.sum("count")).collect())
    if len(label_counts) < 2:
        return _fit_prevalence_baseline(child_months.filter(elapsed_months >= 0))
    num_examples = sum(label_counts.values())
    estimator = LogisticRegression(
        regParam=1 / num_examples, tol=1e-5, weightCol="weight"
    )
    feature_cols = {name: col(name) for name in features}
    weights = linear.fit(
        estimator,
        binned_examples,
        feature_cols,
        label=col("label"),
        weight=col("count"),
    )
    return linear.Model(weights, f"fitted on {num_examples} examples")


def score(child_months: DataFrame, year: int, weights: linear.Weights) -> DataFrame:
    """Predict ``risk`` for children not stunted at the end of ``year``; ``became_stunted`` is next year's outcome."""
    december = _december_month_index(year)
    is_latest = col("month").between(december - 11, december) & ~(
        col("next_seen") <= december
    ).eqNullSafe(True)
    risk = 1 / (
        1 + exp(-linear.weighted_sum(weights, _build_features(lit(LOOK_AHEAD_MONTHS))))
    )
    outcome = _is_stunted_by(lit(december + LOOK_AHEAD_MONTHS))
    return child_months.filter(is_latest & _is_at_risk()).select(
        "balita_id", "last_score", risk.alias("risk"), outcome.alias("became_stunted")
    )


def _fit_prevalence_baseline(child_months: DataFrame) -> linear.Model:
    """Build a fallback model from the z-scores when the training data has fewer than two label classes.

    A child with the mean margin above the cutoff is assigned the site's stunting prevalence. The log-odds
    decrease by one for each standard deviation of the z-scores above that mean.
    """
    margin = col("last_score") - STUNTING.cutoff
    stunted, at_risk, mean_margin, stddev = child_months.agg(
        count_if(~_is_at_risk()),
        count_if(_is_at_risk()),
        avg(when(_is_at_risk(), margin)),
        F.stddev(margin),
    ).first()
    slope = -1 / stddev if stddev else 0.0
    weights = {
        linear.INTERCEPT: math.log((stunted + 0.5) / (at_risk + 0.5))
        - slope * (mean_margin or 0),
        "margin": slope,
    }
    return linear.Model(
        weights,
        f"not fitted for want of both outcomes; prevalence in {stunted + at_risk} child-months",
    )


def _december_month_index(year: int) -> int:
    return year * 12 + 11


def _is_at_risk() -> Column:
    return col("last_score") >= STUNTING.cutoff


def _is_stunted_by(month: Column) -> Column:
    """Return whether a follow-up measurement by ``month`` shows stunting, or null if there is no follow-up by then."""
    return when(
        col("next_seen") <= month, (col("next_stunted") <= month).eqNullSafe(True)
    )


def _build_features(horizon_months: Column) -> dict[str, Column]:
    age_years = coalesce(datediff(MEASUREMENT_DATE, "tgl_lahir") / 365.25, lit(2.5))
    margin = col("last_score") - STUNTING.cutoff
    return {
        "margin": margin,
        "root_of_margin": sqrt(margin),
        "last_below_mean": col("mean_score") - col("last_score"),
        "was_stunted": col("was_stunted").cast("double"),
        # Most stunting begins before age two.
        "years_until_two": least(greatest(2 - age_years, lit(0.0)), lit(2.0)),
        "log_years_ahead": log(horizon_months / LOOK_AHEAD_MONTHS),
    }
