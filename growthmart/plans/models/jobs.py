"""Entry points for forecasts and models.

Models are saved in the ``models`` zone under ``out_dir``. With ``retrain=False``, a job loads the
saved model and uses it for scoring.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthmart.functions.periods import DEFAULT_MONTH, DEFAULT_YEAR, Period
from growthmart.plans.facts import read_facts, read_locations, read_measurements
from growthmart.plans.models import (
    forecast,
    height_scores,
    linear,
    profiles,
    stunting_risk,
)
from growthmart.schemas import MEASUREMENT_DATE
from growthmart.sources.scratch import stage
from growthmart.sources.zone import Zone


def prevalence_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    months: int = 12,
) -> DataFrame:
    """Forecast each regency's four rates starting at the given month, and return them with the actual rates."""
    source = Zone(spark, data_dir)
    series = stage(
        forecast.build_monthly_series(
            read_facts(source, "lokasi_id"), read_locations(source)
        )
    )
    return forecast.forecast(series, date(year, month, 1), months)


def stunting_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    retrain: bool = True,
) -> DataFrame:
    """Predict next-year stunting risk for children not stunted at the end of ``year``, the training cutoff."""
    source = Zone(spark, data_dir)
    model_zone = Zone(spark, out_dir).subzone("models")
    child_months = stage(
        stunting_risk.build_child_months(
            read_measurements(source), source.read("balita")
        )
    )
    weights = linear.train_or_load_weights(
        model_zone,
        "stunting_risk",
        lambda: stunting_risk.train(child_months, year),
        retrain,
    )
    return stunting_risk.score(child_months, year, weights)


def zscore_imputation_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    retrain: bool = True,
) -> DataFrame:
    """Estimate height-for-age z-scores from age, sex and height, training on known scores through ``year``.

    Returns predictions for facts outside the training set: those with no score, and those after ``year``,
    whose known scores serve as a holdout set for evaluation.
    """
    examples = height_scores.prepare_examples(
        read_facts(Zone(spark, data_dir), "tgl_lahir", "jk")
    )
    is_training = col("known_score").isNotNull() & (
        col(MEASUREMENT_DATE) <= date(year, 12, 31)
    )
    model_zone = Zone(spark, out_dir).subzone("models")
    weights = linear.train_or_load_weights(
        model_zone,
        "height_scores",
        lambda: height_scores.train(examples.filter(is_training)),
        retrain,
    )
    return height_scores.score(examples.filter(~is_training), weights)


def cluster_village_profiles(
    spark: SparkSession,
    data_dir: str,
    year: int | None = DEFAULT_YEAR,
    groups: int = 4,
    min_facts: int = 30,
) -> DataFrame:
    """Cluster villages by their malnutrition rates to support intervention planning."""
    source = Zone(spark, data_dir)
    facts = read_facts(source, "lokasi_id", period=Period(year))
    return profiles.assign_profiles(
        stage(profiles.compute_village_rates(facts, read_locations(source), min_facts)),
        groups,
    )
