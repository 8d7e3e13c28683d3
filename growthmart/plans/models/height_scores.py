"""Impute missing height-for-age z-scores by regression on age, sex and height.

A z-score is ``(height - median) / stddev``, where the median and standard deviation are smooth functions of
age for each sex. It is therefore linear in height, with a slope and intercept modelled as polynomials in age.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from growthmart.functions.growth import (
    MAX_PLAUSIBLE_Z_SCORE,
    age_in_days,
    is_plausible,
    normalize_sex,
)
from growthmart.plans.models import linear
from growthmart.schemas import MEASUREMENT_DATE
from growthmart.sources.scratch import stage

# Height (cm) and age (days) ranges covered by the growth standards for children under five.
HEIGHT_RANGE = (30, 150)
MAX_AGE_DAYS = 1826

_POLYNOMIAL_DEGREE = 5
# Bins whose initial residual exceeds this, mostly due to wrong birth dates, are downweighted in the second fit.
_OUTLIER_THRESHOLD = 0.2


def prepare_examples(facts: DataFrame) -> DataFrame:
    """Return facts with a valid age, sex and height. ``known_score`` is null unless the z-score is plausible.

    ``facts`` must include the child's ``tgl_lahir`` and ``jk`` columns.
    """
    examples = facts.select(
        "pengukuran_id",
        MEASUREMENT_DATE,
        "tinggi",
        age_in_days().alias("age_days"),
        normalize_sex().alias("jk"),
        when(is_plausible(col("zs_tb_u")), col("zs_tb_u")).alias("known_score"),
    )
    in_range = col("tinggi").between(*HEIGHT_RANGE) & col("age_days").between(
        0, MAX_AGE_DAYS
    )
    return examples.filter(in_range & col("jk").isNotNull())


def train(training_examples: DataFrame) -> linear.Model:
    """Fit least squares on labelled rows from `prepare_examples`, then refit with outliers downweighted.

    Rows are first averaged into bins by sex, age (14 days) and height (1 cm). This takes a single pass
    and limits the training set to at most 32,000 bins regardless of input size.
    """
    bins = stage(
        training_examples.groupBy(
            "jk",
            floor(col("age_days") / 14).alias("fortnight"),
            floor("tinggi").alias("centimetre"),
        ).agg(
            count("*").alias("rows"),
            *[avg(name).alias(name) for name in ("age_days", "tinggi", "known_score")],
        )
    )
    if bins.isEmpty():
        return linear.Model(
            {linear.INTERCEPT: 0.0},
            "not fitted for want of known scores; the standard's median",
        )
    features = _build_features()
    label = col("known_score")
    estimator = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
    initial_weights = linear.fit(
        estimator, bins, features, label=label, weight=col("rows")
    )
    scaled_residual = (
        label - linear.weighted_sum(initial_weights, features)
    ) / _OUTLIER_THRESHOLD
    weights = linear.fit(
        estimator,
        bins,
        features,
        label=label,
        weight=col("rows") / (1 + scaled_residual**2),
    )
    return linear.Model(
        weights, f"fitted on {bins.agg(F.sum('rows')).first()[0]} examples"
    )


def score(examples: DataFrame, weights: linear.Weights) -> DataFrame:
    """Predict a z-score ``estimate`` for each row from `prepare_examples`, clipped to the plausible range."""
    prediction = linear.weighted_sum(weights, _build_features())
    estimate = least(
        greatest(prediction, lit(-MAX_PLAUSIBLE_Z_SCORE)), lit(MAX_PLAUSIBLE_Z_SCORE)
    )
    return examples.select("pengukuran_id", "known_score", estimate.alias("estimate"))


def _build_features() -> dict[str, Column]:
    # Growth is fastest in infancy, so the curves are smoother over the square root of age.
    age = 2 * sqrt(col("age_days") / MAX_AGE_DAYS) - 1
    height = (col("tinggi") - 85) / 15
    sex = when(col("jk") == "L", 1.0).otherwise(-1.0)
    features, power = {}, lit(1.0)
    for degree in range(_POLYNOMIAL_DEGREE + 1):
        if degree:
            power = power * age
            features[f"age{degree}"] = power
        features[f"age{degree}_height"] = power * height
        features[f"age{degree}_sex"] = power * sex
        features[f"age{degree}_height_sex"] = power * height * sex
    return features
