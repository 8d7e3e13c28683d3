"""Linear models fitted with MLlib and persisted as small tables of named weights.

The tables are human-readable and queryable with SQL, and scoring needs only a column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit

from growthmart.functions.numeric import collection_literal
from growthmart.sources.zone import Zone

INTERCEPT = "intercept"
Weights = dict[str, float]


class Model(NamedTuple):
    """Model weights and a description (``basis``) of how they were derived."""

    weights: Weights
    basis: str


def fit(
    estimator: Estimator,
    examples: DataFrame,
    features: Mapping[str, Column],
    **extra_cols: Column,
) -> Weights:
    """Fit the estimator and return its weights by name. ``extra_cols`` are additional inputs, such as ``label``."""
    inputs = {"features": array_to_vector(array(*features.values())), **extra_cols}
    model = estimator.fit(
        examples.select([column.alias(name) for name, column in inputs.items()])
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def weighted_sum(weights: Weights, features: Mapping[str, Column]) -> Column:
    """Return the intercept plus the weighted sum of features. Raises ``KeyError`` if a weight has no feature."""
    terms = [
        features[name] * weight for name, weight in weights.items() if name != INTERCEPT
    ]
    return sum(terms, lit(weights[INTERCEPT]))


def train_or_load_weights(
    model_zone: Zone, name: str, train_fn: Callable[[], Model], retrain: bool
) -> Weights:
    """Train the model and save it under ``name``, or load the saved weights if ``retrain`` is false."""
    if not retrain:
        return dict(model_zone.read(name).select("term", "weight").collect())
    weights, basis = train_fn()
    terms = explode(collection_literal(weights, "map<string,double>")).alias(
        "term", "weight"
    )
    model_zone.replace(
        name,
        model_zone.spark.range(0, 1, 1, 1).select(terms, lit(basis).alias("basis")),
    )
    return weights
