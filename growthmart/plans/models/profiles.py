"""Cluster villages by their malnutrition rates."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, lit, struct

from growthmart.functions.indicators import INDICATORS
from growthmart.plans.tallies import rate_exprs, aggregate_by_location
from growthmart.schemas import VILLAGE
from growthmart.session import run_concurrently

# k-means can converge to a poor local minimum, so run it with this many seeds and keep the lowest-cost model.
KMEANS_RUNS = 3


def compute_village_rates(
    facts: DataFrame, locations: DataFrame, min_facts: int
) -> DataFrame:
    """Return the four rates per village with at least ``min_facts`` facts, dropping rows with a null key or rate."""
    villages = aggregate_by_location(facts, locations, VILLAGE)
    return (
        villages.filter(col("facts") >= min_facts)
        .select(*VILLAGE, *rate_exprs())
        .dropna()
    )


def assign_profiles(villages: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each village a ``profile`` by k-means on unscaled rates, numbering clusters by ascending stunting rate."""
    if villages.isEmpty():
        return villages.withColumn("profile", lit(0))
    rate_cols = [indicator.rate for indicator in INDICATORS]
    features = villages.select(array_to_vector(array(*rate_cols)).alias("features"))
    fit_fns = [
        partial(KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.02).fit, features)
        for seed in range(KMEANS_RUNS)
    ]
    best_model = min(
        run_concurrently(villages.sparkSession, *fit_fns),
        key=lambda model: model.summary.trainingCost,
    )
    distances = [
        struct(
            sum(
                (col(name) - coord) ** 2 for name, coord in zip(rate_cols, centre)
            ).alias("distance"),
            lit(i).alias("n"),
        )
        for i, centre in enumerate(
            sorted(centre.tolist() for centre in best_model.clusterCenters())
        )
    ]
    return villages.withColumn("profile", array_min(array(*distances))["n"])
