"""Metrics by age, sex and birth cohort, and metrics deduplicated by child.

Functions that take cleaned ``measurements`` aggregate them per child before joining the
child table. This keeps the join small and avoids key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    year,
)

from growthmart.functions.growth import (
    UNDER_FIVE_MONTHS,
    age_in_months,
    classify,
    normalize_sex,
)
from growthmart.functions.indicators import STUNTING
from growthmart.functions.numeric import percent
from growthmart.functions.periods import month_start
from growthmart.plans.tallies import (
    RATE_COLUMNS,
    unpivot_indicators,
    rate_exprs,
    aggregate_counts,
)
from growthmart.schemas import MONTH, SCORE_COLUMNS, MEASUREMENT_DATE

# Age group labels, keyed by lower bound in months.
AGE_GROUPS = {0: "0-5", 6: "6-11", 12: "12-23", 24: "24-35", 36: "36-47", 48: "48-59"}

# Birth weight thresholds in kilograms. Values above the maximum are data entry errors, such as weights in grams.
LOW_BIRTH_WEIGHT = 2.5
MAX_BIRTH_WEIGHT = 7

# Growth chart percentiles, and the percentile_approx accuracy (the inverse of the relative rank error).
CHART_PERCENTILES = (3, 15, 50, 85, 97)
_PERCENTILE_ACCURACY = 1000


def compute_prevalence_by_age_and_sex(facts: DataFrame) -> DataFrame:
    """Compute yearly rates by age group and sex. ``facts`` must include the child's ``tgl_lahir`` and ``jk``."""
    age_group = coalesce(
        classify(age_in_months(), AGE_GROUPS, UNDER_FIVE_MONTHS), lit("other")
    )
    counts = aggregate_counts(
        facts,
        year(MEASUREMENT_DATE).alias("year"),
        age_group.alias("age_group"),
        normalize_sex().alias("jk"),
    )
    return counts.select("year", "age_group", "jk", "facts", *rate_exprs())


def compute_growth_percentiles(facts: DataFrame) -> DataFrame:
    """Compute approximate weight and height percentiles by sex and age in months for children under five."""
    quantiles = [percentile / 100 for percentile in CHART_PERCENTILES]
    measures = ["berat", "tinggi"]
    return (
        facts.select(
            normalize_sex().alias("jk"), age_in_months().alias("age_months"), *measures
        )
        .filter(
            col("jk").isNotNull()
            & col("age_months").between(0, UNDER_FIVE_MONTHS - 1)
            & (least(*measures) > 0)
        )
        .groupBy("jk", "age_months")
        .agg(
            count("*").alias("facts"),
            *[
                percentile_approx(measure, quantiles, _PERCENTILE_ACCURACY).alias(
                    measure
                )
                for measure in measures
            ],
        )
        .unpivot(["jk", "age_months", "facts"], measures, "measure_name", "curve")
        .select(
            "jk",
            "age_months",
            "measure_name",
            "facts",
            *[
                col("curve")[i].alias(f"p{percentile:02d}")
                for i, percentile in enumerate(CHART_PERCENTILES)
            ],
        )
    )


def compute_deduplicated_prevalence(
    measurements: DataFrame, children: DataFrame
) -> DataFrame:
    """Compute monthly rates from each child's latest measurement in the month."""
    latest_measurements = (
        measurements.groupBy("balita_id", month_start().alias(MONTH))
        .agg(
            F.max(struct(MEASUREMENT_DATE, "pengukuran_id", *SCORE_COLUMNS)).alias(
                "last"
            )
        )
        .join(children.select("balita_id"), "balita_id")
        .select(MONTH, "last.*")
    )
    return unpivot_indicators(
        aggregate_counts(latest_measurements, MONTH), MONTH
    ).select(MONTH, *RATE_COLUMNS)


def compute_stunting_by_birth_weight(
    measurements: DataFrame, children: DataFrame
) -> DataFrame:
    """Count children with a z-score, and those ever stunted, by birth year and birth weight group."""
    birth_weight = col("bb_lahir")
    weight_group = (
        when((birth_weight > 0) & (birth_weight < LOW_BIRTH_WEIGHT), "low")
        .when(birth_weight.between(LOW_BIRTH_WEIGHT, MAX_BIRTH_WEIGHT), "normal")
        .otherwise("unknown")
    )
    return (
        measurements.dropna(subset=STUNTING.score)
        .groupBy("balita_id")
        .agg(bool_or(STUNTING.is_case()).alias("was_stunted"))
        .join(children, "balita_id")
        .groupBy(
            year("tgl_lahir").alias("birth_year"), weight_group.alias("weight_group")
        )
        .agg(
            count("*").alias("children"), count_if("was_stunted").alias("ever_stunted")
        )
        .withColumn("rate", percent(col("ever_stunted"), col("children")))
    )
