"""Metrics by area. ``facts`` must include the child's ``lokasi_id``, and ``locations`` must be cleaned.

Each child belongs to one health post, so distinct child counts are additive across posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    row_number,
    sequence,
    when,
    year,
)

from growthmart.functions.growth import UNDER_FIVE_MONTHS, case_count, is_plausible
from growthmart.functions.indicators import STUNTING, Indicator
from growthmart.functions.numeric import percent
from growthmart.functions.periods import month_index, month_start
from growthmart.operators.joins import skew_aware_join
from growthmart.operators.medians import describe_by_group
from growthmart.plans.tallies import (
    unpivot_indicators,
    count_aggs,
    excess,
    rate_exprs,
    sum_aggs,
    aggregate_by_location,
)
from growthmart.schemas import (
    DISTRICT,
    LEVELS,
    MONTH,
    REGENCY,
    SCORE_COLUMNS,
    VILLAGE,
    MEASUREMENT_DATE,
)
from growthmart.sources.scratch import stage

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def rollup_by_area(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up monthly metrics by area. ``area_level`` is the hierarchy depth: 0 is national, 6 is a health post."""
    area_level = (len(LEVELS) - bit_count(grouping_id())).alias("area_level")
    return (
        facts.groupBy("lokasi_id", month_start().alias(MONTH))
        .agg(count_distinct("balita_id").alias("children"), *count_aggs())
        .join(locations, "lokasi_id", "left")
        .groupingSets(
            [(MONTH, *LEVELS[:depth]) for depth in range(len(LEVELS) + 1)],
            MONTH,
            *LEVELS,
        )
        .agg(area_level, F.sum("children").alias("children"), *sum_aggs())
        .select(MONTH, "area_level", *LEVELS, "facts", "children", *rate_exprs())
    )


def compute_case_count_shares(facts: DataFrame) -> DataFrame:
    """Count facts and children by post, year and number of out-of-range z-scores, with each group's share of facts."""
    return (
        facts.groupBy(
            "lokasi_id",
            year(MEASUREMENT_DATE).alias("year"),
            case_count().alias("jumlahkasus"),
        )
        .agg(count("*").alias("facts"), count_distinct("balita_id").alias("children"))
        .withColumn(
            "share",
            percent(
                col("facts"),
                F.sum("facts").over(Window.partitionBy("lokasi_id", "year")),
            ),
        )
    )


def rank_worst_villages(
    facts: DataFrame,
    locations: DataFrame,
    top: int,
    min_measured: int,
    indicator: Indicator = STUNTING,
) -> DataFrame:
    """Return the ``top`` villages by rate per year and regency, among those with at least ``min_measured`` scores."""
    villages = aggregate_by_location(
        facts, locations, VILLAGE, [indicator], year=year(MEASUREMENT_DATE)
    ).dropna(subset=VILLAGE)
    rank_window = Window.partitionBy("year", *REGENCY).orderBy(
        desc("rate"), desc("measured"), "kec", "desa_kel"
    )
    return (
        unpivot_indicators(villages, "year", *VILLAGE, indicators=[indicator])
        .filter(col("measured") >= min_measured)
        .select(
            "year",
            *VILLAGE,
            "cases",
            "measured",
            "rate",
            row_number().over(rank_window).alias("village_rank"),
        )
        .filter(col("village_rank") <= top)
    )


def find_missed_target_streaks(
    facts: DataFrame, locations: DataFrame, min_months: int
) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive calendar months in which a village exceeded a target rate."""
    monthly_counts = aggregate_by_location(
        facts, locations, VILLAGE, month_start=month_start()
    ).dropna(subset=VILLAGE)
    partition_cols = (*VILLAGE, "indicator")
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index(MONTH) - row_number().over(
        Window.partitionBy(*partition_cols).orderBy(MONTH)
    )
    return (
        unpivot_indicators(monthly_counts, *VILLAGE, MONTH)
        .filter(excess() > 0)
        .withColumn("run", streak_id)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            count("*").cast("int").alias("streak_months"),
        )
        .filter(col("streak_months") >= min_months)
        .drop("run")
    )


def compare_year_over_year(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each regency's monthly rates with its prior-year and trailing 12-month rates."""
    month_window = Window.partitionBy(*REGENCY, "indicator").orderBy("month_number")

    def pooled_rate(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return percent(F.sum("cases").over(frame), F.sum("measured").over(frame))

    monthly_counts = aggregate_by_location(
        facts, locations, REGENCY, month_start=month_start()
    )
    return (
        unpivot_indicators(monthly_counts, *REGENCY, MONTH)
        .withColumn("month_number", month_index(MONTH))
        .withColumns(
            {
                "rate_year_before": pooled_rate(-12, -12),
                "rate_12_months": pooled_rate(-11, 0),
            }
        )
        .select(
            *REGENCY, MONTH, "indicator", "rate", "rate_year_before", "rate_12_months"
        )
    )


def compute_score_medians(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the count, exact median and standard deviation of plausible values per district, year and z-score."""
    districts = locations.select("lokasi_id", *DISTRICT)
    joined = skew_aware_join(
        facts,
        districts,
        ["lokasi_id"],
        "left",
        spread_by=["pengukuran_id"],
        unique=True,
    )
    plausible_scores = [
        when(is_plausible(col(score)), col(score)).alias(score)
        for score in SCORE_COLUMNS
    ]
    scores = joined.select(
        *DISTRICT, year(MEASUREMENT_DATE).alias("year"), *plausible_scores
    )
    stats = describe_by_group(scores, [*DISTRICT, "year"], SCORE_COLUMNS)
    return stats.toDF(
        *DISTRICT, "year", "score_name", "scored", "median_score", "sd_score"
    )


def compute_weighing_coverage(facts: DataFrame, children: DataFrame) -> DataFrame:
    """Count eligible and weighed children under five per health post, for each month that has any facts.

    ``facts`` must also include the child's ``tgl_lahir``.
    """
    age_months = month_index(MEASUREMENT_DATE) - month_index("tgl_lahir")
    eligible_child_id = when(
        age_months.between(0, UNDER_FIVE_MONTHS - 1), col("balita_id")
    )
    by_post_month = facts.groupBy("lokasi_id", month_start().alias(MONTH))
    weighed_counts = stage(
        by_post_month.agg(count_distinct(eligible_child_id).alias("weighed"))
    )
    # Small enough to broadcast: at most one row per calendar month.
    reporting_months = broadcast(weighed_counts.select(MONTH).distinct())
    return (
        _count_eligible_children(children)
        .join(reporting_months, MONTH, "left_semi")
        .join(weighed_counts, ["lokasi_id", MONTH], "left")
        .fillna(0, ["weighed"])
        .withColumn("coverage", percent(col("weighed"), col("due")))
    )


def _count_eligible_children(children: DataFrame) -> DataFrame:
    """Return ``(lokasi_id, month_start, due)`` from a running sum of births (+1) and fifth birthdays (-1).

    This needs two rows per child, compared with 60 to explode every eligible month.
    """
    birth_month = month_start("tgl_lahir")
    deltas = create_map(
        birth_month, lit(1), add_months(birth_month, UNDER_FIVE_MONTHS), lit(-1)
    )
    post_window = Window.partitionBy("lokasi_id").orderBy("since")
    months = sequence("since", add_months("until", -1), expr("INTERVAL 1 MONTH"))
    return (
        children.dropna(subset=["lokasi_id", "tgl_lahir"])
        .select("lokasi_id", explode(deltas).alias("since", "step"))
        .groupBy("lokasi_id", "since")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "due": F.sum("step").over(post_window),
                "until": lead("since").over(post_window),
            }
        )
        .filter(col("due") > 0)
        .select("lokasi_id", explode(months).alias(MONTH), "due")
    )


def estimate_distinct_children(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count facts and estimate distinct children per province and year, with totals, in one pass using HLL sketches."""
    grain = get(lit(["prov_year", "prov", "year", "all"]), grouping_id().cast("int"))
    return (
        facts.groupBy("lokasi_id", year(MEASUREMENT_DATE).alias("year"))
        .agg(
            count("*").alias("facts"),
            hll_sketch_agg("balita_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .join(locations, "lokasi_id", "left")
        .cube("prov", "year")
        .agg(
            grain.alias("grain"),
            F.sum("facts").alias("facts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("children"),
        )
        .select("grain", "prov", "year", "facts", "children")
    )
