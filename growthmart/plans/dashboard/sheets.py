"""One transformation per dashboard sheet.

``facts`` may come from the store or the published star schema, and is already filtered to a period.
Rates count measurements rather than children, and use z-scores rather than labels. Villages are grouped
by cleaned name only, which merges case variants as well as different villages with the same name.
Village sheets accept ``tallies``, the facts pre-aggregated by village name, if already computed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    month,
    nullif,
    struct,
    try_element_at,
    when,
    year,
)

from growthmart.functions.indicators import INDICATORS, Indicator, format_percent_fixed
from growthmart.functions.numeric import collection_literal
from growthmart.functions.periods import month_start
from growthmart.operators.numbering import number_rows
from growthmart.plans.tallies import (
    RATE_COLUMNS,
    unpivot_indicators,
    count_aggs,
    excess,
    rate_exprs,
    sum_aggs,
    aggregate_counts,
    aggregate_by_location,
    with_target_messages,
)
from growthmart.schemas import MONTH, SCORE_COLUMN_BY_INDEX, MEASUREMENT_DATE


def build_indicator_cards(
    facts: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Return one row per indicator with its rate, target comparison and display text, even if ``facts`` is empty."""
    indicator_rates = unpivot_indicators(
        aggregate_counts(facts, indicators=indicators), indicators=indicators
    )
    return with_target_messages(indicator_rates).select(
        *RATE_COLUMNS,
        col("target").cast("double"),
        when(excess() < 0, col("rate")).alias("below_target"),
        when(excess() > 0, col("rate")).alias("above_target"),
        "percent_label",
        "met_message",
        "missed_message",
    )


def build_monthly_trend(
    facts: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Return the rates for each month with facts, as numbers and as formatted axis labels."""
    labels = [
        format_percent_fixed(col(ind.cases), col(ind.measured)).alias(
            f"{ind.name}_text"
        )
        for ind in indicators
    ]
    monthly_counts = aggregate_counts(
        facts.filter(col(MEASUREMENT_DATE).isNotNull()),
        month_start().alias(MONTH),
        indicators=indicators,
    )
    return monthly_counts.select(MONTH, *rate_exprs(indicators), *labels)


def rank_villages(
    facts: DataFrame, locations: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Rank villages by descending measurement count, breaking ties by name."""
    tallies = (
        aggregate_by_location(facts, locations, ["desa_kel"])
        if tallies is None
        else tallies
    )
    village_counts = tallies.select("desa_kel", col("facts").alias("measurements"))
    ranked = number_rows(
        village_counts,
        "sort_position",
        [desc("measurements"), asc_nulls_last("desa_kel")],
    )
    return ranked.select("desa_kel", "measurements", "sort_position")


def compute_village_prevalence(
    facts: DataFrame, locations: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Return prevalence rates, with one row per village and indicator."""
    tallies = (
        aggregate_by_location(facts, locations, ["desa_kel"])
        if tallies is None
        else tallies
    )
    return unpivot_indicators(tallies, "desa_kel").select("desa_kel", *RATE_COLUMNS)


def count_children_by_sex(facts: DataFrame, children: DataFrame) -> DataFrame:
    """Count the children with at least one row in ``facts``, by sex."""
    measured_children = children.join(
        facts.select("balita_id").distinct(), "balita_id", "left_semi"
    )
    return measured_children.groupBy("jk").agg(count("*").alias("children"))


def count_status_labels(
    facts: DataFrame, label_order: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Count non-null z-scores per growth index and status label, and assign each label a sort position.

    By default, labels sort by code point with nulls first. If ``label_order`` is given, the labels it lists
    for each index sort first and nulls sort last.
    """
    sort_columns = [col("status_label")]
    if label_order is not None:
        ordered_labels = try_element_at(
            collection_literal(dict(label_order), "map<string,array<string>>"),
            "index_name",
        )
        label_position = nullif(
            array_position(ordered_labels, col("status_label")), lit(0)
        )
        sort_columns = [label_position.asc_nulls_last(), asc_nulls_last("status_label")]
    index_structs = [
        struct(
            lit(index).alias("index_name"),
            col(index).alias("status_label"),
            col(score).alias("scored"),
        )
        for index, score in SCORE_COLUMN_BY_INDEX.items()
    ]
    label_counts = (
        facts.groupBy(*SCORE_COLUMN_BY_INDEX)
        .agg(*[count(score).alias(score) for score in SCORE_COLUMN_BY_INDEX.values()])
        .select(inline(array(*index_structs)))
        .groupBy("index_name", "status_label")
        .agg(F.sum("scored").alias("scored"))
    )
    # Labels are free text with unbounded cardinality, so rank them globally and then offset the ranks per index.
    ranked = number_rows(label_counts, "rank", ["index_name", *sort_columns])
    min_ranks = broadcast(
        ranked.groupBy("index_name").agg(F.min("rank").alias("first"))
    )
    position = (col("rank") - col("first") + 1).cast("int").alias("sort_position")
    return ranked.join(min_ranks, "index_name").select(*label_counts.columns, position)


def list_periods(facts: DataFrame) -> DataFrame:
    """Return the distinct years and months in ``facts``, flagging the latest month of each year."""
    return _flag_latest_month(
        _with_year_and_month(facts).select("year", "month").distinct()
    )


def build_latest_month_cards(facts: DataFrame) -> DataFrame:
    """Return the rates and target comparisons for each year's latest month with facts."""
    latest = _flag_latest_month(
        aggregate_counts(_with_year_and_month(facts), "year", "month")
    ).filter("is_latest")
    verdict = (
        when(excess() < 0, "below")
        .when(excess() == 0, "equal")
        .when(excess() > 0, "above")
    )
    return unpivot_indicators(latest, "year", "month").select(
        "year", "month", *RATE_COLUMNS, verdict.alias("verdict")
    )


def compute_date_range_prevalence(
    facts: DataFrame, locations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each village's rates inside and outside an inclusive date range."""
    village_counts = aggregate_by_location(
        facts,
        locations,
        ["desa_kel"],
        in_set=col(MEASUREMENT_DATE).between(start_date, end_date),
    )
    return village_counts.select("desa_kel", "in_set", "facts", *rate_exprs())


def build_filter_cube(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate village metrics for every year and month filter combination; null means "all".

    Each child belongs to one health post, so distinct child counts per post can be summed to village level.
    """
    period_groupings = [("year", "month"), ("year",), ("month",), ()]
    return (
        _with_year_and_month(facts)
        .groupingSets(
            [("lokasi_id", *grouping) for grouping in period_groupings],
            "lokasi_id",
            "year",
            "month",
        )
        .agg(count_distinct("balita_id").alias("children"), *count_aggs())
        .join(locations, "lokasi_id", "left")
        .groupBy("desa_kel", "year", "month")
        .agg(F.sum("children").alias("children"), *sum_aggs())
        .select("desa_kel", "year", "month", "facts", "children", *rate_exprs())
    )


def _with_year_and_month(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {"year": year(MEASUREMENT_DATE), "month": month(MEASUREMENT_DATE)}
    )


def _flag_latest_month(months: DataFrame) -> DataFrame:
    return months.withColumn(
        "is_latest", col("month") == F.max("month").over(Window.partitionBy("year"))
    )
