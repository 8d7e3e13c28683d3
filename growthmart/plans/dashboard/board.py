"""Build all dashboard tables from the published star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_format, explode, inline, lit, struct

from growthmart.functions.indicators import INDICATORS
from growthmart.functions.numeric import collection_literal
from growthmart.functions.periods import Period
from growthmart.plans.dashboard import sheets
from growthmart.plans.facts import get_latest_month
from growthmart.plans.maps.layers import MAP_TABLE, village_map
from growthmart.plans.refresh.warehouse import read_published_facts
from growthmart.plans.tallies import aggregate_by_location
from growthmart.schemas import GROWTH_INDICES, MONTH, SCORE_COLUMNS
from growthmart.session import run_concurrently
from growthmart.sources.months import list_month_partitions
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Zone


@staging_scope()
def write_sheets(
    warehouse: Zone,
    boundaries: DataFrame,
    period: Period,
    results: Zone,
    excluded_villages: Sequence[str] = (),
    label_order: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite all sheet tables in ``results`` from a single warehouse snapshot and return them by name.

    Only the monthly trend ignores ``period``. It is computed once per snapshot, so switching to
    another period reads only that period's facts.
    """
    warehouse = warehouse.snapshot()
    snapshot_id = f"star-{warehouse.commits()[-1].name}"
    joined = read_published_facts(
        warehouse, "dim_pengukuran", "dim_status", period=period
    )
    facts = stage(
        joined.select("balita_id", "lokasi_id", *GROWTH_INDICES, *SCORE_COLUMNS)
    )
    locations = warehouse.read("dim_lokasi")
    village_counts = stage(aggregate_by_location(facts, locations, ["desa_kel"]))
    builders = {
        "indicator_cards": lambda: sheets.build_indicator_cards(facts),
        "monthly_trend": lambda: sheets.build_monthly_trend(
            read_published_facts(warehouse, "dim_pengukuran")
        ),
        "measurements_by_village": lambda: sheets.rank_villages(
            facts, locations, village_counts
        ),
        "prevalence_by_village": lambda: sheets.compute_village_prevalence(
            facts, locations, village_counts
        ),
        "children_by_sex": lambda: sheets.count_children_by_sex(
            facts, warehouse.read("dim_balita")
        ),
        "status_label_counts": lambda: sheets.count_status_labels(facts, label_order),
    }
    to_build = [
        name
        for name in builders
        if name != "monthly_trend" or not results.find(snapshot_id)
    ]
    build_map = partial(
        village_map,
        facts,
        locations,
        boundaries,
        excluded_villages,
        tallies=village_counts,
    )
    map_tables, *sheet_tables = run_concurrently(
        warehouse.spark, build_map, *[builders[name] for name in to_build]
    )
    results.replace_all(dict(zip(to_build, sheet_tables)) | map_tables, snapshot_id)
    return {name: results.read(name) for name in [*builders, MAP_TABLE]}


def get_default_month(warehouse: Zone, year: int | None) -> Period | None:
    """Return the latest month with published facts, restricted to ``year`` if given.

    Only months with facts have a partition, so the fact table is scanned only if it isn't partitioned by month.
    """
    spark = warehouse.spark
    fact_dirs = warehouse.current_folders("fact_gizi")
    if len(fact_dirs) == 1 and (
        partitions := list_month_partitions(spark, fact_dirs[0])
    ):
        month_starts = collection_literal(list(partitions), "array<string>").cast(
            "array<date>"
        )
        months = spark.range(0, 1, 1, 1).select(explode(month_starts).alias(MONTH))
    else:
        months = warehouse.read("fact_gizi")
    return get_latest_month(months.filter(Period(year).holds(MONTH)), MONTH)


def collect_dashboard_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the plotted metrics as ``(sheet, member, metric, figure)``, plus ``sort_position`` for status labels."""

    def unpivot_sheet(
        sheet: str, member: Column, *metrics: tuple[Column, str]
    ) -> DataFrame:
        pairs = [
            struct(name.alias("metric"), col(value).cast("double").alias("figure"))
            for name, value in metrics
        ]
        position = (
            col("sort_position")
            if sheet == "status_label_counts"
            else lit(None).cast("int")
        )
        return tables[sheet].select(
            lit(sheet).alias("sheet"),
            member.alias("member"),
            inline(array(*pairs)),
            position.alias("sort_position"),
        )

    def as_metrics(*names: str) -> list[tuple[Column, str]]:
        return [(lit(name), name) for name in names]

    village = col("desa_kel")
    indicator_rate = (col("indicator"), "rate")
    return reduce(
        DataFrame.unionByName,
        [
            unpivot_sheet("indicator_cards", lit(None).cast("string"), indicator_rate),
            unpivot_sheet(
                "monthly_trend",
                date_format(MONTH, "yyyy-MM"),
                *as_metrics(*[ind.rate for ind in INDICATORS]),
            ),
            unpivot_sheet(
                "measurements_by_village", village, *as_metrics("measurements")
            ),
            unpivot_sheet("prevalence_by_village", village, indicator_rate),
            unpivot_sheet("children_by_sex", col("jk"), *as_metrics("children")),
            unpivot_sheet(
                "status_label_counts",
                col("status_label"),
                (col("index_name"), "scored"),
            ),
            unpivot_sheet("stunting_map", village, *as_metrics("rate", "lon", "lat")),
        ],
    )
