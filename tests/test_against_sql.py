"""Check every job that can be expressed in SQL against its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from growthmart.plans.dashboard import jobs as dashboard
from growthmart.plans.dashboard import sql as dashboard_sql
from growthmart.plans.follow_up import jobs as follow_up
from growthmart.plans.follow_up import sql as follow_up_sql
from growthmart.plans.loading import jobs as loading
from growthmart.plans.loading import sql as loading_sql
from growthmart.plans.maps import jobs as maps
from growthmart.plans.maps import sql as maps_sql
from growthmart.plans.prevalence import jobs as prevalence
from growthmart.plans.prevalence import sql as prevalence_sql
from growthmart.plans.quality import jobs as quality
from growthmart.plans.quality import sql as quality_sql
from growthmart.plans.refresh import jobs as refresh
from growthmart.plans.refresh import sql as refresh_sql
from growthmart.streaming import jobs as streaming
from growthmart.streaming import sql as streaming_sql
from tests.support import SCENARIO_FIXTURES
from tests.support.compare import assert_same_table, run_sql

REFERENCE_QUERIES = {
    loading.register_first_load: loading_sql.FIRST_LOAD_CHILDREN,
    loading.register_incremental_load: loading_sql.NEW_MEASUREMENTS,
    loading.load_new_locations: loading_sql.NEW_LOCATIONS,
    loading.load_new_children: loading_sql.NEW_CHILDREN,
    loading.register_load_outcomes: loading_sql.LOAD_OUTCOMES,
    loading.register_lossless_load: loading_sql.LOSSLESS_LOAD_GAINS,
    loading.register_monthly_catch_up: loading_sql.MONTHLY_LOAD_PROGRESS,
    loading.register_corrections_upsert: loading_sql.MEASUREMENT_CORRECTIONS,
    loading.store_compaction: loading_sql.STORED_MONTHS,
    loading.constraint_audit: loading_sql.CONSTRAINT_VIOLATIONS,
    refresh.register_to_trend: refresh_sql.NEW_SITE_TREND,
    refresh.daily_refresh: refresh_sql.JOINED_STAR,
    refresh.extract_snapshot: refresh_sql.SNAPSHOT_PROFILE,
    refresh.clean_children: refresh_sql.CLEAN_CHILDREN,
    refresh.clean_measurements: refresh_sql.CLEAN_MEASUREMENTS,
    refresh.clean_locations: refresh_sql.CLEAN_LOCATIONS,
    refresh.build_fact_gizi: refresh_sql.FACT_TABLE,
    refresh.build_dim_status: refresh_sql.STATUS_DIMENSION,
    refresh.build_dim_date: refresh_sql.DATE_DIMENSION,
    refresh.build_dim_pengukuran: refresh_sql.MEASUREMENT_DIMENSION,
    refresh.warehouse_replace_load: refresh_sql.CHILD_DIMENSION,
    refresh.refresh_changed_months: refresh_sql.RESTATED_MONTHS,
    dashboard.dashboard_tables: dashboard_sql.DASHBOARD_FIGURES,
    dashboard.indicator_cards: dashboard_sql.INDICATOR_CARDS,
    dashboard.monthly_trend: dashboard_sql.MONTHLY_TREND,
    dashboard.measurements_by_village: dashboard_sql.VILLAGE_RANKING,
    dashboard.prevalence_by_village: dashboard_sql.VILLAGE_PREVALENCE,
    dashboard.children_by_sex: dashboard_sql.CHILDREN_BY_SEX,
    dashboard.status_label_counts: dashboard_sql.LABEL_COUNTS,
    dashboard.period_choices: dashboard_sql.PERIOD_CHOICES,
    dashboard.latest_month_cards: dashboard_sql.LATEST_MONTH_CARDS,
    dashboard.date_set_prevalence: dashboard_sql.SPAN_PREVALENCE,
    dashboard.period_filter_cube: dashboard_sql.FILTER_CUBE,
    maps.stunting_map: maps_sql.STUNTING_MAP,
    maps.village_geometry_collect: maps_sql.COLLECTED_GEOMETRIES,
    maps.village_geometry_parts: maps_sql.GEOMETRIES_IN_PAIRS,
    maps.boundary_centroids: maps_sql.GEOMETRY_METRICS,
    maps.boundary_match_audit: maps_sql.MATCH_AUDIT,
    maps.boundary_name_suggestions: maps_sql.NAME_SUGGESTIONS,
    maps.prevalence_map_by_hierarchy: maps_sql.PREVALENCE_LAYER,
    maps.stunting_hotspots: maps_sql.STUNTING_HOTSPOTS,
    maps.smoothed_stunting_map: maps_sql.SMOOTHED_STUNTING,
    quality.cleaning_funnel: quality_sql.CLEANING_FUNNEL,
    quality.duplicate_nik_report: quality_sql.SHARED_NIKS,
    quality.conflicting_readings: quality_sql.CONFLICTING_READINGS,
    quality.label_score_crosstab: quality_sql.LABELS_AGAINST_SCORES,
    quality.implausible_measurements: quality_sql.IMPLAUSIBLE_MEASUREMENTS,
    quality.location_variant_merge: quality_sql.POST_MERGES,
    quality.child_identity_clusters: quality_sql.IDENTITY_CLUSTERS,
    quality.store_duplicate_repair: quality_sql.REPAIRED_MEASUREMENTS,
    quality.store_date_recovery: quality_sql.RECOVERED_DATES,
    quality.delivery_lag_by_centre: quality_sql.DELIVERY_LAGS,
    quality.star_integrity_audit: quality_sql.STAR_INTEGRITY,
    quality.positional_key_drift: quality_sql.POSITIONAL_DRIFT,
    prevalence.prevalence_rollup: prevalence_sql.AREA_ROLLUP,
    prevalence.prevalence_by_age_sex: prevalence_sql.AGE_AND_SEX_PREVALENCE,
    prevalence.case_count_distribution: prevalence_sql.CASE_COUNT_SHARES,
    prevalence.worst_villages_by_regency: prevalence_sql.WORST_VILLAGES,
    prevalence.target_miss_streaks: prevalence_sql.MISSED_TARGET_STREAKS,
    prevalence.trend_year_over_year: prevalence_sql.YEAR_OVER_YEAR,
    prevalence.score_medians_by_district: prevalence_sql.SCORE_MEDIANS,
    prevalence.weighing_coverage: prevalence_sql.WEIGHING_COVERAGE,
    prevalence.child_level_prevalence: prevalence_sql.ONCE_PER_CHILD_PREVALENCE,
    prevalence.stunting_by_birth_weight: prevalence_sql.STUNTING_BY_BIRTH_WEIGHT,
    follow_up.child_location_history: follow_up_sql.LOCATION_STAYS,
    follow_up.child_latest_status: follow_up_sql.LATEST_STATUS,
    follow_up.status_transitions: follow_up_sql.BAND_TRANSITIONS,
    follow_up.growth_faltering: follow_up_sql.GROWTH_FALTERING,
    follow_up.wasting_episodes: follow_up_sql.WASTING_EPISODES,
    follow_up.overdue_children: follow_up_sql.OVERDUE_CHILDREN,
    streaming.stream_register_ingest: streaming_sql.INGESTED_DAYS,
    streaming.stream_register_dedup: streaming_sql.DISTINCT_REGISTER,
    streaming.stream_fact_append: streaming_sql.LIVE_FACTS,
    streaming.stream_village_prevalence: streaming_sql.VILLAGE_MONTH_RATES,
    streaming.stream_child_status: streaming_sql.WEIGHT_STATUS,
}

# Columns with implementation-defined values, excluded from the comparison. Each topic's tests check their invariants.
SURROGATE_KEY_COLUMNS = {
    loading.register_first_load: ["balita_id", "lokasi_id"],
    loading.register_incremental_load: ["pengukuran_id", "balita_id"],
    loading.load_new_locations: ["lokasi_id"],
    loading.load_new_children: ["balita_id", "lokasi_id"],
    streaming.stream_register_ingest: ["berat", "tinggi"],
}


@pytest.fixture(scope="module")
def results(request):
    """Yield the input directory and result future for each selected job and scenario.

    Small jobs spend most of their time in query planning, so several run concurrently.
    """
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)

    def submit(job, setting):
        session, data_dir = map(request.getfixturevalue, SCENARIO_FIXTURES[setting])
        return data_dir, pool.submit(lambda: job(session, data_dir).toArrow())

    yield {(case["job"], case["setting"]): submit(**case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SCENARIO_FIXTURES)
@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(results, job, setting):
    data_dir, future = results[job, setting]
    assert_same_table(
        future.result().drop_columns(SURROGATE_KEY_COLUMNS.get(job, [])),
        run_sql(data_dir, REFERENCE_QUERIES[job]),
    )
