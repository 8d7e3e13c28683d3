"""Test approximate aggregates against exact results, and models against held-out data."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from growthmart.plans.models import jobs as models
from growthmart.plans.models import sql as models_sql
from growthmart.plans.prevalence import jobs as prevalence
from growthmart.plans.prevalence import sql as prevalence_sql
from growthmart.sources.zone import Zone
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
)
from tests.support.tables import (
    child,
    location_row,
    measurement_row,
    read_rows,
    write_tables,
)

RATES = ["stunting_rate", "wasting_rate", "underweight_rate", "overweight_rate"]


def test_approx_distinct_child_count_is_within_five_percent(setting):
    estimated = prevalence.estimate_children_measured(*setting).toArrow()
    exact = run_sql(setting[1], prevalence_sql.EXACT_CHILDREN_MEASURED)
    assert_same_table(
        estimated.drop_columns("children"), exact.drop_columns("children")
    )
    exact_counts = {
        (row["grain"], row["prov"], row["year"]): row["children"]
        for row in exact.to_pylist()
    }
    for row in estimated.to_pylist():
        assert row["children"] == pytest.approx(
            exact_counts[row["grain"], row["prov"], row["year"]], rel=0.05, abs=2
        )


def test_growth_percentile_rank_error_is_within_half_a_percent(setting):
    exact = run_sql(setting[1], prevalence_sql.SORTED_SIZES_BY_AGE).to_pylist()
    sizes_by_group = {
        (row["jk"], row["age_months"], row["measure_name"]): row["sizes"]
        for row in exact
    }
    for row in collect_rows(prevalence.estimate_growth_percentiles(*setting)):
        sizes = sizes_by_group.pop((row["jk"], row["age_months"], row["measure_name"]))
        assert row["facts"] == len(sizes)
        for percentile in (3, 15, 50, 85, 97):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(sizes)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(sizes) + 1), len(sizes)
            )
            assert (
                sizes[min_rank - 1] <= row[f"p{percentile:02d}"] <= sizes[max_rank - 1]
            )
    assert not sizes_by_group


def test_forecast_is_no_worse_than_seasonal_naive_baseline(setting):
    forecast = models.prevalence_forecast(*setting).toArrow()
    outcomes = run_sql(setting[1], models_sql.FORECAST_OUTCOMES)
    assert_same_table(
        forecast.drop_columns("estimate"), outcomes.drop_columns("rate_year_before")
    )
    assert all(0 <= estimate <= 100 for estimate in forecast["estimate"].to_pylist())
    join_keys = ["prov", "kab_kota", "indicator", "month_start"]
    joined = (
        forecast.select([*join_keys, "estimate"])
        .join(outcomes, join_keys)
        .to_pandas()
        .dropna()
    )
    error, baseline_error = (
        joined.measured
        @ joined[["estimate", "rate_year_before"]].sub(joined.actual_rate, axis=0).abs()
    )
    assert error <= baseline_error


def area_under_roc(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return np.mean((differences > 0) + (differences == 0) / 2)


def test_risk_is_a_probability_for_every_child_at_risk(setting):
    scored = models.stunting_risk_model(*setting).toArrow()
    assert_same_table(
        scored.drop_columns("risk"), run_sql(setting[1], models_sql.CHILDREN_AT_RISK)
    )
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())


def test_risk_model_ranks_holdout_cases_and_reproduces_scores_after_reload(
    spark, sample_dir, out_dir
):
    scored = models.stunting_risk_model(spark, sample_dir, out_dir).toArrow()
    labelled = scored.drop_null()
    risk, last_score, labels = (
        labelled[name].to_numpy() for name in ("risk", "last_score", "became_stunted")
    )
    assert area_under_roc(risk, labels) > area_under_roc(-last_score, labels) - 0.02
    assert risk.mean() == pytest.approx(labels.mean(), abs=0.07)
    assert_same_table(
        models.stunting_risk_model(spark, sample_dir, out_dir, retrain=False).toArrow(),
        scored,
    )


def write_store_since(source_dir, start_date, target_dir, **overrides):
    """Copy the store, keeping measurements from ``start_date`` on and applying ``overrides`` to those from 2023."""
    store = {
        table: read_rows(source_dir, table)
        for table in ("lokasi", "balita", "pengukuran")
    }
    recent_rows = [
        row
        for row in store["pengukuran"]
        if (row["tanggal_pengukuran"] or date.min) >= start_date
    ]
    store["pengukuran"] = [
        row | overrides if row["tanggal_pengukuran"].year == 2023 else row
        for row in recent_rows
    ]
    return write_tables(target_dir, **store)


def test_risk_model_fits_short_history_without_leaking_future_data(
    spark, sample_dir, tmp_path, out_dir
):
    scored_df = models.stunting_risk_model(
        spark,
        write_store_since(sample_dir, date(2022, 1, 1), tmp_path / "real"),
        out_dir,
    )
    assert (
        Zone(spark, f"{out_dir}/models")
        .read("stunting_risk")
        .first()
        .basis.startswith("fitted on")
    )
    labelled = scored_df.toArrow().drop_null()
    risk, last_score, labels = (
        labelled[name].to_numpy() for name in ("risk", "last_score", "became_stunted")
    )
    assert area_under_roc(risk, labels) > area_under_roc(-last_score, labels) - 0.02
    assert risk.mean() == pytest.approx(labels.mean(), abs=0.1)
    altered_dir = write_store_since(
        sample_dir, date(2022, 1, 1), tmp_path / "altered", zs_tb_u=-4.0
    )
    altered_scored_df = models.stunting_risk_model(spark, altered_dir)
    assert_same_rows(
        *[
            collect_rows(df.select("balita_id", "risk"))
            for df in (scored_df, altered_scored_df)
        ]
    )


def test_risk_model_falls_back_to_prevalence_and_reports_unfitted_without_training_data(
    spark, tmp_path, out_dir
):
    measurements = [
        measurement_row(n, n, zs_tb_u=score)
        for n, score in enumerate([-3.0, -1.0, 0.0, 1.0])
    ]
    data_dir = write_tables(
        tmp_path / "in", balita=[child(n) for n in range(4)], pengukuran=measurements
    )
    short_risk, average_risk, tall_risk = (
        row.risk
        for row in sorted(
            models.stunting_risk_model(spark, data_dir, out_dir).collect()
        )
    )
    assert short_risk > average_risk > tall_risk and average_risk == pytest.approx(
        1.5 / 5
    )
    assert (
        Zone(spark, f"{out_dir}/models")
        .read("stunting_risk")
        .first()
        .basis.startswith("not fitted")
    )


def test_forecast_uses_oldest_month_of_history(spark, tmp_path):
    scores_by_date = {
        date(22, 5, 5): 0.0,
        date(2002, 5, 5): -3.0,
        date(2022, 5, 5): 0.0,
    }
    measurements = [
        measurement_row(day.year, tanggal_pengukuran=day, zs_tb_u=score)
        for day, score in scores_by_date.items()
    ]
    data_dir = write_tables(
        tmp_path, lokasi=[location_row(1)], balita=[child(1)], pengukuran=measurements
    )
    for row in models.prevalence_forecast(spark, data_dir).collect():
        assert (
            0 < row.estimate < 1e-6
            if row.indicator == "stunting"
            else row.estimate == 0
        )


def test_imputation_is_finite_for_all_missing_and_holdout_scores(setting):
    scored = models.zscore_imputation_model(*setting).toArrow()
    assert_same_table(
        scored.drop_columns("estimate"),
        run_sql(setting[1], models_sql.SCORES_TO_ESTIMATE),
    )
    assert np.isfinite(scored["estimate"].to_numpy()).all()


def test_imputation_is_accurate_and_saved_model_needs_no_history(
    spark, sample_dir, tmp_path, out_dir
):
    labelled = (
        models.zscore_imputation_model(spark, sample_dir, out_dir)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    baseline_mae = (labelled.known_score - labelled.known_score.mean()).abs().mean()
    assert (labelled.estimate - labelled.known_score).abs().mean() < baseline_mae / 5

    measurements = [
        measurement_row(n, tinggi=height, zs_tb_u=None)
        for n, height in enumerate([76.0, 86.0])
    ]
    new_site_dir = write_tables(
        tmp_path / "in",
        balita=[child(1, tgl_lahir=date(2020, 10, 5))],
        pengukuran=measurements,
    )
    short_row, average_row = sorted(
        models.zscore_imputation_model(
            spark, new_site_dir, out_dir, retrain=False
        ).collect()
    )
    assert short_row.estimate < -2 < average_row.estimate


@pytest.mark.parametrize(
    ("job", "first_unknown_day", "columns"),
    [
        (
            models.prevalence_forecast,
            date(2022, 10, 1),
            ["prov", "kab_kota", "indicator", "month_start", "estimate"],
        ),
        (models.stunting_risk_model, date(2023, 1, 1), ["balita_id", "risk"]),
        (
            models.zscore_imputation_model,
            date(2023, 1, 1),
            ["pengukuran_id", "estimate"],
        ),
    ],
    ids=["forecast", "risk", "scores"],
)
def test_models_do_not_leak_future_data(
    spark, awkward_dir, tmp_path, job, first_unknown_day, columns
):
    store = {
        table: read_rows(awkward_dir, table)
        for table in ("lokasi", "balita", "pengukuran")
    }
    original_dir = write_tables(tmp_path / "real", **store)
    for row in store["pengukuran"]:
        if row["tanggal_pengukuran"] and row["tanggal_pengukuran"] >= first_unknown_day:
            row.update(zs_bb_u=-4.0, zs_tb_u=-4.0, zs_bb_tb=-4.0)
    altered_dir = write_tables(tmp_path / "altered", **store)
    assert_same_rows(
        *(
            collect_rows(job(spark, data_dir).select(columns))
            for data_dir in (original_dir, altered_dir)
        )
    )


def test_village_clusters_have_no_more_variance_than_stunting_quartiles(setting):
    villages = models.cluster_village_profiles(*setting).toArrow()
    assert_same_table(
        villages.drop_columns("profile"),
        run_sql(setting[1], models_sql.VILLAGES_TO_PROFILE),
    )
    if villages.num_rows:
        villages_pdf = villages.to_pandas().sort_values("stunting_rate")
        points = villages_pdf[RATES].to_numpy()
        centroids = villages_pdf.groupby("profile")[RATES].mean()
        squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
        quartile_sse = sum(
            ((quartile - quartile.mean(axis=0)) ** 2).sum()
            for quartile in np.array_split(points, 4)
        )
        assert (
            list(centroids.index) == [0, 1, 2, 3]
            and centroids.stunting_rate.is_monotonic_increasing
        )
        assert (squared_distances.argmin(axis=1) == villages_pdf.profile).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(villages_pdf)), villages_pdf.profile].sum()
            <= quartile_sse
        )
