"""DuckDB SQL queries for the rows each model must score and the ground truth used to evaluate it."""

from growthmart.plans.sql import (
    CASES_MEASURED_RATE,
    HAS_FULL_VILLAGE_NAME,
    RATES,
    VILLAGE,
    WITH_FACTS,
)

FORECAST_OUTCOMES = f"""{WITH_FACTS}, months AS (
    SELECT prov, kab_kota, indicator, month_start, {CASES_MEASURED_RATE}
    FROM findings WHERE prov IS NOT NULL AND kab_kota IS NOT NULL GROUP BY ALL
), horizon AS (
    SELECT *, unnest(generate_series(DATE '2022-10-01', DATE '2023-09-01', INTERVAL 1 MONTH))::date AS month_start
    FROM (SELECT DISTINCT prov, kab_kota, indicator FROM months WHERE month_start < DATE '2022-10-01' AND measured > 0)
), year_before AS (
    SELECT prov, kab_kota, indicator, (month_start + INTERVAL 1 YEAR)::date AS month_start, rate AS rate_year_before
    FROM months
)
SELECT prov, kab_kota, indicator, month_start, coalesce(measured, 0) AS measured, rate AS actual_rate, rate_year_before
FROM horizon
LEFT JOIN months USING (prov, kab_kota, indicator, month_start)
LEFT JOIN year_before USING (prov, kab_kota, indicator, month_start)"""

CHILDREN_AT_RISK = f"""{WITH_FACTS}
SELECT balita_id,
    first(zs_tb_u ORDER BY tanggal_pengukuran DESC, pengukuran_id DESC) FILTER (year = 2022) AS last_score,
    bool_or(zs_tb_u < -2) FILTER (year = 2023) AS became_stunted
FROM facts WHERE zs_tb_u BETWEEN -6 AND 6 GROUP BY balita_id HAVING last_score >= -2"""

SCORES_TO_ESTIMATE = f"""{WITH_FACTS}
SELECT pengukuran_id, CASE WHEN zs_tb_u BETWEEN -6 AND 6 THEN zs_tb_u END AS known_score
FROM facts
WHERE tinggi BETWEEN 30 AND 150 AND tanggal_pengukuran - tgl_lahir BETWEEN 0 AND 1826 AND upper(jk) IN ('L', 'P')
    AND (known_score IS NULL OR year >= 2023)"""

VILLAGES_TO_PROFILE = f"""{WITH_FACTS}
SELECT {VILLAGE}, {RATES}
FROM placed WHERE year = 2022 AND {HAS_FULL_VILLAGE_NAME}
GROUP BY ALL HAVING count(*) >= 30 AND stunting_rate + wasting_rate + underweight_rate IS NOT NULL"""
