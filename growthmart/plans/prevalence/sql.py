"""DuckDB SQL equivalents of the prevalence reports. Queries for the two approximate reports return exact values."""

from growthmart.plans.sql import (
    CASES_MEASURED_RATE,
    EXCESS_OVER_TARGET,
    LEVELS,
    HAS_FULL_VILLAGE_NAME,
    RATES,
    VILLAGE,
    WITH_FACTS,
)

_AGE_MONTHS = "floor((tanggal_pengukuran - tgl_lahir) / 30.4375)::int"

AREA_ROLLUP = f"""{WITH_FACTS}
SELECT month_start, (6 - bit_count(grouping({LEVELS})))::int AS area_level, {LEVELS},
    count(*) AS facts, count(DISTINCT balita_id) AS children, {RATES}
FROM placed GROUP BY month_start, ROLLUP ({LEVELS})"""

AGE_AND_SEX_PREVALENCE = f"""{WITH_FACTS}
SELECT year,
    CASE WHEN age < 0 THEN 'other' WHEN age < 6 THEN '0-5' WHEN age < 12 THEN '6-11' WHEN age < 24 THEN '12-23'
        WHEN age < 36 THEN '24-35' WHEN age < 48 THEN '36-47' WHEN age < 60 THEN '48-59' ELSE 'other' END AS age_group,
    CASE WHEN upper(jk) IN ('L', 'P') THEN upper(jk) END AS jk, count(*) AS facts, {RATES}
FROM (SELECT *, {_AGE_MONTHS} AS age FROM facts) GROUP BY 1, 2, 3"""

CASE_COUNT_SHARES = f"""{WITH_FACTS}
SELECT lokasi_id, year, jumlahkasus, count(*) AS facts, count(DISTINCT balita_id) AS children,
    count(*) / sum(count(*)) OVER (PARTITION BY lokasi_id, year) * 100 AS share
FROM facts GROUP BY lokasi_id, year, jumlahkasus"""

WORST_VILLAGES = f"""{WITH_FACTS}
SELECT *, row_number() OVER (
    PARTITION BY year, prov, kab_kota ORDER BY rate DESC, measured DESC, kec, desa_kel)::int AS village_rank
FROM (SELECT year, {VILLAGE}, {CASES_MEASURED_RATE} FROM findings
      WHERE indicator = 'stunting' AND {HAS_FULL_VILLAGE_NAME} GROUP BY ALL HAVING measured >= 30)
QUALIFY village_rank <= 5"""

MISSED_TARGET_STREAKS = f"""{WITH_FACTS}, missed AS (
    SELECT {VILLAGE}, indicator, month_start FROM findings WHERE {HAS_FULL_VILLAGE_NAME} GROUP BY ALL HAVING {EXCESS_OVER_TARGET} > 0
), starts AS (
    SELECT *, CASE WHEN lag(month_start) OVER series + INTERVAL 1 MONTH IS DISTINCT FROM month_start
        THEN month_start END AS opens
    FROM missed WINDOW series AS (PARTITION BY {VILLAGE}, indicator ORDER BY month_start)
)
SELECT {VILLAGE}, indicator, first_month, max(month_start) AS last_month, count(*)::int AS streak_months
FROM (SELECT *, max(opens) OVER (PARTITION BY {VILLAGE}, indicator ORDER BY month_start) AS first_month FROM starts)
GROUP BY ALL HAVING count(*) >= 3"""

YEAR_OVER_YEAR = f"""{WITH_FACTS}, months AS (
    SELECT prov, kab_kota, month_start, indicator, {CASES_MEASURED_RATE} FROM findings GROUP BY ALL
)
SELECT this.prov, this.kab_kota, this.month_start, this.indicator, this.rate,
    max(past.rate) FILTER (date_diff('month', past.month_start, this.month_start) = 12) AS rate_year_before,
    sum(past.cases) FILTER (date_diff('month', past.month_start, this.month_start) < 12)
        / nullif(sum(past.measured) FILTER (date_diff('month', past.month_start, this.month_start) < 12), 0)
        * 100 AS rate_12_months
FROM months this JOIN months past
    ON this.prov IS NOT DISTINCT FROM past.prov AND this.kab_kota IS NOT DISTINCT FROM past.kab_kota
    AND this.indicator = past.indicator AND date_diff('month', past.month_start, this.month_start) BETWEEN 0 AND 12
GROUP BY ALL"""

SCORE_MEDIANS = f"""{WITH_FACTS}
SELECT prov, kab_kota, kec, year, score_name, count(*) AS scored, median(score) AS median_score,
    stddev_samp(score) AS sd_score
FROM (SELECT *, unnest(['zs_bb_u', 'zs_tb_u', 'zs_bb_tb']) AS score_name, unnest([zs_bb_u, zs_tb_u, zs_bb_tb]) AS score
      FROM placed)
WHERE score BETWEEN -6 AND 6 GROUP BY ALL"""

WEIGHING_COVERAGE = f"""{WITH_FACTS}
SELECT lokasi_id, month_start, count(*) AS due, count(was_weighed) AS weighed, weighed / due * 100 AS coverage
FROM balita
JOIN (SELECT DISTINCT month_start FROM facts) ON date_diff('month', tgl_lahir, month_start) BETWEEN 0 AND 59
LEFT JOIN (SELECT DISTINCT balita_id, month_start, true AS was_weighed FROM facts) USING (balita_id, month_start)
WHERE lokasi_id IS NOT NULL GROUP BY lokasi_id, month_start"""

ONCE_PER_CHILD_PREVALENCE = f"""{WITH_FACTS}
SELECT month_start, indicator, {CASES_MEASURED_RATE}
FROM (FROM findings QUALIFY row_number() OVER (
    PARTITION BY balita_id, month_start, indicator ORDER BY tanggal_pengukuran DESC, pengukuran_id DESC) = 1)
GROUP BY ALL"""

STUNTING_BY_BIRTH_WEIGHT = f"""{WITH_FACTS}
SELECT year(tgl_lahir)::int AS birth_year,
    CASE WHEN bb_lahir > 0 AND bb_lahir < 2.5 THEN 'low' WHEN bb_lahir BETWEEN 2.5 AND 7 THEN 'normal'
        ELSE 'unknown' END AS weight_group,
    count(DISTINCT balita_id) AS children, count(DISTINCT balita_id) FILTER (zs_tb_u < -2) AS ever_stunted,
    ever_stunted / children * 100 AS rate
FROM facts WHERE zs_tb_u IS NOT NULL GROUP BY 1, 2"""

EXACT_CHILDREN_MEASURED = f"""{WITH_FACTS}
SELECT ['prov_year', 'prov', 'year', 'all'][grouping(prov, year) + 1] AS grain, prov, year,
    count(*) AS facts, count(DISTINCT balita_id) AS children
FROM placed GROUP BY CUBE (prov, year) HAVING count(*) > 0"""

SORTED_SIZES_BY_AGE = f"""{WITH_FACTS}
SELECT jk, age_months, measure_name, list(size ORDER BY size) AS sizes
FROM (SELECT upper(jk) AS jk, {_AGE_MONTHS} AS age_months, unnest(['berat', 'tinggi']) AS measure_name,
          unnest([berat, tinggi]) AS size
      FROM facts WHERE berat > 0 AND tinggi > 0)
WHERE jk IN ('L', 'P') AND age_months BETWEEN 0 AND 59 GROUP BY ALL"""
