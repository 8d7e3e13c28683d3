"""DuckDB reference queries for the dashboard tables, using the dashboard's default month."""

from growthmart.plans.maps.sql import STUNTING_MAP
from growthmart.plans.sql import (
    CASES_MEASURED_RATE,
    SELECTED_MONTH_FILTER,
    EXCESS_OVER_TARGET,
    RATES,
    WITH_FACTS,
    select_with_messages,
    title_case,
    format_rate,
)

INDICATOR_CARDS = f"""{WITH_FACTS}, cards AS (
    SELECT indicator, target, {CASES_MEASURED_RATE}, {EXCESS_OVER_TARGET} AS excess
    FROM (VALUES ('stunting', 16.0), ('wasting', 7.3), ('underweight', 13.0), ('overweight', 3.0)) t (indicator, target)
    LEFT JOIN (SELECT indicator, is_case FROM findings WHERE {SELECTED_MONTH_FILTER}) USING (indicator)
    GROUP BY indicator, target
)
SELECT indicator, cases, measured, rate, target::double AS target, CASE WHEN excess < 0 THEN rate END AS below_target,
    CASE WHEN excess > 0 THEN rate END AS above_target, percent_label, met_message, missed_message
FROM ({select_with_messages("cards")})"""

MONTHLY_TREND = f"""{WITH_FACTS}
SELECT month_start, {RATES},
    {format_rate("count(*) FILTER (zs_tb_u < -2)", "count(zs_tb_u)")} || '%' AS stunting_text,
    {format_rate("count(*) FILTER (zs_bb_tb < -2)", "count(zs_bb_tb)")} || '%' AS wasting_text,
    {format_rate("count(*) FILTER (zs_bb_u < -2)", "count(zs_bb_u)")} || '%' AS underweight_text,
    {format_rate("count(*) FILTER (zs_bb_u > 2)", "count(zs_bb_u)")} || '%' AS overweight_text
FROM facts GROUP BY month_start"""

VILLAGE_RANKING = f"""{WITH_FACTS}
SELECT desa_kel, count(*) AS measurements,
    row_number() OVER (ORDER BY count(*) DESC, desa_kel NULLS LAST) AS sort_position
FROM placed WHERE {SELECTED_MONTH_FILTER} GROUP BY desa_kel"""

VILLAGE_PREVALENCE = f"""{WITH_FACTS}
SELECT desa_kel, indicator, {CASES_MEASURED_RATE} FROM findings WHERE {SELECTED_MONTH_FILTER} GROUP BY ALL"""

CHILDREN_BY_SEX = f"""{WITH_FACTS}
SELECT {title_case("jk")} AS jk, count(DISTINCT balita_id) AS children FROM facts WHERE {SELECTED_MONTH_FILTER} GROUP BY 1"""

LABEL_COUNTS = f"""{WITH_FACTS}
SELECT index_name, status_label, count(score) AS scored,
    row_number() OVER (PARTITION BY index_name ORDER BY status_label NULLS FIRST)::int AS sort_position
FROM (SELECT unnest(['bb_u', 'tb_u', 'bb_tb']) AS index_name, unnest([bb_u, tb_u, bb_tb]) AS status_label,
          unnest([zs_bb_u, zs_tb_u, zs_bb_tb]) AS score
      FROM facts WHERE {SELECTED_MONTH_FILTER})
GROUP BY index_name, status_label"""

PERIOD_CHOICES = f"""{WITH_FACTS}
SELECT DISTINCT year, month, month = max(month) OVER (PARTITION BY year) AS is_latest FROM facts"""

LATEST_MONTH_CARDS = f"""{WITH_FACTS}
SELECT year, month, indicator, {CASES_MEASURED_RATE},
    CASE sign({EXCESS_OVER_TARGET}) WHEN -1 THEN 'below' WHEN 0 THEN 'equal' WHEN 1 THEN 'above' END AS verdict
FROM (FROM findings QUALIFY month = max(month) OVER (PARTITION BY year))
GROUP BY year, month, indicator"""

SPAN_PREVALENCE = f"""{WITH_FACTS}
SELECT desa_kel, tanggal_pengukuran BETWEEN DATE '2018-01-01' AND DATE '2023-08-31' AS in_set,
    count(*) AS facts, {RATES}
FROM placed GROUP BY ALL"""

FILTER_CUBE = f"""{WITH_FACTS}
SELECT desa_kel, year, month, count(*) AS facts, count(DISTINCT balita_id) AS children, {RATES}
FROM placed GROUP BY desa_kel, CUBE (year, month)"""

DASHBOARD_FIGURES = f"""
SELECT 'indicator_cards' AS sheet, NULL::varchar AS member, indicator AS metric, rate AS figure FROM ({INDICATOR_CARDS})
UNION ALL SELECT 'monthly_trend', strftime(month_start, '%Y-%m'),
    unnest(['stunting_rate', 'wasting_rate', 'underweight_rate', 'overweight_rate']),
    unnest([stunting_rate, wasting_rate, underweight_rate, overweight_rate]) FROM ({MONTHLY_TREND})
UNION ALL SELECT 'measurements_by_village', desa_kel, 'measurements', measurements FROM ({VILLAGE_RANKING})
UNION ALL SELECT 'prevalence_by_village', desa_kel, indicator, rate FROM ({VILLAGE_PREVALENCE})
UNION ALL SELECT 'children_by_sex', jk, 'children', children FROM ({CHILDREN_BY_SEX})
UNION ALL SELECT 'status_label_counts', status_label, index_name, scored FROM ({LABEL_COUNTS})
UNION ALL SELECT 'stunting_map', desa_kel, unnest(['rate', 'lon', 'lat']), unnest([rate, lon, lat])
    FROM ({STUNTING_MAP})"""
