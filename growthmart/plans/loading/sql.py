"""DuckDB SQL equivalents of the loads. New ids are assigned in nondeterministic order, so results omit them."""

from growthmart.plans.sql import (
    CHILD_COLUMNS,
    WITHIN_LENGTH_LIMITS,
    LEVELS,
    READING_COLUMNS,
)

_LEVEL_COLUMNS = LEVELS.split(", ")

_WITH_EXISTING_STORE = """
WITH lokasi_0 AS (FROM lokasi), balita_0 AS (FROM balita),
days_0 AS (SELECT balita_id, tanggal_pengukuran FROM pengukuran)"""

_WITH_EMPTY_STORE = """
WITH lokasi_0 AS (FROM lokasi WHERE false), balita_0 AS (FROM balita WHERE false),
days_0 AS (SELECT balita_id, tanggal_pengukuran FROM pengukuran WHERE false)"""


def build_load_step_ctes(
    step: int, batch_filter: str = "true", known_levels: int = 5, equals: str = "="
) -> str:
    """Build the ``*_<step>`` CTEs from the ``*_<step - 1>`` CTEs and the register rows matching ``batch_filter``."""
    prev_step = step - 1

    def build_location_condition(level_count: int) -> str:
        return " AND ".join(
            f"post.{level} {equals} sent.{level}"
            for level in _LEVEL_COLUMNS[:level_count]
        )

    return f""", sent_{step} AS (
    FROM dataset WHERE {batch_filter} AND {WITHIN_LENGTH_LIMITS}
), new_lokasi_{step} AS MATERIALIZED (
    SELECT (SELECT coalesce(max(lokasi_id), 0) FROM lokasi_{prev_step}) + row_number() OVER () AS lokasi_id, *
    FROM (SELECT {LEVELS} FROM sent_{step} GROUP BY ALL) sent
    WHERE NOT EXISTS (FROM lokasi_{prev_step} post WHERE {build_location_condition(known_levels)})
), lokasi_{step} AS MATERIALIZED (
    FROM lokasi_{prev_step} UNION ALL BY NAME FROM new_lokasi_{step}
), new_balita_{step} AS MATERIALIZED (
    SELECT (SELECT coalesce(max(balita_id), 0) FROM balita_{prev_step}) + row_number() OVER () AS balita_id, *
    FROM (SELECT {CHILD_COLUMNS}, lokasi_id FROM sent_{step} sent JOIN lokasi_{step} post ON {build_location_condition(6)} GROUP BY ALL)
    ANTI JOIN balita_{prev_step} USING (nik)
), balita_{step} AS MATERIALIZED (
    FROM balita_{prev_step} UNION ALL BY NAME FROM new_balita_{step}
), new_pengukuran_{step} AS MATERIALIZED (
    FROM (SELECT balita_id, {READING_COLUMNS} FROM sent_{step} JOIN balita_{step} USING (nik) GROUP BY ALL) sent
    WHERE NOT EXISTS (
        FROM days_{prev_step} had WHERE had.balita_id = sent.balita_id
            AND had.tanggal_pengukuran {equals} sent.tanggal_pengukuran)
), days_{step} AS MATERIALIZED (
    FROM days_{prev_step} UNION ALL SELECT balita_id, tanggal_pengukuran FROM new_pengukuran_{step}
)"""


WITH_FIRST_LOAD = _WITH_EMPTY_STORE + build_load_step_ctes(1)
WITH_STANDARD_LOAD = _WITH_EXISTING_STORE + build_load_step_ctes(1)
WITH_LOSSLESS_LOAD = _WITH_EXISTING_STORE + build_load_step_ctes(
    1, known_levels=6, equals="IS NOT DISTINCT FROM"
)

FIRST_LOAD_CHILDREN = f"""{WITH_FIRST_LOAD}
SELECT {CHILD_COLUMNS}, {LEVELS},
    (SELECT count(*) FROM new_pengukuran_1 m WHERE m.balita_id = balita_1.balita_id) AS measurements
FROM balita_1 JOIN lokasi_1 USING (lokasi_id)"""

NEW_LOCATIONS = f"{WITH_STANDARD_LOAD} SELECT {LEVELS} FROM new_lokasi_1"

NEW_CHILDREN = f"{WITH_STANDARD_LOAD} SELECT {CHILD_COLUMNS}, {LEVELS} FROM new_balita_1 JOIN lokasi_1 USING (lokasi_id)"

NEW_MEASUREMENTS = f"""{WITH_STANDARD_LOAD}
SELECT nik, nama, {READING_COLUMNS} FROM new_pengukuran_1 JOIN balita_1 USING (balita_id)"""

LOSSLESS_LOAD_GAINS = f"""{WITH_LOSSLESS_LOAD}
SELECT nik,
    (SELECT count(*) FROM balita WHERE nik = sent.nik) AS children_before,
    (SELECT count(*) FROM new_balita_1 WHERE nik = sent.nik) AS children_added,
    (SELECT count(*) FROM new_pengukuran_1 JOIN balita_1 USING (balita_id) WHERE nik = sent.nik) AS measurements_added
FROM (SELECT DISTINCT nik FROM sent_1) sent"""

LOAD_OUTCOMES = f"""{WITH_STANDARD_LOAD}, complete_days AS (
    SELECT nik, tanggal_pengukuran, true AS is_stored
    FROM pengukuran
    JOIN (SELECT nik, balita_id, count(*) OVER (PARTITION BY nik) AS children FROM balita) USING (balita_id)
    GROUP BY nik, tanggal_pengukuran
    HAVING count(DISTINCT balita_id) = any_value(children)
)
SELECT nik, tanggal_pengukuran,
    CASE WHEN NOT {WITHIN_LENGTH_LIMITS} THEN 'too_long'
        WHEN has_child IS NULL AND {" || ".join(_LEVEL_COLUMNS)} IS NULL THEN 'null_location'
        WHEN has_child IS NULL THEN 'unknown_post'
        WHEN is_stored THEN 'already_stored'
        ELSE 'loaded' END AS outcome,
    count(*) AS row_count
FROM dataset
LEFT JOIN (SELECT DISTINCT nik, true AS has_child FROM balita_1) USING (nik)
LEFT JOIN complete_days USING (nik, tanggal_pengukuran)
GROUP BY ALL"""

_READING_SORT_DESC = ", ".join(
    f"{column} DESC NULLS LAST" for column in READING_COLUMNS.split(", ")
)

MEASUREMENT_CORRECTIONS = f"""
WITH winners AS (
    SELECT nik, {READING_COLUMNS} FROM dataset
    WHERE tanggal_pengukuran IS NOT NULL AND {WITHIN_LENGTH_LIMITS}
    QUALIFY row_number() OVER (
        PARTITION BY nik, tanggal_pengukuran ORDER BY received_on DESC, {_READING_SORT_DESC}) = 1
), kept AS (
    SELECT pengukuran_id AS replaced_id, balita_id, tanggal_pengukuran, ({READING_COLUMNS}) AS reading FROM pengukuran
)
SELECT if(replaced_id IS NULL, 'insert', 'update') AS change_kind, replaced_id, balita_id, {READING_COLUMNS}
FROM winners JOIN balita USING (nik) LEFT JOIN kept USING (balita_id, tanggal_pengukuran)
WHERE reading IS DISTINCT FROM ({READING_COLUMNS})"""

CONSTRAINT_VIOLATIONS = """
WITH limits (column_name, longest) AS (
    VALUES ('nik', 16), ('nama', 50), ('jk', 1), ('nama_ortu', 50), ('prov', 45), ('kab_kota', 45), ('kec', 55),
        ('pukesmas', 45), ('desa_kel', 45), ('posyandu', 45), ('usia_saat_ukur', 45), ('bb_u', 45), ('tb_u', 45),
        ('bb_tb', 45)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::varchar FROM dataset) ON COLUMNS(*) INTO NAME column_name VALUE cell
), findings (table_name, column_name, rule_name, violations) AS (
    SELECT 'dataset', column_name, 'max_length', count(*) FILTER (length(cell) > longest)
    FROM limits LEFT JOIN cells USING (column_name) GROUP BY column_name
    UNION ALL SELECT 'dataset', 'nik', 'not_null', count(*) FROM dataset WHERE nik IS NULL
    UNION ALL SELECT 'lokasi', 'lokasi_id', 'primary_key', count(*)
    FROM (FROM lokasi QUALIFY lokasi_id IS NULL OR count(*) OVER (PARTITION BY lokasi_id) > 1)
    UNION ALL SELECT 'balita', 'balita_id', 'primary_key', count(*)
    FROM (FROM balita QUALIFY balita_id IS NULL OR count(*) OVER (PARTITION BY balita_id) > 1)
    UNION ALL SELECT 'pengukuran', 'pengukuran_id', 'primary_key', count(*)
    FROM (FROM pengukuran QUALIFY pengukuran_id IS NULL OR count(*) OVER (PARTITION BY pengukuran_id) > 1)
    UNION ALL SELECT 'balita', 'lokasi_id', 'foreign_key', count(lokasi_id)
    FROM balita ANTI JOIN lokasi USING (lokasi_id)
    UNION ALL SELECT 'pengukuran', 'balita_id', 'foreign_key', count(balita_id)
    FROM pengukuran ANTI JOIN balita USING (balita_id)
    UNION ALL SELECT 'balita', 'nik', 'duplicate', count(*)
    FROM (FROM balita QUALIFY count(nik) OVER (PARTITION BY nik) > 1)
)
SELECT *, violations > 0 AND rule_name <> 'duplicate' AS blocking FROM findings"""

# SQL can't loop over loads, so the query is unrolled for four arrival months and fails on a longer backlog.
_LOAD_MONTHS = "(SELECT list_sort(list(DISTINCT date_trunc('month', received_on)::date)) FROM dataset)"
_LOAD_MONTH_FILTERS = {
    step: f"date_trunc('month', received_on) = {_LOAD_MONTHS}[{step}]"
    for step in (1, 2, 3, 4)
}
_MONTHLY_PROGRESS_QUERIES = [
    f"""
SELECT {_LOAD_MONTHS}[{step}] AS load_month, count(*) AS rows_read, count(*) FILTER (NOT {WITHIN_LENGTH_LIMITS}) AS rows_set_aside,
    (SELECT count(*) FROM new_lokasi_{step}) AS locations_added,
    (SELECT count(*) FROM new_balita_{step}) AS children_added,
    (SELECT count(*) FROM new_pengukuran_{step}) AS measurements_added
FROM dataset WHERE {month_filter}"""
    for step, month_filter in _LOAD_MONTH_FILTERS.items()
]

MONTHLY_LOAD_PROGRESS = f"""{_WITH_EXISTING_STORE}{"".join(build_load_step_ctes(step, month_filter) for step, month_filter in _LOAD_MONTH_FILTERS.items())}
SELECT * FROM ({" UNION ALL ".join(_MONTHLY_PROGRESS_QUERIES)})
WHERE if(len({_LOAD_MONTHS}) > {len(_LOAD_MONTH_FILTERS)}, error('the backlog is too long for this statement'), rows_read > 0)"""

STORED_MONTHS = """
SELECT date_trunc('month', tanggal_pengukuran)::date AS month_start, count(*) AS measurements,
    min(pengukuran_id) AS first_id, max(pengukuran_id) AS last_id
FROM pengukuran GROUP BY month_start"""
