"""DuckDB SQL equivalents of the cleaned tables and the star schema."""

from growthmart.plans.loading.sql import WITH_FIRST_LOAD, WITH_STANDARD_LOAD
from growthmart.plans.sql import (
    CASES_MEASURED_RATE,
    LEVELS,
    MONTH_START,
    READING_COLUMNS,
    IS_USABLE,
    WITH_FACTS,
    null_if_nan,
    title_case,
)

CLEAN_CHILDREN = f"""
SELECT balita_id, {title_case("nik")} AS nik, {title_case("nama")} AS nama, {title_case("jk")} AS jk, tgl_lahir,
    coalesce({null_if_nan("bb_lahir")}, median({null_if_nan("bb_lahir")}) OVER ()) AS bb_lahir,
    coalesce({null_if_nan("tb_lahir")}, median({null_if_nan("tb_lahir")}) OVER ()) AS tb_lahir,
    regexp_replace(coalesce({title_case("nama_ortu")}, 'Tidak Diketahui'), ' ?/ ?', ' / ', 'g') AS nama_ortu,
    lokasi_id
FROM balita"""

CLEAN_MEASUREMENTS = (
    f"{WITH_FACTS} SELECT pengukuran_id, balita_id, {READING_COLUMNS} FROM readings"
)

CLEAN_LOCATIONS = f"{WITH_FACTS} SELECT * FROM places"

CHILD_DIMENSION = f"SELECT * EXCLUDE (nama_ortu, lokasi_id) FROM ({CLEAN_CHILDREN})"

MEASUREMENT_DIMENSION = f"""{WITH_FACTS}
SELECT pengukuran_id, usia_saat_ukur, berat, tinggi, zs_bb_u, zs_tb_u, zs_bb_tb FROM readings"""

DATE_DIMENSION = f"""{WITH_FACTS}
SELECT *, row_number() OVER (ORDER BY date_id)::int AS sort_position
FROM (SELECT DISTINCT tanggal_pengukuran AS date_id, year, month, day(date_id)::int AS "day" FROM readings)"""

_STATUS_ID_EXPR = "dense_rank() OVER (ORDER BY bb_u NULLS FIRST, tb_u NULLS FIRST, bb_tb NULLS FIRST) AS status_gizi_id"
_STATUS_COLUMNS = "bb_u AS bb_u_status, tb_u AS tb_u_status, bb_tb AS bb_tb_status"

STATUS_DIMENSION = (
    f"{WITH_FACTS} SELECT DISTINCT {_STATUS_ID_EXPR}, {_STATUS_COLUMNS} FROM facts"
)

FACT_TABLE = f"""{WITH_FACTS}
SELECT row_number() OVER (ORDER BY pengukuran_id) AS fact_id, pengukuran_id, balita_id, lokasi_id,
    tanggal_pengukuran AS date_id, {_STATUS_ID_EXPR}, jumlahkasus
FROM facts"""

JOINED_STAR = f"""{WITH_FACTS}
SELECT pengukuran_id, balita_id, lokasi_id, tanggal_pengukuran AS date_id, year, month,
    day(tanggal_pengukuran)::int AS "day", nik, nama, jk, tgl_lahir, bb_lahir, tb_lahir, {LEVELS},
    usia_saat_ukur, berat, tinggi, zs_bb_u, zs_tb_u, zs_bb_tb, {_STATUS_COLUMNS}, jumlahkasus
FROM readings JOIN ({CLEAN_CHILDREN}) USING (balita_id) LEFT JOIN places USING (lokasi_id)"""

SNAPSHOT_PROFILE = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, count(kept) AS filled,
    count(DISTINCT kept) AS distinct_values,
    CASE WHEN column_type = 'VARCHAR' THEN coalesce(sum(length(kept)), 0)::bigint END AS total_chars
FROM (
    SELECT column_name, column_type,
        if(column_type = 'DOUBLE', ({null_if_nan("try_cast(cell AS double)")} + 0.0)::varchar, nullif(cell, '')) AS kept
    FROM (DESCRIBE {table})
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::varchar FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    USING (column_name))
GROUP BY column_name, column_type""" for table in ("lokasi", "balita", "pengukuran"))


def _unpivot_indicators_sql(measurements: str) -> str:
    return f"""
    SELECT *, {MONTH_START} AS month_start, unnest(['stunting', 'wasting', 'underweight', 'overweight']) AS indicator,
        unnest([{null_if_nan("zs_tb_u")} < -2, {null_if_nan("zs_bb_tb")} < -2,
                {null_if_nan("zs_bb_u")} < -2, {null_if_nan("zs_bb_u")} > 2]) AS is_case
    FROM {measurements} WHERE {IS_USABLE}"""


NEW_SITE_TREND = f"""{WITH_FIRST_LOAD}
SELECT month_start, indicator, {CASES_MEASURED_RATE} FROM ({_unpivot_indicators_sql("new_pengukuran_1")}) GROUP BY ALL"""

RESTATED_MONTHS = f"""{WITH_STANDARD_LOAD}, after_load AS (
    SELECT {READING_COLUMNS}, true AS is_old FROM pengukuran SEMI JOIN balita USING (balita_id)
    UNION ALL SELECT {READING_COLUMNS}, false FROM new_pengukuran_1
)
SELECT month_start, indicator, count(*) FILTER (NOT is_old) AS facts_added,
    count(*) FILTER (is_case AND is_old) / nullif(count(is_case) FILTER (is_old), 0) * 100 AS rate_before,
    count(*) FILTER (is_case) / nullif(count(is_case), 0) * 100 AS rate_after
FROM ({_unpivot_indicators_sql("after_load")})
GROUP BY ALL
HAVING facts_added > 0"""
