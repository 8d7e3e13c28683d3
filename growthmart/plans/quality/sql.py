"""DuckDB SQL equivalents of the data quality reports."""

from growthmart.plans.sql import (
    LEVELS,
    MONTH_START,
    READING_COLUMNS,
    WITH_FACTS,
    null_if_blank,
    null_if_nan,
    title_case,
)

CLEANING_FUNNEL = f"""{WITH_FACTS}, fates AS (
    SELECT pengukuran_id, {MONTH_START} AS month_start,
        CASE WHEN tanggal_pengukuran IS NULL THEN 'no_date'
            WHEN coalesce({null_if_nan("berat")}, 0) = 0 THEN 'no_weight'
            WHEN coalesce({null_if_nan("tinggi")}, 0) = 0 THEN 'no_height'
            WHEN balita_id IN (SELECT balita_id FROM balita) THEN 'fact'
            ELSE 'no_child' END AS fate
    FROM pengukuran
), fills AS (
    SELECT pengukuran_id,
        list_count([bb_u, tb_u, bb_tb]) - list_count([supplied_bb_u, supplied_tb_u, supplied_bb_tb]) AS filled
    FROM facts
)
SELECT month_start, count(*) AS rows_read, count(*) FILTER (fate = 'no_date') AS no_date,
    count(*) FILTER (fate = 'no_weight') AS no_weight, count(*) FILTER (fate = 'no_height') AS no_height,
    count(*) FILTER (fate = 'no_child') AS no_child, count(*) FILTER (fate = 'fact') AS facts,
    coalesce(sum(filled), 0)::bigint AS labels_filled
FROM fates LEFT JOIN fills USING (pengukuran_id) GROUP BY month_start"""

CONFLICTING_READINGS = f"""
SELECT balita_id, tanggal_pengukuran, count(*) AS row_count, count(DISTINCT ({READING_COLUMNS})) AS versions,
    min(berat) FILTER ({null_if_nan("berat")} <> 0) AS min_berat, max(berat) FILTER ({null_if_nan("berat")} <> 0) AS max_berat,
    min(tinggi) FILTER ({null_if_nan("tinggi")} <> 0) AS min_tinggi,
    max(tinggi) FILTER ({null_if_nan("tinggi")} <> 0) AS max_tinggi, max(pengukuran_id) AS last_pengukuran_id
FROM pengukuran WHERE balita_id IS NOT NULL AND tanggal_pengukuran IS NOT NULL
GROUP BY balita_id, tanggal_pengukuran HAVING count(*) > 1"""

LABELS_AGAINST_SCORES = f"""{WITH_FACTS}
SELECT index_name, supplied_label, band, count(*) AS facts, supplied_label = band AS agrees
FROM (SELECT unnest(['bb_u', 'tb_u', 'bb_tb']) AS index_name,
          unnest([supplied_bb_u, supplied_tb_u, supplied_bb_tb]) AS supplied_label,
          unnest([band_bb_u, band_tb_u, band_bb_tb]) AS band
      FROM facts)
GROUP BY index_name, supplied_label, band"""

IMPLAUSIBLE_MEASUREMENTS = f"""{WITH_FACTS}, flagged AS (
    SELECT *, 'negative_size' AS flag FROM facts WHERE berat < 0 OR tinggi < 0
    UNION ALL SELECT *, 'extreme_score' FROM facts WHERE abs(zs_bb_u) > 6 OR abs(zs_tb_u) > 6 OR abs(zs_bb_tb) > 6
    UNION ALL SELECT *, 'before_birth' FROM facts WHERE tanggal_pengukuran < tgl_lahir
    UNION ALL SELECT *, 'shrunk' FROM facts WHERE tinggi > 0
    QUALIFY lag(tinggi) OVER (PARTITION BY balita_id ORDER BY tanggal_pengukuran, pengukuran_id) - tinggi > 2.05
)
SELECT pengukuran_id, balita_id, tanggal_pengukuran, flag FROM flagged"""

SHARED_NIKS = f"""
SELECT nik, count(DISTINCT balita_id) AS children, min(balita_id) AS first_balita_id, count(DISTINCT nama) AS spellings,
    count(DISTINCT lokasi_id) AS locations, count(pengukuran_id) AS measurements,
    count(pengukuran_id) - count(DISTINCT ({READING_COLUMNS})) FILTER (pengukuran_id IS NOT NULL) AS surplus
FROM balita LEFT JOIN pengukuran USING (balita_id)
WHERE nik IS NOT NULL GROUP BY nik HAVING children > 1"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT balita_id, {null_if_blank("nik")} AS nik, tgl_lahir, lokasi_id, {null_if_blank("lower(trim(nama, ' '))")} AS nama
    FROM balita
), links AS (
    SELECT a.balita_id, b.balita_id AS other FROM records a JOIN records b USING (nik)
    UNION SELECT a.balita_id, b.balita_id FROM records a JOIN records b USING (tgl_lahir, lokasi_id, nama)
), reach (origin, balita_id) AS (
    SELECT balita_id, balita_id FROM records UNION SELECT origin, other FROM reach JOIN links USING (balita_id)
)
SELECT origin AS balita_id, min(balita_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY origin"""

_NORMALIZED_POST_KEY = ", ".join(
    null_if_blank(f"lower(trim({level}, ' '))") for level in LEVELS.split(", ")
)

POST_MERGES = f"""
SELECT lokasi_id, min(lokasi_id) OVER post AS merged_id, children_before,
    if(lokasi_id = merged_id, sum(children_before) OVER post, 0)::bigint AS children_after
FROM (SELECT *, (SELECT count(*) FROM balita WHERE balita.lokasi_id = lokasi.lokasi_id) AS children_before FROM lokasi)
WINDOW post AS (PARTITION BY {_NORMALIZED_POST_KEY})"""

DELIVERY_LAGS = f"""
SELECT {title_case("prov")} AS prov, {title_case("kab_kota")} AS kab_kota, {title_case("kec")} AS kec,
    {title_case("pukesmas")} AS pukesmas, date_trunc('month', received_on)::date AS received_month,
    count(*) AS row_count, count(days) AS dated, count(*) FILTER (days > 31) AS late,
    avg(days) AS mean_lag_days, max(days)::int AS max_lag_days
FROM (SELECT *, received_on - tanggal_pengukuran AS days FROM dataset) GROUP BY 1, 2, 3, 4, 5"""

STAR_INTEGRITY = f"""{WITH_FACTS}
SELECT 'dim_lokasi' AS dimension, count(*) AS row_count, 0::bigint AS repeated_key_rows,
    (SELECT count(*) FROM lokasi ANTI JOIN facts USING (lokasi_id)) AS unused_rows,
    (SELECT count(*) FROM facts WHERE lokasi_id IS NULL) AS facts_without_key,
    (SELECT count(lokasi_id) FROM facts ANTI JOIN lokasi USING (lokasi_id)) AS facts_unresolved
FROM lokasi
UNION ALL SELECT 'dim_balita', count(*), 0, count(*) - (SELECT count(DISTINCT balita_id) FROM facts), 0, 0 FROM balita
UNION ALL SELECT 'dim_pengukuran', count(*), 0, count(*) - (SELECT count(*) FROM facts), 0, 0 FROM readings
UNION ALL SELECT 'dim_status', count(DISTINCT (bb_u, tb_u, bb_tb)), 0, 0, 0, 0 FROM facts
UNION ALL SELECT 'dim_date', count(DISTINCT tanggal_pengukuran), 0,
    count(DISTINCT tanggal_pengukuran) - (SELECT count(DISTINCT tanggal_pengukuran) FROM facts), 0, 0 FROM readings"""

POSITIONAL_DRIFT = f"""{WITH_FACTS}, by_position AS (
    SELECT row_number() OVER (ORDER BY pengukuran_id) AS place, pengukuran_id AS found_id, zs_tb_u AS found_score
    FROM readings
)
SELECT month_start, count(*) AS facts, count(*) FILTER (found_id <> pengukuran_id) AS mismatched,
    count(*) FILTER (found_id IS NULL) AS unmatched, 100 * avg((zs_tb_u < -2)::int) AS rate,
    100 * avg((found_score < -2)::int) AS rate_by_position
FROM facts LEFT JOIN by_position ON place = pengukuran_id GROUP BY month_start"""

REPAIRED_MEASUREMENTS = f"""
SELECT pengukuran_id, coalesce(cluster_id, balita_id) AS balita_id, {READING_COLUMNS}, count(*) OVER alike AS copies
FROM pengukuran LEFT JOIN ({IDENTITY_CLUSTERS}) USING (balita_id)
WINDOW alike AS (PARTITION BY cluster_id, if(cluster_id IS NULL, pengukuran_id, NULL), {READING_COLUMNS})
QUALIFY pengukuran_id = min(pengukuran_id) OVER alike"""

RECOVERED_DATES = """
WITH aged AS (
    SELECT balita_id, pengukuran_id, tgl_lahir, tanggal_pengukuran, split(usia_saat_ukur, ' ') AS words,
        ceil((12 * words[1]::int + words[4]::int) * 30.4375 + words[7]::int)::int AS age,
        tanggal_pengukuran - age AS suggested
    FROM pengukuran JOIN balita USING (balita_id)
    WHERE regexp_full_match(usia_saat_ukur, '[0-9]{1,2} Tahun - [0-9]{1,2} Bulan - [0-9]{1,2} Hari')
), medians AS (
    SELECT balita_id, list(suggested ORDER BY suggested)[(count(*) + 1) // 2] AS birth
    FROM aged WHERE suggested IS NOT NULL GROUP BY balita_id
), implied AS (
    SELECT balita_id, tgl_lahir, birth FROM aged JOIN medians USING (balita_id)
    GROUP BY ALL HAVING 2 * count(*) FILTER (abs(suggested - birth) <= 3) > count(suggested)
)
SELECT balita_id, NULL::bigint AS pengukuran_id, if(tgl_lahir IS NULL, 'birth_filled', 'birth_disputed') AS finding,
    birth AS recovered_date
FROM implied WHERE tgl_lahir IS NULL OR abs(tgl_lahir - birth) > 31
UNION ALL
SELECT balita_id, pengukuran_id, 'weighing_dated', birth + age FROM aged JOIN implied USING (balita_id)
WHERE tanggal_pengukuran IS NULL AND birth + age <= (SELECT max(tanggal_pengukuran) FROM pengukuran)"""
