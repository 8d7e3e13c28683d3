"""DuckDB reference queries for the per-child reports."""

from growthmart.plans.sql import LEVELS, WITH_FACTS

_ORDER_BY_DATE_ASC = "ORDER BY tanggal_pengukuran, pengukuran_id"
_ORDER_BY_DATE_DESC = "ORDER BY tanggal_pengukuran DESC, pengukuran_id DESC"

LATEST_STATUS = f"""{WITH_FACTS}, latest AS (
    SELECT balita_id, count(*) OVER child AS weighings, min(tanggal_pengukuran) OVER child AS first_date,
        tanggal_pengukuran AS last_date, berat, tinggi, bb_u, tb_u, bb_tb, jumlahkasus
    FROM facts WINDOW child AS (PARTITION BY balita_id)
    QUALIFY row_number() OVER (child {_ORDER_BY_DATE_DESC}) = 1
)
SELECT balita_id, lokasi_id, coalesce(weighings, 0) AS facts, latest.* EXCLUDE (balita_id, weighings)
FROM balita LEFT JOIN latest USING (balita_id)"""

OVERDUE_CHILDREN = f"""{WITH_FACTS}, busy AS (
    SELECT month_start FROM readings GROUP BY month_start QUALIFY 3 * count(*) > avg(count(*)) OVER ()
), recent AS (
    SELECT * FROM readings WHERE month_start <= (SELECT max(month_start) FROM busy) + INTERVAL 1 MONTH
), dated AS (
    SELECT balita_id, tgl_lahir, (SELECT max(tanggal_pengukuran) FROM recent) AS as_of FROM balita
)
SELECT balita_id, lokasi_id, last_date, (as_of - coalesce(last_date, tgl_lahir))::int AS days_unseen,
    bb_tb, jumlahkasus, as_of
FROM ({LATEST_STATUS}) JOIN dated USING (balita_id)
WHERE tgl_lahir <= as_of AND as_of < tgl_lahir + INTERVAL 5 YEAR AND days_unseen > 90"""

BAND_TRANSITIONS = f"""{WITH_FACTS}, steps AS (
    SELECT index_name, year, lag(to_band) OVER (PARTITION BY balita_id, index_name {_ORDER_BY_DATE_ASC}) AS from_band, to_band
    FROM (SELECT *, unnest(['bb_u', 'tb_u', 'bb_tb']) AS index_name,
              unnest([band_bb_u, band_tb_u, band_bb_tb]) AS to_band
          FROM facts)
    WHERE to_band IS NOT NULL
)
SELECT index_name, year, from_band, to_band, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY index_name, year, from_band) * 100 AS share
FROM steps WHERE from_band IS NOT NULL GROUP BY index_name, year, from_band, to_band"""

GROWTH_FALTERING = f"""{WITH_FACTS}, weights AS (
    SELECT balita_id, month_start, first(berat {_ORDER_BY_DATE_DESC}) AS berat FROM facts WHERE berat > 0 GROUP BY ALL
)
SELECT a.balita_id, a.month_start, a.berat, b.berat AS berat_1_before, c.berat AS berat_2_before
FROM weights a
JOIN weights b ON b.balita_id = a.balita_id AND b.month_start = a.month_start - INTERVAL 1 MONTH
JOIN weights c ON c.balita_id = a.balita_id AND c.month_start = a.month_start - INTERVAL 2 MONTH
WHERE a.berat <= b.berat AND b.berat <= c.berat"""

WASTING_EPISODES = f"""{WITH_FACTS}, runs AS (
    SELECT *, row_number() OVER child AS place, lead(tanggal_pengukuran) OVER child AS next_date,
        sum((zs_bb_tb >= -2)::int) OVER child AS run
    FROM facts WHERE zs_bb_tb IS NOT NULL WINDOW child AS (PARTITION BY balita_id {_ORDER_BY_DATE_ASC})
)
SELECT balita_id, row_number() OVER (PARTITION BY balita_id ORDER BY run) AS episode_no,
    min(tanggal_pengukuran) AS first_date, max(tanggal_pengukuran) AS last_date, count(*) AS facts,
    min(zs_bb_tb) AS lowest_score, first(next_date ORDER BY place DESC) AS recovered_on
FROM runs WHERE zs_bb_tb < -2 GROUP BY balita_id, run"""

_LOCATION_SORT_DESC = ", ".join(
    f"{level} DESC NULLS LAST" for level in LEVELS.split(", ")
)

LOCATION_STAYS = f"""
WITH days AS (
    SELECT nik, tanggal_pengukuran, {LEVELS} FROM dataset WHERE tanggal_pengukuran IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nik, tanggal_pengukuran ORDER BY received_on DESC, {_LOCATION_SORT_DESC}) = 1
), stays AS (
    SELECT nik, {LEVELS}, min(tanggal_pengukuran) AS valid_from, count(*) AS visit_days
    FROM (SELECT *, row_number() OVER (PARTITION BY nik ORDER BY tanggal_pengukuran)
              - row_number() OVER (PARTITION BY nik, {LEVELS} ORDER BY tanggal_pengukuran) AS days_elsewhere
          FROM days)
    GROUP BY nik, {LEVELS}, days_elsewhere
)
SELECT nik, (row_number() OVER child)::int AS stay_no, {LEVELS}, valid_from,
    lead(valid_from) OVER child AS valid_to, visit_days
FROM stays WINDOW child AS (PARTITION BY nik ORDER BY valid_from)"""
