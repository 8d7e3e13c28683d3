"""DuckDB SQL equivalents of the streaming jobs' output once all input has been processed."""

from growthmart.plans.sql import (
    CASES_MEASURED_RATE,
    EXCESS_OVER_TARGET,
    WITHIN_LENGTH_LIMITS,
    IS_USABLE,
    WITH_FACTS,
)

# Which of a day's measurements the ingest reports depends on arrival order, so weight and height are omitted.
INGESTED_DAYS = f"""
SELECT *, NOT EXISTS (FROM balita WHERE balita.nik = gained.nik) AS new_child
FROM (SELECT nik, tanggal_pengukuran FROM dataset WHERE {WITHIN_LENGTH_LIMITS}
      EXCEPT SELECT nik, tanggal_pengukuran FROM pengukuran JOIN balita USING (balita_id)) gained"""

DISTINCT_REGISTER = """
SELECT * EXCLUDE (received_on), min(received_on) AS first_received, max(received_on) AS last_received,
    count(*) AS copies
FROM dataset GROUP BY ALL"""

LIVE_FACTS = f"""{WITH_FACTS}
SELECT pengukuran_id, balita_id, lokasi_id, tanggal_pengukuran AS date_id, bb_u, tb_u, bb_tb, jumlahkasus FROM facts"""

VILLAGE_MONTH_RATES = f"""{WITH_FACTS}
SELECT desa_kel, month_start, indicator, {CASES_MEASURED_RATE}, {EXCESS_OVER_TARGET} > 0 AS off_target FROM findings GROUP BY ALL"""

WEIGHT_STATUS = f"""
WITH days AS (
    FROM dataset WHERE {IS_USABLE}
    QUALIFY row_number() OVER (
        PARTITION BY nik, tanggal_pengukuran ORDER BY received_on DESC, berat DESC, tinggi DESC) = 1
)
SELECT nik, tanggal_pengukuran AS last_date, berat, tinggi, lead(tanggal_pengukuran) OVER child AS previous_date,
    lead(berat) OVER child AS previous_berat, berat > previous_berat AS gained
FROM days WINDOW child AS (PARTITION BY nik ORDER BY tanggal_pengukuran DESC)
QUALIFY row_number() OVER child = 1"""
