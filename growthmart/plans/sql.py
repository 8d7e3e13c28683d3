"""SQL fragments for the DuckDB reference queries that reproduce the jobs' results.

The queries read the input tables as views of the same names. They favor clarity over scalability and
share no logic or constants with the Spark code, so tests can cross-check the two implementations.
"""

LEVELS = "prov, kab_kota, kec, pukesmas, desa_kel, posyandu"
VILLAGE = "prov, kab_kota, kec, desa_kel"
CHILD_COLUMNS = "nik, nama, jk, tgl_lahir, bb_lahir, tb_lahir, nama_ortu"
READING_COLUMNS = "usia_saat_ukur, tanggal_pengukuran, berat, tinggi, bb_u, zs_bb_u, tb_u, zs_tb_u, bb_tb, zs_bb_tb"

MONTH_START = "date_trunc('month', tanggal_pengukuran)::date"
HAS_FULL_VILLAGE_NAME = "prov || kab_kota || kec || desa_kel IS NOT NULL"
IS_USABLE = """tanggal_pengukuran IS NOT NULL
    AND berat <> 0 AND NOT isnan(berat) AND tinggi <> 0 AND NOT isnan(tinggi)"""

WITHIN_LENGTH_LIMITS = """coalesce(greatest(
    length(nik) - 16, length(nama) - 50, length(nama_ortu) - 50, length(jk) - 1, length(kec) - 55,
    greatest(length(prov), length(kab_kota), length(pukesmas), length(desa_kel), length(posyandu),
             length(usia_saat_ukur), length(bb_u), length(tb_u), length(bb_tb)) - 45), 0) <= 0"""

RATES = """
    count(*) FILTER (zs_tb_u < -2) / nullif(count(zs_tb_u), 0) * 100 AS stunting_rate,
    count(*) FILTER (zs_bb_tb < -2) / nullif(count(zs_bb_tb), 0) * 100 AS wasting_rate,
    count(*) FILTER (zs_bb_u < -2) / nullif(count(zs_bb_u), 0) * 100 AS underweight_rate,
    count(*) FILTER (zs_bb_u > 2) / nullif(count(zs_bb_u), 0) * 100 AS overweight_rate"""

# Aggregate expressions over the `findings` CTE.
CASES_MEASURED_RATE = """count(*) FILTER (is_case) AS cases, count(is_case) AS measured,
    count(*) FILTER (is_case) / nullif(count(is_case), 0) * 100 AS rate"""
EXCESS_OVER_TARGET = (
    "(count(*) FILTER (is_case) * 100 - any_value(target) * nullif(count(is_case), 0))"
)


def null_if_blank(column: str) -> str:
    """Return SQL that converts an empty string or a single dash to null."""
    return f"nullif(nullif({column}, ''), '-')"


def null_if_nan(column: str) -> str:
    """Return SQL that converts NaN to null."""
    return f"if(isnan({column}), NULL, {column})"


def title_case(column: str) -> str:
    """Return SQL that converts a string to title case, or to null if it is missing."""
    tokens = rf"regexp_extract_all({null_if_blank(column)}, '[\p{{Lu}}\p{{Ll}}]+|[^\p{{Lu}}\p{{Ll}}]+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def format_rate(cases: str, measured: str) -> str:
    """Return SQL that formats a percentage with two decimal places, rounding half up."""
    basis_points = f"(({cases} * 20000 + {measured}) // nullif(2 * {measured}, 0))"
    return f"printf('%d.%02d', {basis_points} // 100, {basis_points} % 100)"


def select_with_messages(source: str) -> str:
    """Return a query that adds the percent label and both target messages to ``source``.

    ``source`` must have the columns ``indicator, cases, measured, target, excess``.
    """
    return f"""
SELECT *,
    rtrim(rtrim({format_rate("cases", "measured")}, '0'), '.') || '%' AS percent_label,
    if(indicator = 'stunting', indicator, {title_case("indicator")}) || ' ' || percent_label AS subject,
    replace(target::varchar, '.0', '') AS target_text,
    CASE WHEN excess <= 0 THEN 'Target Terpenuhi: Angka ' || subject || ' di bawah batas aman '
        || target_text || '%. Lanjutkan upaya baik ini!' END AS met_message,
    CASE WHEN excess >= 0 THEN 'Di Luar Target: Angka ' || subject || ' melebihi batas aman '
        || target_text || '%. Perlu aksi pencegahan lebih kuat.' END AS missed_message
FROM {source}"""


# Shared CTEs: `places` (cleaned locations), `readings` (cleaned measurements), `facts` (readings joined to children),
# `placed` (facts with location names) and `findings` (`placed` unpivoted to one row per fact and indicator).
WITH_FACTS = f"""
WITH RECURSIVE places AS (
    SELECT lokasi_id, {title_case("prov")} AS prov, {title_case("kab_kota")} AS kab_kota, {title_case("kec")} AS kec,
        {title_case("pukesmas")} AS pukesmas, {title_case("desa_kel")} AS desa_kel,
        coalesce({title_case("posyandu")}, 'Tidak Diketahui') AS posyandu
    FROM lokasi
), banded AS (
    SELECT * REPLACE (
            {null_if_blank("usia_saat_ukur")} AS usia_saat_ukur, {null_if_nan("zs_bb_u")} AS zs_bb_u,
            {null_if_nan("zs_tb_u")} AS zs_tb_u, {null_if_nan("zs_bb_tb")} AS zs_bb_tb),
        {null_if_blank("bb_u")} AS supplied_bb_u, {null_if_blank("tb_u")} AS supplied_tb_u, {null_if_blank("bb_tb")} AS supplied_bb_tb,
        CASE WHEN zs_bb_u < -9999 THEN NULL WHEN zs_bb_u < -3 THEN 'Berat Badan Sangat Kurang'
            WHEN zs_bb_u < -2 THEN 'Berat Badan Kurang' WHEN zs_bb_u < 1 THEN 'Berat Badan Normal'
            WHEN zs_bb_u < 9999 THEN 'Risiko Lebih' END AS band_bb_u,
        CASE WHEN zs_tb_u < -9999 THEN NULL WHEN zs_tb_u < -3 THEN 'Sangat Pendek' WHEN zs_tb_u < -2 THEN 'Pendek'
            WHEN zs_tb_u < 2 THEN 'Normal' WHEN zs_tb_u < 9999 THEN 'Tinggi' END AS band_tb_u,
        CASE WHEN zs_bb_tb < -9999 THEN NULL WHEN zs_bb_tb < -3 THEN 'Gizi Buruk' WHEN zs_bb_tb < -2 THEN 'Gizi Kurang'
            WHEN zs_bb_tb < 1 THEN 'Gizi Baik' WHEN zs_bb_tb < 2 THEN 'Berisiko Gizi Lebih'
            WHEN zs_bb_tb < 3 THEN 'Gizi Lebih' WHEN zs_bb_tb < 9999 THEN 'Obesitas' END AS band_bb_tb
    FROM pengukuran
    WHERE {IS_USABLE}
), readings AS (
    SELECT * REPLACE (
            coalesce(supplied_bb_u, band_bb_u) AS bb_u, coalesce(supplied_tb_u, band_tb_u) AS tb_u,
            coalesce(supplied_bb_tb, band_bb_tb) AS bb_tb),
        {MONTH_START} AS month_start,
        year(tanggal_pengukuran)::int AS "year", month(tanggal_pengukuran)::int AS "month",
        (if(zs_bb_u NOT BETWEEN -2 AND 1, 1, 0) + if(zs_tb_u NOT BETWEEN -2 AND 3, 1, 0)
            + if(zs_bb_tb NOT BETWEEN -2 AND 1, 1, 0))::int AS jumlahkasus
    FROM banded
), facts AS (
    SELECT * FROM readings JOIN balita USING (balita_id)
), placed AS (
    SELECT * FROM facts LEFT JOIN places USING (lokasi_id)
), findings AS (
    SELECT *, unnest(['stunting', 'wasting', 'underweight', 'overweight']) AS indicator,
        unnest([zs_tb_u < -2, zs_bb_tb < -2, zs_bb_u < -2, zs_bb_u > 2]) AS is_case,
        unnest([16.0, 7.3, 13.0, 3.0]) AS target
    FROM placed
)"""

SELECTED_MONTH_FILTER = "month_start = DATE '2022-10-01'"
