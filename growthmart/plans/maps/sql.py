"""DuckDB SQL equivalents of the geometry metrics and map layers."""

from growthmart.plans.sql import (
    CASES_MEASURED_RATE,
    SELECTED_MONTH_FILTER,
    EXCESS_OVER_TARGET,
    HAS_FULL_VILLAGE_NAME,
    RATES,
    VILLAGE,
    WITH_FACTS,
    select_with_messages,
)

_VILLAGE_JOIN_CONDITION = (
    "name_1 = prov AND name_2 = kab_kota AND name_3 = kec AND name_4 = desa_kel"
)

# Unnest geometries to one row per point, then aggregate per ring. Holes have negative area.
_RING_CTES = """, points AS (
    SELECT gid_4, polygon_no, ring_no, generate_subscripts(ring, 1) AS point_no, unnest(ring, recursive := true)
    FROM (SELECT gid_4, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
          FROM (SELECT gid_4, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS polygon FROM boundaries))
), edges AS (
    SELECT *, x - min(x) OVER ring AS ax, y - min(y) OVER ring AS ay,
        lead(x) OVER (ring ORDER BY point_no) - min(x) OVER ring AS cx,
        lead(y) OVER (ring ORDER BY point_no) - min(y) OVER ring AS cy
    FROM points WINDOW ring AS (PARTITION BY gid_4, polygon_no, ring_no)
), rings AS (
    SELECT gid_4, ring_no, count(*) AS points, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
        abs(sum(ax * cy - cx * ay)) / if(ring_no = 1, 2, -2) AS area,
        min(x) + sum((ax + cx) * (ax * cy - cx * ay)) / nullif(3 * sum(ax * cy - cx * ay), 0) AS x,
        min(y) + sum((ay + cy) * (ax * cy - cx * ay)) / nullif(3 * sum(ax * cy - cx * ay), 0) AS y
    FROM edges GROUP BY gid_4, polygon_no, ring_no
), touching AS (
    SELECT DISTINCT a.gid_4, b.gid_4 AS neighbour FROM points a JOIN points b USING (x, y) WHERE a.gid_4 <> b.gid_4
)"""

_CENTROID = """CASE WHEN sum(area) > 0 THEN sum(area * x) / sum(area) END AS lon,
    CASE WHEN sum(area) > 0 THEN sum(area * y) / sum(area) END AS lat"""

GEOMETRY_METRICS = f"""{WITH_FACTS}{_RING_CTES}
SELECT gid_4, coalesce(len(any_value(geom)), 0) AS polygons, count(*) FILTER (ring_no > 1) AS holes,
    coalesce(sum(points), 0)::bigint AS points, min(min_x) AS min_x, min(min_y) AS min_y,
    max(max_x) AS max_x, max(max_y) AS max_y, coalesce(sum(area), 0) AS area, {_CENTROID}
FROM boundaries LEFT JOIN rings USING (gid_4) GROUP BY gid_4"""

COLLECTED_GEOMETRIES = """
SELECT name_4, count(*) AS outlines, coalesce(sum(len(geom)), 0)::bigint AS polygons,
    flatten(list(coalesce(geom, []) ORDER BY gid_4)) AS geom
FROM boundaries WHERE name_4 IS NOT NULL GROUP BY name_4"""

MATCH_AUDIT = f"""{WITH_FACTS}
SELECT {VILLAGE}, count(gid_4) AS name_matches, count(*) FILTER ({_VILLAGE_JOIN_CONDITION}) AS full_matches,
    CASE WHEN name_matches = 0 THEN 'unmatched' WHEN full_matches = 0 THEN 'elsewhere'
        WHEN name_matches > 1 THEN 'ambiguous' ELSE 'unique' END AS verdict
FROM (SELECT DISTINCT {VILLAGE} FROM places WHERE desa_kel IS NOT NULL) LEFT JOIN boundaries ON name_4 = desa_kel
GROUP BY {VILLAGE}"""

# DuckDB's edit distance counts bytes, so map each character to a single byte first.
NAME_SUGGESTIONS = f"""{WITH_FACTS}, unmatched AS (
    SELECT DISTINCT {VILLAGE} FROM places ANTI JOIN boundaries ON {_VILLAGE_JOIN_CONDITION} WHERE {HAS_FULL_VILLAGE_NAME}
), pairs AS (
    SELECT {VILLAGE}, gid_4, name_4, replace(lower(desa_kel), ' ', '') AS a, replace(lower(name_4), ' ', '') AS b,
        array_to_string(list_sort(list_distinct(string_split(a || b, ''))), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::int)), '') AS codes
    FROM unmatched JOIN boundaries ON name_1 = prov AND name_2 = kab_kota
), best AS (
    SELECT {VILLAGE}, gid_4, name_4, levenshtein(translate(a, alphabet, codes), translate(b, alphabet, codes)) AS edits
    FROM pairs WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY {VILLAGE} ORDER BY edits, gid_4) = 1
)
SELECT {VILLAGE}, gid_4, name_4, edits::int AS edits FROM unmatched LEFT JOIN best USING ({VILLAGE})"""

STUNTING_MAP = f"""{WITH_FACTS}{_RING_CTES}, villages AS (
    SELECT desa_kel, indicator, target, {CASES_MEASURED_RATE}, {EXCESS_OVER_TARGET} AS excess
    FROM findings WHERE {SELECTED_MONTH_FILTER} AND indicator = 'stunting' AND desa_kel IS NOT NULL GROUP BY ALL
)
SELECT desa_kel, name_4, rate, met_message, missed_message, coalesce(polygons, 0)::bigint AS polygons, lon, lat
FROM ({select_with_messages("villages")})
LEFT JOIN (SELECT name_4, sum(len(geom)) AS polygons FROM boundaries GROUP BY ALL) ON name_4 = desa_kel
LEFT JOIN (SELECT name_4, {_CENTROID} FROM boundaries JOIN rings USING (gid_4) GROUP BY ALL) USING (name_4)"""

PREVALENCE_LAYER = f"""{WITH_FACTS}
SELECT gid_4, name_4, count(pengukuran_id) AS facts, {RATES}
FROM boundaries LEFT JOIN (FROM placed WHERE {SELECTED_MONTH_FILTER}) ON {_VILLAGE_JOIN_CONDITION} GROUP BY gid_4, name_4"""

STUNTING_HOTSPOTS = f"""{WITH_FACTS}{_RING_CTES}, hot AS (
    SELECT gid_4, {CASES_MEASURED_RATE} FROM boundaries JOIN findings ON {_VILLAGE_JOIN_CONDITION}
    WHERE year = 2022 AND indicator = 'stunting' GROUP BY gid_4 HAVING {EXCESS_OVER_TARGET} > 0
), reach (origin, gid_4) AS (
    SELECT gid_4, gid_4 FROM hot
    UNION SELECT origin, neighbour FROM reach JOIN touching USING (gid_4) WHERE neighbour IN (SELECT gid_4 FROM hot)
)
SELECT hot.gid_4, rate, min(reach.gid_4) AS hotspot_id, count(*) AS villages
FROM hot JOIN reach ON origin = hot.gid_4 GROUP BY ALL"""

SMOOTHED_STUNTING = f"""{WITH_FACTS}{_RING_CTES}, villages AS (
    SELECT *, sum(cases) OVER () / nullif(sum(measured) OVER (), 0) * 100 AS overall
    FROM (SELECT gid_4, count(*) FILTER (zs_tb_u < -2) AS cases, count(zs_tb_u) AS measured
          FROM boundaries LEFT JOIN (FROM placed WHERE {SELECTED_MONTH_FILTER}) ON {_VILLAGE_JOIN_CONDITION} GROUP BY gid_4)
), links AS (
    SELECT *, neighbour IS NULL AS is_alone, coalesce(neighbour, gid_4) AS lender
    FROM villages LEFT JOIN touching USING (gid_4)
), passes (pass, lender, smoothed_rate) AS (
    SELECT 0, gid_4, overall FROM villages
    UNION ALL
    SELECT pass + 1, gid_4, (100 * cases + 20 * avg(if(is_alone, overall, smoothed_rate))) / (measured + 20)
    FROM passes JOIN links USING (lender) WHERE pass < 10 GROUP BY pass, gid_4, cases, measured
)
SELECT gid_4, cases, measured, smoothed_rate FROM villages JOIN passes ON lender = gid_4 AND pass = 10"""

GEOMETRIES_IN_PAIRS = """
SELECT name_4, part, count(*) AS outlines, coalesce(sum(len(geom)), 0)::bigint AS polygons,
    flatten(list(coalesce(geom, []) ORDER BY gid_4)) AS geom
FROM (SELECT *, ((row_number() OVER (PARTITION BY name_4 ORDER BY gid_4) + 1) // 2)::int AS part FROM boundaries)
WHERE name_4 IS NOT NULL GROUP BY name_4, part"""
