"""Reference SQL (DuckDB dialect) for the tower jobs.

Identical lines of a file count once; other lines with one start time are
averaged column by column, missing markers left out.
"""

from moistura.plans.probe_sql import PROBE_DAILY_CTES

LINES_CTE = """
distinct_lines AS (SELECT DISTINCT * FROM flux_meteo),
lines AS (
  SELECT *, split_part(regexp_extract(source_file, '[^/]*$'), '_', 2) AS site_id,
         try_strptime(TIMESTAMP_START, '%Y%m%d%H%M') AS ts
  FROM distinct_lines
  WHERE source_file LIKE '%\\_METEO\\_01.csv' ESCAPE '\\'
    AND source_file NOT LIKE '%VARINFO\\_METEO\\_01.csv' ESCAPE '\\'
),
presence AS (
  SELECT source_file, site_id, count(P) > 0 AS has_P FROM lines GROUP BY ALL
),
uniq AS (
  SELECT source_file, site_id, ts,
    avg(nullif(P, -9999)) AS P, avg(nullif(TA, -9999)) AS TA, avg(nullif(TA_1, -9999)) AS TA_1,
    avg(nullif(TA_2, -9999)) AS TA_2, avg(nullif(SWC_1, -9999)) AS SWC_1, avg(nullif(SWC_2, -9999)) AS SWC_2,
    avg(nullif(SWC_3, -9999)) AS SWC_3, avg(nullif(TS_1, -9999)) AS TS_1, avg(nullif(TS_2, -9999)) AS TS_2,
    avg(nullif(TS_3, -9999)) AS TS_3
  FROM lines WHERE ts IS NOT NULL AND regexp_matches(TIMESTAMP_START, '^[0-9]{12}$')
  GROUP BY source_file, site_id, ts
),
file_daily AS (
  SELECT source_file, site_id, CAST(ts AS DATE) AS date, sum(P) AS P_sum,
    avg(TA) AS TA, avg(TA_1) AS TA_1, avg(TA_2) AS TA_2, avg(SWC_1) AS SWC_1,
    avg(SWC_2) AS SWC_2, avg(SWC_3) AS SWC_3, avg(TS_1) AS TS_1, avg(TS_2) AS TS_2,
    avg(TS_3) AS TS_3
  FROM uniq GROUP BY ALL
),
file_spans AS (
  SELECT source_file, site_id, min(date) AS s, max(date) AS e FROM file_daily GROUP BY ALL
),
file_dense AS (
  SELECT f.source_file, f.site_id, f.date, d.* EXCLUDE (source_file, site_id, date)
  FROM (SELECT source_file, site_id,
               CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
        FROM file_spans) f
  LEFT JOIN file_daily d USING (source_file, site_id, date)
),
attr_rows AS (
  SELECT DISTINCT split_part(regexp_extract(source_file, '[^/]*$'), '_', 2) AS site_id,
         VARIABLE, DATAVALUE
  FROM site_attributes WHERE source_file LIKE '%\\_SITEINFO.csv' ESCAPE '\\'
),
attrs AS (
  SELECT site_id,
    min(DATAVALUE) FILTER (WHERE VARIABLE = 'SITE_NAME') AS raw_name,
    min(DATAVALUE) FILTER (WHERE VARIABLE = 'LOCATION_LAT') AS raw_lat,
    min(DATAVALUE) FILTER (WHERE VARIABLE = 'LOCATION_LONG') AS raw_lon
  FROM attr_rows GROUP BY site_id
),
statuses AS (
  SELECT p.source_file, p.site_id, trim(a.raw_name) AS site_name,
    TRY_CAST(trim(a.raw_lat) AS DOUBLE) AS latitude,
    TRY_CAST(trim(a.raw_lon) AS DOUBLE) AS longitude,
    CASE WHEN NOT p.has_P THEN 'missing_column:P'
         WHEN a.site_id IS NULL THEN 'missing_site_file'
         WHEN a.raw_lat IS NULL THEN 'missing_attribute:LOCATION_LAT'
         WHEN a.raw_lon IS NULL THEN 'missing_attribute:LOCATION_LONG'
         WHEN a.raw_name IS NULL THEN 'missing_attribute:SITE_NAME'
         WHEN TRY_CAST(trim(a.raw_lat) AS DOUBLE) IS NULL THEN 'bad_attribute:LOCATION_LAT'
         WHEN TRY_CAST(trim(a.raw_lon) AS DOUBLE) IS NULL THEN 'bad_attribute:LOCATION_LONG'
    END AS reason
  FROM presence p LEFT JOIN attrs a USING (site_id)
),
flux_daily AS (
  SELECT v.site_name AS site, d.date,
    CASE WHEN (SWC_1 IS NOT NULL)::INT + (SWC_2 IS NOT NULL)::INT + (SWC_3 IS NOT NULL)::INT > 0
      THEN (coalesce(SWC_1, 0) + coalesce(SWC_2, 0) + coalesce(SWC_3, 0))
           / ((SWC_1 IS NOT NULL)::INT + (SWC_2 IS NOT NULL)::INT + (SWC_3 IS NOT NULL)::INT) END AS SWC,
    CASE WHEN (TS_1 IS NOT NULL)::INT + (TS_2 IS NOT NULL)::INT + (TS_3 IS NOT NULL)::INT > 0
      THEN (coalesce(TS_1, 0) + coalesce(TS_2, 0) + coalesce(TS_3, 0))
           / ((TS_1 IS NOT NULL)::INT + (TS_2 IS NOT NULL)::INT + (TS_3 IS NOT NULL)::INT) END AS TS,
    CASE WHEN (TA IS NOT NULL)::INT + (TA_1 IS NOT NULL)::INT + (TA_2 IS NOT NULL)::INT > 0
      THEN (coalesce(TA, 0) + coalesce(TA_1, 0) + coalesce(TA_2, 0))
           / ((TA IS NOT NULL)::INT + (TA_1 IS NOT NULL)::INT + (TA_2 IS NOT NULL)::INT) END AS TA,
    coalesce(P_sum, 0) AS P
  FROM file_dense d JOIN statuses v ON v.source_file = d.source_file AND v.reason IS NULL
),
flux_catalog AS (
  SELECT v.site_name AS site, v.latitude, v.longitude, min(d.date) AS start_date,
         max(d.date) AS end_date
  FROM flux_daily d JOIN (SELECT DISTINCT site_name, latitude, longitude FROM statuses
                          WHERE reason IS NULL) v ON v.site_name = d.site
  GROUP BY ALL
)"""

FLUX_READINGS_LONG_SQL = "WITH " + LINES_CTE + """
SELECT site_id, ts, column_name, value FROM (
  UNPIVOT uniq ON P, TA, TA_1, TA_2, SWC_1, SWC_2, SWC_3, TS_1, TS_2, TS_3
  INTO NAME column_name VALUE value)
WHERE value IS NOT NULL"""

FLUX_DAILY_PRECIPITATION_SQL = "WITH " + LINES_CTE + """
SELECT d.site_id, d.date, coalesce(d.P_sum, 0) AS P FROM file_dense d
JOIN presence p ON p.source_file = d.source_file AND p.has_P"""

MEAN_ACROSS_PROBES_SQL = "WITH " + LINES_CTE + """
SELECT site_id, date,
  CASE WHEN (SWC_1 IS NOT NULL)::INT + (SWC_2 IS NOT NULL)::INT + (SWC_3 IS NOT NULL)::INT > 0
    THEN (coalesce(SWC_1, 0) + coalesce(SWC_2, 0) + coalesce(SWC_3, 0))
         / ((SWC_1 IS NOT NULL)::INT + (SWC_2 IS NOT NULL)::INT + (SWC_3 IS NOT NULL)::INT) END AS SWC,
  CASE WHEN (TS_1 IS NOT NULL)::INT + (TS_2 IS NOT NULL)::INT + (TS_3 IS NOT NULL)::INT > 0
    THEN (coalesce(TS_1, 0) + coalesce(TS_2, 0) + coalesce(TS_3, 0))
         / ((TS_1 IS NOT NULL)::INT + (TS_2 IS NOT NULL)::INT + (TS_3 IS NOT NULL)::INT) END AS TS,
  (SWC_1 IS NOT NULL)::INT + (SWC_2 IS NOT NULL)::INT + (SWC_3 IS NOT NULL)::INT AS n_swc_probes,
  (TS_1 IS NOT NULL)::INT + (TS_2 IS NOT NULL)::INT + (TS_3 IS NOT NULL)::INT AS n_ts_probes
FROM file_daily"""

SITE_ATTRIBUTE_TABLE_SQL = "WITH " + LINES_CTE + """
SELECT site_id, trim(raw_name) AS site_name, TRY_CAST(trim(raw_lat) AS DOUBLE) AS latitude,
       TRY_CAST(trim(raw_lon) AS DOUBLE) AS longitude
FROM attrs"""

FLUX_REJECTED_SITES_SQL = "WITH " + LINES_CTE + """
SELECT site_id, reason FROM statuses WHERE reason IS NOT NULL"""

FLUX_DAILY_STATION_TABLE_SQL = "WITH " + LINES_CTE + "\nSELECT * FROM flux_daily"

FLUX_DAILY_UNFROZEN_SQL = "WITH " + LINES_CTE + "\nSELECT * FROM flux_daily WHERE TS >= 0"

FLUX_SITE_CATALOG_SQL = "WITH " + LINES_CTE + "\nSELECT * FROM flux_catalog"

UNION_GROUND_TABLES_SQL = "WITH " + LINES_CTE + "," + PROBE_DAILY_CTES + """
SELECT 'ISMN' AS source, site, date, SWC, TS, CAST(NULL AS DOUBLE) AS TA,
       CAST(NULL AS DOUBLE) AS P FROM probe_daily
UNION ALL
SELECT 'ICOS' AS source, site, date, SWC, TS, TA, P FROM flux_daily"""
