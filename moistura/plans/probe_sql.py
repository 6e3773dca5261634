"""Reference SQL (DuckDB dialect) for the probe jobs, over views named after the input tables.

These restate each job's result in plain SQL so tests can compare the Spark
plans against an independent engine.
"""

NETWORK = "'ALDERNET'"

GOOD_SURFACE_CTE = f"""
good AS (
  SELECT DISTINCT * FROM probe_readings
  WHERE network = {NETWORK} AND variable IN ('soil_moisture', 'soil_temperature')
    AND depth_from >= 0 AND depth_to <= 0.05
    AND flag = 'G' AND value IS NOT NULL AND NOT isnan(value)
)"""

SENSOR_DAYS_CTE = """
sensor_daily AS (
  SELECT site, sensor_id, variable, CAST(ts AS DATE) AS date, count(*) AS n, avg(value) AS mean_value
  FROM good GROUP BY ALL
),
sensor_spans AS (
  SELECT site, sensor_id, variable, min(date) AS s, max(date) AS e FROM sensor_daily GROUP BY ALL
),
sensor_dense AS (
  SELECT site, sensor_id, variable,
         CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
  FROM sensor_spans
),
sensor_days AS (
  SELECT d.site, d.sensor_id, d.variable, d.date, coalesce(x.n, 0) AS n, x.mean_value
  FROM sensor_dense d LEFT JOIN sensor_daily x USING (site, sensor_id, variable, date)
)"""

SITE_DAYS_CTE = """
site_days AS (
  SELECT site, date,
         avg(CASE WHEN variable = 'soil_moisture' THEN mean_value END) * 100 AS SWC,
         avg(CASE WHEN variable = 'soil_temperature' THEN mean_value END) AS TS
  FROM sensor_days GROUP BY site, date
  HAVING max(CASE WHEN variable = 'soil_moisture' THEN 1 ELSE 0 END) = 1
)"""

SNOW_CTE = f"""
snowy AS (
  SELECT DISTINCT site, CAST(ts AS DATE) AS date
  FROM (SELECT DISTINCT * FROM probe_readings
        WHERE network = {NETWORK} AND variable = 'snow_depth' AND depth_from = 0 AND depth_to = 0)
  WHERE value > 0 AND NOT isnan(value)
)"""

PROBE_DAILY_CTES = ",".join([GOOD_SURFACE_CTE, SENSOR_DAYS_CTE, SITE_DAYS_CTE, SNOW_CTE]) + """,
probe_daily AS (
  SELECT s.site, s.date, s.SWC, s.TS FROM site_days s
  WHERE NOT EXISTS (SELECT 1 FROM snowy w WHERE w.site = s.site AND w.date = s.date)
)"""

CATALOG_CTES = PROBE_DAILY_CTES + f""",
station_list AS (
  SELECT DISTINCT site, longitude, latitude FROM stations WHERE network = {NETWORK}
),
catalog AS (
  SELECT st.site, st.latitude, st.longitude, min(d.date) AS start_date, max(d.date) AS end_date
  FROM station_list st JOIN probe_daily d ON d.site = st.site
  GROUP BY st.site, st.latitude, st.longitude
),
calendar AS (
  SELECT site, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
  FROM catalog
)"""

GOOD_SURFACE_READINGS_SQL = f"""
SELECT site, sensor_id, depth_from, depth_to, ts, value FROM probe_readings
WHERE network = {NETWORK} AND variable = 'soil_moisture' AND depth_from >= 0 AND depth_to <= 0.05
  AND flag = 'G' AND value IS NOT NULL AND NOT isnan(value)
"""

SENSOR_DAILY_MEANS_SQL = """
WITH good AS (
  SELECT DISTINCT * FROM probe_readings
  WHERE variable IN ('soil_moisture', 'soil_temperature')
    AND flag = 'G' AND value IS NOT NULL AND NOT isnan(value)
),""" + SENSOR_DAYS_CTE + """
SELECT site, sensor_id, variable, date, n, mean_value FROM sensor_days
"""

NETWORK_STATION_LIST_SQL = f"""
SELECT DISTINCT site, longitude, latitude FROM stations WHERE network = {NETWORK}
"""

MOISTURE_TEMPERATURE_DAYS_SQL = (
    "WITH " + ",".join([GOOD_SURFACE_CTE, SENSOR_DAYS_CTE, SITE_DAYS_CTE])
    + "\nSELECT site, date, SWC, TS FROM site_days")

DAILY_SNOW_COUNTS_SQL = """
SELECT network, site, CAST(ts AS DATE) AS date, count(*) AS readings,
       count(*) FILTER (WHERE value > 0 AND NOT isnan(value)) AS snow_readings,
       count(*) FILTER (WHERE value > 0 AND NOT isnan(value)) > 0 AS snow_day
FROM (SELECT DISTINCT * FROM probe_readings
      WHERE variable = 'snow_depth' AND depth_from = 0 AND depth_to = 0)
GROUP BY ALL
"""

PROBE_DAILY_STATION_TABLE_SQL = "WITH " + PROBE_DAILY_CTES + "\nSELECT * FROM probe_daily"

SNOW_FREE_DAYS_SQL = PROBE_DAILY_STATION_TABLE_SQL

STATION_TABLE_EXPORT_SQL = PROBE_DAILY_STATION_TABLE_SQL

PROBE_SITE_CATALOG_SQL = "WITH " + CATALOG_CTES + "\nSELECT * FROM catalog"

SITE_CATALOG_EXPORT_SQL = PROBE_SITE_CATALOG_SQL

SITE_DAILY_CALENDAR_SQL = "WITH " + CATALOG_CTES + "\nSELECT * FROM calendar"

MISSION_GATE_SQL = "WITH " + CATALOG_CTES + """
SELECT site, end_date > DATE '2014-10-03' AS radar, end_date > DATE '2017-03-28' AS optical
FROM catalog"""

SMOOTHED_CLIMATE_SERIES_SQL = "WITH " + PROBE_DAILY_CTES + """
SELECT site, date,
  CASE WHEN count(SWC) OVER w = 15 THEN avg(SWC) OVER w END AS SWC_smooth,
  CASE WHEN count(TS) OVER w = 15 THEN avg(TS) OVER w END AS TS_smooth
FROM probe_daily
WINDOW w AS (PARTITION BY site ORDER BY date ROWS BETWEEN 11 PRECEDING AND 3 FOLLOWING)"""

FILL_MOISTURE_GAPS_SQL = "WITH " + CATALOG_CTES + """,
swc AS (
  SELECT c.site, c.date, d.SWC, row_number() OVER (PARTITION BY c.site ORDER BY c.date) AS i
  FROM calendar c LEFT JOIN probe_daily d USING (site, date)
),
anchored AS (
  SELECT *,
    max(CASE WHEN SWC IS NOT NULL THEN i END) OVER (PARTITION BY site ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    min(CASE WHEN SWC IS NOT NULL THEN i END) OVER (PARTITION BY site ORDER BY i
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n
  FROM swc
),
valued AS (
  SELECT a.*, pv.SWC AS vp, nv.SWC AS vn FROM anchored a
  LEFT JOIN swc pv ON pv.site = a.site AND pv.i = a.p
  LEFT JOIN swc nv ON nv.site = a.site AND nv.i = a.n
)
SELECT site, date, SWC,
  CASE WHEN SWC IS NOT NULL THEN SWC
       WHEN p IS NOT NULL AND n IS NOT NULL AND (i - p <= 2 OR n - i <= 2)
            THEN vp + (vn - vp) * (i - p) / (n - p)
       WHEN p IS NOT NULL AND n IS NULL AND i - p <= 2 THEN vp
       WHEN n IS NOT NULL AND p IS NULL AND n - i <= 2 THEN vn END AS SWC_filled
FROM valued"""

DAILY_DEPTH_PROFILE_SQL = """
WITH good AS (
  SELECT DISTINCT * FROM probe_readings
  WHERE variable = 'soil_moisture' AND flag = 'G' AND value IS NOT NULL AND NOT isnan(value)
),
sensor_days AS (
  SELECT network, site, depth_from, depth_to, sensor_id, CAST(ts AS DATE) AS date,
         avg(value) AS mean_value
  FROM good GROUP BY ALL
)
SELECT network, site, depth_from, depth_to, date, avg(mean_value) * 100 AS SWC,
       CAST(count(*) AS INTEGER) AS sensors
FROM sensor_days GROUP BY network, site, depth_from, depth_to, date"""

# Sensor-days with at least one good reading (no empty days), as a stream over the readings keeps them.
STREAMED_SENSOR_DAYS_SQL = """
SELECT site, sensor_id, variable, CAST(ts AS DATE) AS date, count(*) AS n, avg(value) AS mean_value
FROM (SELECT DISTINCT * FROM probe_readings
      WHERE flag = 'G' AND value IS NOT NULL AND NOT isnan(value))
GROUP BY ALL"""

MEASURED_DAYS_CTES = """
sensors AS (
  SELECT network, site, sensor_id, CAST(ts AS DATE) AS date, avg(value) AS value
  FROM (SELECT DISTINCT * FROM probe_readings
        WHERE variable = 'soil_moisture' AND depth_from >= 0 AND depth_to <= 0.05 AND flag = 'G' AND NOT isnan(value))
  GROUP BY ALL
),
snowy AS (
  SELECT network, site, CAST(ts AS DATE) AS date FROM probe_readings
  WHERE variable = 'snow_depth' AND depth_from = 0 AND depth_to = 0 AND value > 0 AND NOT isnan(value)
),
measured AS (
  SELECT network, site, date, avg(value) * 100 AS SWC FROM sensors
  WHERE (network, site, date) NOT IN (SELECT (network, site, date) FROM snowy) GROUP BY ALL
)"""

SEASONAL_MOISTURE_PERCENTILE_SQL = "WITH " + MEASURED_DAYS_CTES + """,
anniversaries AS (
  SELECT network, site, date, SWC,
         make_date(y, month(date), CASE WHEN month(date) = 2 THEN least(day(date), 28) ELSE day(date) END) AS anniversary
  FROM measured, (SELECT unnest(range((SELECT min(year(date)) - 1 FROM measured),
                                      (SELECT max(year(date)) + 2 FROM measured))) AS y)
)
SELECT a.network, a.site, a.date, a.SWC,
       100.0 * (count(*) FILTER (WHERE b.SWC <= a.SWC - 1e-9) + 0.5 * count(*) FILTER (WHERE abs(b.SWC - a.SWC) < 1e-9))
       / count(*) AS percentile,
       count(*) AS season_days, count(DISTINCT year(b.date)) AS years
FROM anniversaries a JOIN measured b
  ON a.network = b.network AND a.site = b.site AND b.date BETWEEN a.anniversary - 15 AND a.anniversary + 15
GROUP BY a.network, a.site, a.date, a.SWC
"""

REPRESENTATIVE_STATIONS_SQL = "WITH " + MEASURED_DAYS_CTES + """,
means AS (SELECT network, date, avg(SWC) AS mean FROM measured GROUP BY ALL HAVING count(*) > 1 AND avg(SWC) != 0),
stats AS (
  SELECT network, site, count(mean) AS days, avg((SWC - mean) / mean) AS mean_difference,
         stddev_samp((SWC - mean) / mean) AS deviation
  FROM measured LEFT JOIN means USING (network, date) GROUP BY ALL
)
SELECT *, sqrt(mean_difference ** 2 + deviation ** 2) AS error FROM stats
"""
