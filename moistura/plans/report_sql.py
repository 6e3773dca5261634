"""Reference SQL (DuckDB dialect) for the archive reports that have an exact answer."""

SENSOR_FLAG_REPORT_SQL = """
SELECT network, variable, flag, count(*) AS readings, count(DISTINCT site) AS sites,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_values
FROM probe_readings GROUP BY network, variable, flag"""

REPEATED_READING_REPORT_SQL = """
SELECT network, site, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT network, site, sensor_id, variable, depth_from, depth_to, ts, value, flag,
             count(*) AS c
      FROM probe_readings GROUP BY ALL)
GROUP BY network, site"""

# Exact counterparts of the approximate reports; tests check the approximations against them.
EXACT_MOISTURE_RANKS_SQL = """
SELECT network, site, value * 100 AS v
FROM (SELECT DISTINCT * FROM probe_readings
      WHERE variable = 'soil_moisture' AND depth_from >= 0 AND depth_to <= 0.05
        AND flag = 'G' AND value IS NOT NULL AND NOT isnan(value))"""

EXACT_ACTIVE_SENSORS = """
SELECT network, CAST(ts AS DATE) AS date, CAST(count(DISTINCT (site, sensor_id)) AS DOUBLE) AS sensors
FROM probe_readings WHERE flag = 'G' AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL"""
