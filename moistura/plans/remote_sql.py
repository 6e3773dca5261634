"""Reference SQL (DuckDB dialect) for the scene, mask, sampling and remote-feature jobs.

Written as brute force on purpose: neighbourhoods are joins against offset
tables and every site is matched against every scene of a product, so the
results check the distributed plans independently.
"""

from moistura.plans.flux_sql import LINES_CTE
from moistura.plans.probe_sql import CATALOG_CTES

MASK_CTES = """
usable AS (
  SELECT DISTINCT scene_id, time_ms, cloudy_pct, solar_azimuth FROM scenes
  WHERE product = 'optical_sr' AND cloudy_pct <= 80
    AND scene_id IN (SELECT scene_id FROM scenes WHERE product = 'optical_cloudprob')
),
usable_ids AS (SELECT scene_id, min(solar_azimuth) AS solar_azimuth, min(time_ms) AS time_ms
               FROM usable GROUP BY scene_id),
px AS (
  SELECT o.scene_id, o.x, o.y, o.B4, o.B8, o.B8A, o.B11, o.SCL, c.probability
  FROM optical_pixels o JOIN usable_ids u USING (scene_id)
  LEFT JOIN cloud_pixels c USING (scene_id, x, y)
),
flags AS (
  SELECT *, coalesce(probability > 50, false) AS cloud,
         coalesce(B8 < 1500, false) AND SCL <> 6 AS dark
  FROM px
),
cloudy AS (SELECT DISTINCT scene_id, floor(x / 5.0) AS cx, floor(y / 5.0) AS cy FROM flags WHERE cloud),
shaded AS (
  SELECT DISTINCT c.scene_id,
    c.cx - round(k * cos(radians(90 - u.solar_azimuth))) AS cx,
    c.cy - round(k * sin(radians(90 - u.solar_azimuth))) AS cy
  FROM cloudy c JOIN usable_ids u USING (scene_id) CROSS JOIN range(0, 11) t(k)
),
shadowed AS (
  SELECT f.*, f.dark AND s.scene_id IS NOT NULL AS shadow
  FROM flags f LEFT JOIN shaded s
    ON s.scene_id = f.scene_id AND s.cx = floor(f.x / 5.0) AND s.cy = floor(f.y / 5.0)
),
layer AS (SELECT *, cloud OR shadow AS m FROM shadowed),
disc2 AS (SELECT a.dx, b.dy FROM range(-2, 3) a(dx), range(-2, 3) b(dy) WHERE a.dx * a.dx + b.dy * b.dy <= 4),
disc5 AS (SELECT a.dx, b.dy FROM range(-5, 6) a(dx), range(-5, 6) b(dy) WHERE a.dx * a.dx + b.dy * b.dy <= 25),
eroded AS (
  SELECT p.scene_id, p.x, p.y, bool_and(q.m) AS eroded
  FROM layer p CROSS JOIN disc2 o
  JOIN layer q ON q.scene_id = p.scene_id AND q.x = p.x + o.dx AND q.y = p.y + o.dy
  GROUP BY p.scene_id, p.x, p.y
),
dilated AS (
  SELECT DISTINCT e.scene_id, e.x + o.dx AS x, e.y + o.dy AS y
  FROM eroded e CROSS JOIN disc5 o WHERE e.eroded
),
masked AS (
  SELECT l.scene_id, l.x, l.y, d.x IS NOT NULL AS cloudmask,
    CASE WHEN d.x IS NULL THEN l.B4 END AS B4, CASE WHEN d.x IS NULL THEN l.B8 END AS B8,
    CASE WHEN d.x IS NULL THEN l.B8A END AS B8A, CASE WHEN d.x IS NULL THEN l.B11 END AS B11
  FROM layer l LEFT JOIN dilated d USING (scene_id, x, y)
)"""

SAMPLE_CTES = CATALOG_CTES + """,
scene_rows AS (
  SELECT product, scene_id, time_ms, origin_lon, origin_lat, cell_size,
         CAST(make_timestamp(time_ms * 1000) AS DATE) AS date
  FROM scenes
  QUALIFY row_number() OVER (PARTITION BY product, scene_id
                             ORDER BY time_ms, origin_lon, origin_lat, cell_size) = 1
),
site_cells AS (
  SELECT c.site, c.start_date, c.end_date, c.longitude, c.latitude, s.*,
         CAST(floor((c.longitude - s.origin_lon) / s.cell_size) AS INTEGER) AS cx,
         CAST(floor((c.latitude - s.origin_lat) / s.cell_size) AS INTEGER) AS cy
  FROM catalog c JOIN scene_rows s ON s.date >= c.start_date AND s.date < c.end_date
),
thermal_samples AS (
  SELECT s.site, s.product, s.scene_id, s.time_ms, s.date,
         CASE WHEN isnan(p.LST_Day_1km) THEN NULL ELSE p.LST_Day_1km END AS LST_Day_1km
  FROM site_cells s JOIN thermal_pixels p ON p.scene_id = s.scene_id AND p.x = s.cx AND p.y = s.cy
  WHERE s.product = 'thermal_lst'
),
reanalysis_samples AS (
  SELECT s.site, s.product, s.scene_id, s.time_ms, s.date,
    CASE WHEN isnan(p.mean_2m_air_temperature) THEN NULL ELSE p.mean_2m_air_temperature END
      AS mean_2m_air_temperature,
    CASE WHEN isnan(p.total_precipitation) THEN NULL ELSE p.total_precipitation END
      AS total_precipitation
  FROM site_cells s JOIN reanalysis_pixels p ON p.scene_id = s.scene_id AND p.x = s.cx AND p.y = s.cy
  WHERE s.product = 'reanalysis_daily'
),
radar_all AS (
  SELECT s.site, s.product, s.scene_id, s.time_ms, s.date, s.end_date,
    CASE WHEN isnan(p.VV) THEN NULL ELSE p.VV END AS VV,
    CASE WHEN isnan(p.VH) THEN NULL ELSE p.VH END AS VH
  FROM site_cells s JOIN radar_pixels p ON p.scene_id = s.scene_id AND p.x = s.cx AND p.y = s.cy
  WHERE s.product = 'radar_grd'
),
optical_all AS (
  SELECT s.site, s.product, s.scene_id, s.time_ms, s.date,
    CASE WHEN isnan(p.B4) THEN NULL ELSE p.B4 END AS B4,
    CASE WHEN isnan(p.B8) THEN NULL ELSE p.B8 END AS B8,
    CASE WHEN isnan(p.B8A) THEN NULL ELSE p.B8A END AS B8A,
    CASE WHEN isnan(p.B11) THEN NULL ELSE p.B11 END AS B11
  FROM site_cells s JOIN optical_pixels p ON p.scene_id = s.scene_id AND p.x = s.cx AND p.y = s.cy
  WHERE s.product = 'optical_sr'
),
all_samples AS (
  SELECT site, product, scene_id, time_ms, date FROM thermal_samples
  UNION ALL SELECT site, product, scene_id, time_ms, date FROM reanalysis_samples
  UNION ALL SELECT site, product, scene_id, time_ms, date FROM radar_all
  UNION ALL SELECT site, product, scene_id, time_ms, date FROM optical_all
),
first_samples AS (
  SELECT site, product, date, scene_id FROM (
    SELECT *, row_number() OVER (PARTITION BY site, product, date ORDER BY time_ms, scene_id) AS k
    FROM all_samples) WHERE k = 1
),
thermal_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, date ORDER BY time_ms, scene_id) AS k
                 FROM thermal_samples) WHERE k = 1
),
reanalysis_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, date ORDER BY time_ms, scene_id) AS k
                 FROM reanalysis_samples) WHERE k = 1
),
weather AS (
  SELECT c.site, c.date, t.LST_Day_1km * 0.02 - 273.15 AS TS,
         r.mean_2m_air_temperature - 273.15 AS TA, r.total_precipitation * 1000 AS P
  FROM calendar c LEFT JOIN thermal_first t USING (site, date)
  LEFT JOIN reanalysis_first r USING (site, date)
),
radar_usable AS (
  SELECT DISTINCT scene_id FROM scenes
  WHERE product = 'radar_grd' AND instrument_mode = 'IW'
    AND list_contains(polarisations, 'VV') AND list_contains(polarisations, 'VH')
),
radar_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, date ORDER BY time_ms, scene_id) AS k
                 FROM radar_all WHERE scene_id IN (SELECT scene_id FROM radar_usable)
                   AND end_date > DATE '2014-10-03') WHERE k = 1
),
radar_daily AS (
  SELECT c.site, c.date, r.VV, r.VH FROM calendar c LEFT JOIN radar_first r USING (site, date)
),
streaks AS (
  SELECT site, date, CAST(i - coalesce(max(CASE WHEN P > 0 THEN i END) OVER (PARTITION BY site ORDER BY i
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS DD
  FROM (SELECT *, row_number() OVER (PARTITION BY site ORDER BY date) AS i FROM weather)
)"""

OPTICAL_CTES = SAMPLE_CTES + "," + MASK_CTES + """,
masked_samples AS (
  SELECT s.site, s.scene_id, s.time_ms, s.date, m.B4, m.B8, m.B8A, m.B11, m.cloudmask
  FROM site_cells s JOIN masked m ON m.scene_id = s.scene_id AND m.x = s.cx AND m.y = s.cy
  WHERE s.product = 'optical_sr' AND s.end_date > DATE '2017-03-28'
),
optical_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, date ORDER BY time_ms, scene_id) AS k
                 FROM masked_samples) WHERE k = 1
),
indices AS (
  SELECT c.site, c.date,
    CASE WHEN o.B8 + o.B4 <> 0 THEN (o.B8 - o.B4) / (o.B8 + o.B4) END AS NDVI,
    CASE WHEN o.B8A + o.B11 <> 0 THEN (o.B8A - o.B11) / (o.B8A + o.B11) END AS NDWI,
    row_number() OVER (PARTITION BY c.site ORDER BY c.date) AS i
  FROM calendar c LEFT JOIN optical_first o USING (site, date)
),
ndvi_anchor AS (
  SELECT *,
    max(CASE WHEN NDVI IS NOT NULL THEN i END) OVER (PARTITION BY site ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p1,
    min(CASE WHEN NDVI IS NOT NULL THEN i END) OVER (PARTITION BY site ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n1,
    max(CASE WHEN NDWI IS NOT NULL THEN i END) OVER (PARTITION BY site ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p2,
    min(CASE WHEN NDWI IS NOT NULL THEN i END) OVER (PARTITION BY site ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n2
  FROM indices
),
vegetation AS (
  SELECT a.site, a.date,
    CASE WHEN a.NDVI IS NOT NULL THEN a.NDVI
         WHEN a.p1 IS NOT NULL AND a.n1 IS NOT NULL AND (a.i - a.p1 <= 30 OR a.n1 - a.i <= 30)
           THEN pv.NDVI + (nv.NDVI - pv.NDVI) * (a.i - a.p1) / (a.n1 - a.p1)
         WHEN a.p1 IS NOT NULL AND a.n1 IS NULL AND a.i - a.p1 <= 30 THEN pv.NDVI
         WHEN a.n1 IS NOT NULL AND a.p1 IS NULL AND a.n1 - a.i <= 30 THEN nv.NDVI END AS NDVI,
    CASE WHEN a.NDWI IS NOT NULL THEN a.NDWI
         WHEN a.p2 IS NOT NULL AND a.n2 IS NOT NULL AND (a.i - a.p2 <= 30 OR a.n2 - a.i <= 30)
           THEN pw.NDWI + (nw.NDWI - pw.NDWI) * (a.i - a.p2) / (a.n2 - a.p2)
         WHEN a.p2 IS NOT NULL AND a.n2 IS NULL AND a.i - a.p2 <= 30 THEN pw.NDWI
         WHEN a.n2 IS NOT NULL AND a.p2 IS NULL AND a.n2 - a.i <= 30 THEN nw.NDWI END AS NDWI
  FROM ndvi_anchor a
  LEFT JOIN indices pv ON pv.site = a.site AND pv.i = a.p1
  LEFT JOIN indices nv ON nv.site = a.site AND nv.i = a.n1
  LEFT JOIN indices pw ON pw.site = a.site AND pw.i = a.p2
  LEFT JOIN indices nw ON nw.site = a.site AND nw.i = a.n2
),
remote_all AS (
  SELECT w.site, w.date, w.TS, w.TA, w.P, r.VV, r.VH, v.NDVI, v.NDWI, s.DD
  FROM weather w JOIN radar_daily r USING (site, date) JOIN vegetation v USING (site, date)
  JOIN streaks s USING (site, date)
),
compiled AS (
  SELECT r.site, r.date, d.SWC, d.TS, r.TA, r.P, r.VV, r.VH, r.NDVI, r.NDWI
  FROM remote_all r LEFT JOIN probe_daily d USING (site, date)
)"""

OPTICAL_SCENE_FILTER_SQL = """
SELECT DISTINCT scene_id, time_ms, cloudy_pct, solar_azimuth FROM scenes
WHERE product = 'optical_sr' AND cloudy_pct <= 80"""

RADAR_SCENE_FILTER_SQL = """
SELECT DISTINCT scene_id, time_ms FROM scenes
WHERE product = 'radar_grd' AND instrument_mode = 'IW'
  AND list_contains(polarisations, 'VV') AND list_contains(polarisations, 'VH')"""

OPTICAL_WITH_CLOUD_PROBABILITY_SQL = "WITH " + MASK_CTES + "\nSELECT * FROM px"

CLOUD_AND_DARK_FLAGS_SQL = "WITH " + MASK_CTES + "\nSELECT scene_id, x, y, cloud, dark FROM flags"

SHADOW_PROJECTION_SQL = "WITH " + MASK_CTES + "\nSELECT scene_id, x, y, shadow FROM shadowed"

ERODED_CLOUD_SHADOW_SQL = "WITH " + MASK_CTES + "\nSELECT scene_id, x, y, eroded FROM eroded"

CLOUD_SHADOW_MASK_SQL = "WITH " + MASK_CTES + "\nSELECT * FROM masked"

SCENE_MASK_FRACTION_SQL = "WITH " + MASK_CTES + """
SELECT m.scene_id, count(*) AS pixels, count(*) FILTER (WHERE cloudmask) AS masked,
       (count(*) FILTER (WHERE cloudmask)) / count(*) AS masked_fraction,
       min(u.cloudy_pct) AS cloudy_pct
FROM masked m JOIN usable u USING (scene_id) GROUP BY m.scene_id"""

SITE_PRODUCT_SAMPLES_SQL = "WITH " + SAMPLE_CTES + """
SELECT site, product, scene_id, time_ms, date, 'LST_Day_1km' AS band, LST_Day_1km AS value FROM thermal_samples
UNION ALL SELECT site, product, scene_id, time_ms, date, 'mean_2m_air_temperature', mean_2m_air_temperature FROM reanalysis_samples
UNION ALL SELECT site, product, scene_id, time_ms, date, 'total_precipitation', total_precipitation FROM reanalysis_samples
UNION ALL SELECT site, product, scene_id, time_ms, date, 'VV', VV FROM radar_all
UNION ALL SELECT site, product, scene_id, time_ms, date, 'VH', VH FROM radar_all
UNION ALL SELECT site, product, scene_id, time_ms, date, 'B4', B4 FROM optical_all
UNION ALL SELECT site, product, scene_id, time_ms, date, 'B8', B8 FROM optical_all
UNION ALL SELECT site, product, scene_id, time_ms, date, 'B8A', B8A FROM optical_all
UNION ALL SELECT site, product, scene_id, time_ms, date, 'B11', B11 FROM optical_all"""

FIRST_SAMPLE_PER_DAY_SQL = "WITH " + SAMPLE_CTES + "\nSELECT * FROM first_samples"

SITE_SCENE_COVERAGE_SQL = "WITH " + SAMPLE_CTES + """
SELECT site, product, count(*) AS sample_days, min(date) AS first_day, max(date) AS last_day
FROM first_samples GROUP BY site, product"""

REMOTE_WEATHER_DAILY_SQL = "WITH " + SAMPLE_CTES + "\nSELECT * FROM weather"

RADAR_BACKSCATTER_DAILY_SQL = "WITH " + SAMPLE_CTES + "\nSELECT * FROM radar_daily"

DRY_DAY_STREAKS_SQL = "WITH " + SAMPLE_CTES + "\nSELECT * FROM streaks"

LONGEST_DRY_SPELL_SQL = "WITH " + SAMPLE_CTES + """
SELECT site, max(DD) AS max_dd, arg_min(date, (-DD, date)) AS end_date FROM streaks GROUP BY site"""

VEGETATION_INDEX_DAILY_SQL = "WITH " + OPTICAL_CTES + "\nSELECT * FROM vegetation"

REMOTE_DAILY_FEATURES_SQL = "WITH " + OPTICAL_CTES + "\nSELECT * FROM remote_all"

OPTICAL_CLEAR_DAYS_SQL = "WITH " + OPTICAL_CTES + """
SELECT c.site, coalesce(o.optical_days, 0) AS optical_days, coalesce(o.clear_days, 0) AS clear_days,
       o.clear_days / o.optical_days AS clear_fraction
FROM catalog c LEFT JOIN (
  SELECT site, count(*) AS optical_days, count(*) FILTER (WHERE NOT cloudmask) AS clear_days
  FROM optical_first GROUP BY site) o USING (site)"""

COMPILE_DAILY_FEATURES_SQL = "WITH " + OPTICAL_CTES + "\nSELECT * FROM compiled"

MONTHLY_SITE_CLIMATE_SQL = "WITH " + OPTICAL_CTES + """
SELECT site, CAST(date_trunc('month', date) AS DATE) AS month, count(SWC) AS swc_days,
       avg(SWC) AS SWC, avg(TS) AS TS, avg(TA) AS TA, coalesce(sum(P), 0) AS P, avg(NDVI) AS NDVI
FROM compiled GROUP BY ALL"""

SITE_MOISTURE_COVERAGE_SQL = "WITH " + CATALOG_CTES + """
SELECT c.site, CAST(c.end_date - c.start_date + 1 AS INTEGER) AS calendar_days,
       coalesce(d.n, 0) AS swc_days,
       coalesce(d.n, 0) / CAST(c.end_date - c.start_date + 1 AS DOUBLE) AS coverage
FROM catalog c LEFT JOIN (SELECT site, count(SWC) AS n FROM probe_daily GROUP BY site) d USING (site)"""

GROUND_REMOTE_TEMPERATURE_AGREEMENT_SQL = "WITH " + SAMPLE_CTES + """
SELECT c.site, coalesce(s.n, 0) AS n, s.bias, s.mae FROM catalog c LEFT JOIN (
  SELECT d.site, count(*) AS n, avg(w.TS - d.TS) AS bias, avg(abs(w.TS - d.TS)) AS mae
  FROM probe_daily d JOIN weather w USING (site, date)
  WHERE d.TS IS NOT NULL AND w.TS IS NOT NULL GROUP BY d.site) s USING (site)"""

RADAR_MOISTURE_CORRELATION_SQL = "WITH " + SAMPLE_CTES + """
SELECT c.site, coalesce(s.n, 0) AS n,
  CASE WHEN s.n >= 3 AND s.vv > 0 AND s.vs > 0 THEN s.r END AS r
FROM catalog c LEFT JOIN (
  SELECT r.site, count(*) AS n, corr(r.VV, d.SWC) AS r, var_pop(r.VV) AS vv, var_pop(d.SWC) AS vs
  FROM radar_daily r JOIN probe_daily d USING (site, date)
  WHERE r.VV IS NOT NULL AND d.SWC IS NOT NULL GROUP BY r.site) s USING (site)"""

SITE_FEATURE_COMPLETENESS_SQL = "WITH " + OPTICAL_CTES + """
SELECT site, variable, count(*) AS days, count(value) AS days_with_value,
       count(value) / count(*) AS share
FROM (""" + " UNION ALL ".join(
    f"SELECT site, '{c}' AS variable, {c} AS value FROM compiled"
    for c in ["SWC", "TS", "TA", "P", "VV", "VH", "NDVI", "NDWI"]) + """)
GROUP BY site, variable"""

# The sampling chain above, run over the tower catalog instead of the probe catalog.
TOWER_SAMPLE_CTES = LINES_CTE + """,
catalog AS (SELECT * FROM flux_catalog),
calendar AS (
  SELECT site, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
  FROM catalog
)""" + SAMPLE_CTES[len(CATALOG_CTES):]

FLUX_REMOTE_TEMPERATURE_AGREEMENT_SQL = "WITH " + TOWER_SAMPLE_CTES + """
SELECT c.site, coalesce(s.n, 0) AS n, s.bias, s.mae FROM catalog c LEFT JOIN (
  SELECT d.site, count(*) AS n, avg(w.TS - d.TS) AS bias, avg(abs(w.TS - d.TS)) AS mae
  FROM flux_daily d JOIN weather w USING (site, date)
  WHERE d.TS IS NOT NULL AND w.TS IS NOT NULL GROUP BY d.site) s USING (site)"""

SCENE_CLOUDINESS_CALIBRATION_SQL = "WITH " + MASK_CTES + """,
fractions AS (
  SELECT m.scene_id, count(*) FILTER (WHERE cloudmask) / count(*) AS masked_fraction,
         min(u.cloudy_pct) AS cloudy_pct
  FROM masked m JOIN usable u USING (scene_id) GROUP BY m.scene_id
),
grids AS (
  SELECT scene_id, min(origin_lon) AS origin_lon, min(origin_lat) AS origin_lat,
         min(cell_size) AS cell_size
  FROM scenes WHERE product = 'optical_sr' GROUP BY scene_id
)
SELECT origin_lon, origin_lat, cell_size, count(*) AS scenes, avg(cloudy_pct) AS mean_cloudy_pct,
       avg(masked_fraction) AS mean_masked_fraction,
       CASE WHEN count(*) >= 3 AND var_pop(cloudy_pct) > 0 AND var_pop(masked_fraction) > 0
            THEN corr(cloudy_pct, masked_fraction) END AS r
FROM fractions JOIN grids USING (scene_id)
GROUP BY origin_lon, origin_lat, cell_size"""
