"""Reference SQL (DuckDB dialect) for the model-data jobs.

The held-out sites follow the jobs' default rule: among sites with a labelled
day inside the calendar, the first by name is validation and the second test;
of only two, the first is test, and a single one stays in training.
"""

from moistura.schemas import FEATURES

_F = ", ".join(FEATURES)
_NAN_SAFE = ", ".join(f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in FEATURES)

PARSED_CTE = f"""
parsed AS (
  SELECT ID AS site,
    CASE WHEN regexp_matches(Date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
         THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END AS date,
    CASE WHEN isnan(soil_moisture) THEN NULL ELSE soil_moisture END AS SWC, {_NAN_SAFE}
  FROM (SELECT DISTINCT * FROM training_table)
),
valid AS (SELECT * FROM parsed WHERE date IS NOT NULL)"""

SPLIT_CTE = PARSED_CTE + """,
labelled_sites AS (
  SELECT site, row_number() OVER (ORDER BY site) AS k, count(*) OVER () AS n FROM (
    SELECT DISTINCT site FROM valid
    WHERE SWC IS NOT NULL AND date BETWEEN DATE '2017-03-28' AND DATE '2020-07-09')
),
splits AS (
  SELECT s.site, CASE WHEN l.n > 2 AND l.k = 1 THEN 'validation'
                      WHEN l.k = least(2, l.n - 1) THEN 'test' ELSE 'train' END AS split
  FROM (SELECT DISTINCT ID AS site FROM training_table) s LEFT JOIN labelled_sites l USING (site)
)"""

ALIGNED_CTE = SPLIT_CTE + f""",
aligned AS (
  SELECT s.site, s.split, c.date, v.SWC, {", ".join("v." + f for f in FEATURES)}
  FROM splits s
  CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2017-03-28', DATE '2020-07-09',
                                                 INTERVAL 1 DAY)) AS DATE) AS date) c
  LEFT JOIN (SELECT site, date, avg(SWC) AS SWC, {", ".join(f"avg({f}) AS {f}" for f in FEATURES)}
             FROM valid WHERE SWC IS NOT NULL GROUP BY site, date) v ON v.site = s.site AND v.date = c.date
),
stats AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS feature, count({f}) AS n, avg({f}) AS mean, CASE WHEN count({f}) >= 2 THEN stddev_samp({f}) END AS std FROM aligned WHERE split = 'train'" for f in FEATURES)}
)"""

PARSE_TRAINING_TABLE_SQL = "WITH " + PARSED_CTE + f"\nSELECT site, date, SWC, {_F} FROM valid"

TRAINING_TABLE_QUALITY_SQL = """
WITH copies AS (
  SELECT *, count(*) AS c,
    CASE WHEN regexp_matches(Date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
         THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END AS d
  FROM training_table GROUP BY ALL
)
SELECT ID AS site, sum(c) AS rows, sum(CASE WHEN d IS NULL THEN c ELSE 0 END) AS invalid_dates,
       sum(c) - count(*) AS repeated_rows,
       count(DISTINCT CASE WHEN soil_moisture IS NOT NULL AND NOT isnan(soil_moisture) THEN d END)
         AS labelled_days,
       min(d) AS first_day, max(d) AS last_day
FROM copies GROUP BY ID"""

SITE_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT site, split FROM splits"

ALIGNED_SITE_CALENDAR_SQL = "WITH " + ALIGNED_CTE + "\nSELECT * FROM aligned"

TRAINING_SCALER_STATS_SQL = "WITH " + ALIGNED_CTE + "\nSELECT * FROM stats"

STANDARDIZED_FEATURES_SQL = "WITH " + ALIGNED_CTE + """
SELECT a.site, a.split, a.date, """ + ", ".join(
    f"coalesce(CASE WHEN s_{f}.std > 0 THEN (a.{f} - s_{f}.mean) / s_{f}.std END, 0.0) AS {f}"
    for f in FEATURES) + """,
  coalesce(a.SWC, 0.0) AS y, a.SWC IS NOT NULL AS observed
FROM aligned a """ + " ".join(
    f"CROSS JOIN (SELECT mean, std FROM stats WHERE feature = '{f}') s_{f}" for f in FEATURES)

DATASET_SHAPE_SQL = "WITH " + SPLIT_CTE + """
SELECT split, count(*) * 1200 AS samples, 1200 AS timesteps, 7 AS features,
       count(*) AS batch_length
FROM splits GROUP BY split"""
