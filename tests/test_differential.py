"""Window recipes against pandas on random gappy series, and plan invariants."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moistura.functions.series import interpolate_gaps, smooth_series
from moistura.plans import probe_jobs

SEEDS = range(6)


def _random_series(seed, n=60):
    rng = np.random.default_rng(seed)
    values = rng.normal(20, 5, n)
    values[rng.random(n) < rng.uniform(0.2, 0.7)] = np.nan
    return values


def _frame(spark, series_by_site):
    start = dt.date(2021, 1, 1)
    rows = [(site, start + dt.timedelta(days=i), None if np.isnan(v) else float(v))
            for site, values in series_by_site.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "site string, date date, v double")


def _by_site(df, col):
    out = {}
    for r in df.orderBy("site", "date").collect():
        out.setdefault(r["site"], []).append(np.nan if r[col] is None else r[col])
    return {k: np.array(v) for k, v in out.items()}


@pytest.mark.parametrize("limit", [1, 2, 30])
def test_interpolation_matches_pandas(spark, limit):
    series = {f"s{seed}": _random_series(seed) for seed in SEEDS}
    got = _by_site(interpolate_gaps(_frame(spark, series), "v", limit, out="f"), "f")
    for site, values in series.items():
        want = pd.Series(values).interpolate(method="linear", limit=limit,
                                             limit_direction="both").to_numpy()
        np.testing.assert_allclose(got[site], want, rtol=1e-12, equal_nan=True)


def test_smoothing_matches_pandas(spark):
    series = {f"s{seed}": _random_series(seed) for seed in SEEDS}
    got = _by_site(smooth_series(_frame(spark, series), ["v"]), "v_smooth")
    for site, values in series.items():
        want = pd.Series(values).rolling(15).mean().shift(-3).to_numpy()
        np.testing.assert_allclose(got[site], want, rtol=1e-12, equal_nan=True)


def test_daily_table_keys_are_unique_and_calendar_dense(spark, sf001):
    daily = probe_jobs.build_probe_daily(spark, sf001)
    assert daily.count() == daily.select("site", "date").distinct().count()
    calendar = probe_jobs.site_daily_calendar(spark, sf001)
    spans = calendar.groupBy("site").agg(F.count("*").alias("n"), F.min("date").alias("a"),
                                         F.max("date").alias("b"))
    assert spans.where(F.col("n") != F.datediff("b", "a") + 1).count() == 0


def test_scaled_training_features_have_unit_moments(spark):
    # Made-up sheet: three training sites with values inside the calendar.
    rng = np.random.default_rng(3)
    rows = []
    for site in ["a", "b", "c", "d", "e"]:
        for i in range(40):
            day = dt.date(2018, 1, 1) + dt.timedelta(days=i)
            feats = [float(x) for x in rng.normal(10, 3, 7)]
            rows.append((day.strftime("%d/%m/%Y"), site, float(rng.normal(25, 4)), *feats))
    raw = spark.createDataFrame(rows, "Date string, ID string, soil_moisture double, TS double, "
                                      "TA double, P double, VV double, VH double, NDVI double, "
                                      "NDWI double")
    from moistura.operators import dataset
    parsed = dataset.valid_rows(dataset.parse_training_rows(raw))
    splits = dataset.split_by_site(parsed.select("site"), ["a"], ["b"])
    aligned = dataset.align_sites(parsed, splits)
    stats = dataset.stats_dict(dataset.scaler_stats(aligned))
    scaled = dataset.standardize(aligned, stats).where("split = 'train' AND observed")
    moments = scaled.agg(*[F.avg(f).alias(f"m_{f}") for f in ["TS", "NDWI"]],
                         *[F.stddev_samp(f).alias(f"s_{f}") for f in ["TS", "NDWI"]]).first()
    assert moments["m_TS"] == pytest.approx(0, abs=1e-9)
    assert moments["s_TS"] == pytest.approx(1, abs=1e-9)
    assert moments["m_NDWI"] == pytest.approx(0, abs=1e-9)
    assert moments["s_NDWI"] == pytest.approx(1, abs=1e-9)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(probe_jobs.build_probe_daily(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(probe_jobs.build_probe_daily(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a["site"] == b["site"] and a["date"] == b["date"]
        for c in ("SWC", "TS"):
            assert (a[c] is None and b[c] is None) or a[c] == pytest.approx(b[c], rel=1e-12)
