"""Hand-computed cases of the site-day jobs: root zone, anomalies, tower lines and monthly composites."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from moistura.functions.series import departures, seasonal_percentile
from moistura.operators import probes
from moistura.plans import remote_jobs
from moistura.sources.tables import Tables

DAY = dt.date(2020, 1, 1)


def test_root_zone_weights_depths_by_their_layers(spark):
    rows = [("s", 0.0, 0.05, "a", 0.10), ("s", 0.1, 0.1, "b", 0.15), ("s", 0.1, 0.1, "c", 0.25), ("s", 0.5, 0.5, "d", 0.30),
            ("one", 0.0, 0.0, "a", 0.2), ("below", -0.1, 0.0, "a", 0.2)]
    days = spark.createDataFrame([("N", s, a, b, i, DAY, v) for s, a, b, i, v in rows],
                                 "network string, site string, depth_from double, depth_to double, sensor_id string, "
                                 "date date, mean_value double")
    got = {r["site"]: (r["root_zone"], r["levels"], r["deepest"]) for r in probes.root_zone(days).collect()}
    assert got == {"s": (pytest.approx(22.75), 3, 0.5), "one": (pytest.approx(20.0), 1, 0.0)}


def test_departures_do_not_depend_on_the_scale_of_a_site(spark):
    values = [1.0, -1.0, 1.0, -1.0, 1.0, -1.0, 9.0, None]
    rows = [(site, i, None if v is None else factor * (20 + v), factor * 20.0)
            for site, factor in (("a", 1.0), ("b", 37.0)) for i, v in enumerate(values)]
    rows += [("flat", i, 20.1 + i / 10, 20.0 + i / 10) for i in range(5)] + [("single", 0, 5.0, 1.0)]
    series = spark.createDataFrame(rows, "site string, date int, SWC double, smooth double")
    got = {(r["site"], r["date"]): r["score"] for r in departures(series, "SWC", "smooth", 2.0).collect()}
    score = 9.0 / statistics.stdev(values[:-1])
    assert got == {("a", 6): pytest.approx(score), ("b", 6): pytest.approx(score)}
    assert departures(series, "SWC", "smooth", 3.0).count() == 0


def test_seasonal_percentile_spans_the_turn_of_the_year_and_leap_days(spark):
    rows = [("a", dt.date(2019, 12, 25), 10.0), ("a", dt.date(2021, 1, 3), 20.0), ("a", dt.date(2021, 1, 10), 5.0),
            ("a", dt.date(2020, 2, 29), 7.0), ("a", dt.date(2021, 3, 15), 7.0), ("a", dt.date(2021, 3, 16), 1.0),
            ("b", dt.date(2019, 12, 25), 1.0)]
    got = {(r["site"], r["date"]): (r["percentile"], r["season_days"], r["years"])
           for r in seasonal_percentile(spark.createDataFrame(rows, "site string, date date, SWC double"), "SWC").collect()}
    assert got[("a", dt.date(2019, 12, 25))] == (25.0, 2, 2)  # 10 January is 16 days away
    assert got[("a", dt.date(2021, 1, 3))] == (pytest.approx(250 / 3), 3, 2)
    assert got[("a", dt.date(2020, 2, 29))] == (50.0, 2, 2)  # counts as 28 February, 15 days before 15 March
    assert got[("b", dt.date(2019, 12, 25))] == (50.0, 1, 1)
    assert len(got) == len(rows)


def test_representative_sites_follow_their_networks_mean(spark):
    values = {"x": [10.0, 20.0, None, 0.0], "y": [30.0, 60.0, 5.0, 0.0], "z": [None, None, None, 0.0]}
    rows = [("N", site, DAY + dt.timedelta(i), v) for site, vs in values.items() for i, v in enumerate(vs) if v is not None]
    days = spark.createDataFrame(rows, "network string, site string, date date, SWC double")
    got = {r["site"]: tuple(r)[2:] for r in probes.site_representativeness(days).collect()}
    assert got == {"x": (2, -0.5, 0.0, 0.5), "y": (2, 0.5, 0.0, 0.5), "z": (0, None, None, None)}


def test_monthly_composite_is_the_median_of_clear_pixels(spark, sf0001):
    cells = {}
    times = {r["scene_id"]: r for r in Tables(spark, sf0001).scenes.where("product = 'optical_sr'").orderBy(F.desc("time_ms")).collect()}
    for r in remote_jobs.cloud_shadow_mask(spark, sf0001).collect():
        scene = times[r["scene_id"]]
        month = dt.datetime.fromtimestamp(scene["time_ms"] / 1000, dt.timezone.utc).date().replace(day=1)
        seen = cells.setdefault((scene["origin_lon"], scene["origin_lat"], r["x"], r["y"], month), [0, 0, []])
        seen[0] += 1
        seen[1] += not r["cloudmask"]
        if not r["cloudmask"] and r["B8"] is not None and r["B4"] is not None and r["B8"] + r["B4"]:
            seen[2].append((r["B8"] - r["B4"]) / (r["B8"] + r["B4"]))
    got = {(r["origin_lon"], r["origin_lat"], r["x"], r["y"], r["month"]): (r["observations"], r["clear"], r["NDVI"])
           for r in remote_jobs.monthly_vegetation_composite(spark, sf0001).collect()}
    assert got == {k: (n, clear, pytest.approx(statistics.median(v)) if v else None) for k, (n, clear, v) in cells.items()}
    assert any(clear < n for n, clear, _ in got.values())


def test_unmasked_indices_equal_the_masked_ones_on_clear_days(spark, sf001):
    plain = remote_jobs.unmasked_vegetation_daily(spark, sf001)
    masked = remote_jobs.vegetation_index_daily(spark, sf001).select("site", "date", F.col("NDVI").alias("clear_NDVI"))
    both = plain.join(masked, ["site", "date"]).collect()
    assert len(both) == masked.count()
    assert all(r["NDVI"] == r["clear_NDVI"] for r in both if r["masked"] is False)
    assert any(r["NDVI"] != r["clear_NDVI"] for r in both if r["masked"])
