"""Hand-computed cases of the ingest, raster and model-data operators on tiny made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from moistura.operators import dataset, probes, raster
from moistura.schemas import PROBE_READINGS


def _readings(spark, rows):
    return spark.createDataFrame(rows, PROBE_READINGS)


def test_snow_days_default_and_literal(spark):
    t = dt.datetime
    snow = [("N", "s", "snow1", "snow_depth", 0.0, 0.0, t(2020, 1, d, h), v, "G")
            for d, h, v in [(1, 0, 0.0), (2, 0, 0.0), (2, 1, 5.0), (3, 0, 5.0)]]
    daily = spark.createDataFrame([("s", dt.date(2020, 1, d), 1.0, 1.0) for d in (1, 2, 3, 4)],
                                  "site string, date date, SWC double, TS double")
    snow_df = probes.snow_readings(_readings(spark, snow), "N")
    kept = sorted(r["date"].day for r in probes.drop_snow_days(daily, snow_df).collect())
    assert kept == [1, 4]
    literal = sorted(r["date"].day for r in probes.drop_snow_days(daily, snow_df, True).collect())
    assert literal == [3]


def test_site_days_average_sensors_without_multiplying_rows(spark):
    t = dt.datetime(2020, 1, 1, 6)
    rows = [("N", "s", "a", "soil_moisture", 0.0, 0.05, t, 0.1, "G"),
            ("N", "s", "b", "soil_moisture", 0.0, 0.05, t, 0.3, "G"),
            ("N", "s", "c", "soil_temperature", 0.0, 0.05, t, 5.0, "G"),
            ("N", "s", "d", "soil_temperature", 0.0, 0.05, t, 7.0, "G")]
    daily = probes.ingest_probes(_readings(spark, rows), "N").collect()
    assert len(daily) == 1
    assert daily[0]["SWC"] == pytest.approx(20.0) and daily[0]["TS"] == pytest.approx(6.0)


def _pixels(spark, size, cloudy=(), dark_all=True):
    rows = []
    for x in range(size):
        for y in range(size):
            rows.append(("sc", x, y, 100.0, 100.0 if dark_all else 5000.0, 100.0, 100.0, 4))
    optical = spark.createDataFrame(rows, "scene_id string, x int, y int, B4 double, B8 double, "
                                          "B8A double, B11 double, SCL int")
    clouds = spark.createDataFrame([("sc", x, y, 90.0 if (x, y) in cloudy else 0.0)
                                    for x in range(size) for y in range(size)],
                                   "scene_id string, x int, y int, probability double")
    return optical, clouds


def test_erosion_removes_a_speck_and_dilation_grows_a_disc(spark):
    layer = spark.createDataFrame([("sc", x, y, (x, y) == (10, 10)) for x in range(21)
                                   for y in range(21)], "scene_id string, x int, y int, m boolean")
    assert raster.open_layer(layer, "m", 2, 5).where("eroded OR cloudmask").count() == 0
    assert raster.open_layer(layer, "m", 0, 5).where("cloudmask").count() == 81
    assert len(raster.disc_offsets(2)) == 13


def test_opening_in_tiles_equals_a_direct_search(spark, monkeypatch):
    # Two made-up scenes with gaps, one of them left of and below its origin, over many small tiles.
    rnd = random.Random(5)
    cells = {(s, x, y): rnd.random() < 0.93 for s, at in (("a", 0), ("b", -31)) for x in range(at, at + 45)
             for y in range(at, at + 38) if rnd.random() < 0.9}
    near = lambda key, r: [(key[0], key[1] + i, key[2] + j) for i in range(-r, r + 1) for j in range(-r, r + 1) if i * i + j * j <= r * r]
    eroded = {key for key, m in cells.items() if m and all(cells.get(k, True) for k in near(key, 2))}
    want = {key: (key in eroded, any(k in eroded for k in near(key, 5))) for key in cells}
    monkeypatch.setattr(raster, "TILE_CELLS", 16)
    monkeypatch.setattr(raster, "TASK_PIXELS", 700)
    layer = spark.createDataFrame([(*key, m, 1.5) for key, m in cells.items()], "scene_id string, x int, y int, m boolean, B8 double")
    got = raster.open_layer(layer, "m", 2, 5).collect()
    assert len(got) == len(cells) and 0 < len(eroded) < len(cells)
    assert {(r["scene_id"], r["x"], r["y"]): (r["eroded"], r["cloudmask"]) for r in got} == want


def test_shadow_runs_away_from_a_southern_sun(spark):
    optical, clouds = _pixels(spark, 60, cloudy={(0, 0)})
    flags = raster.with_flags(optical.join(clouds, ["scene_id", "x", "y"]))
    scenes = spark.createDataFrame([("sc", 180.0)], "scene_id string, solar_azimuth double")
    shadow = raster.project_shadows(flags, scenes)
    coarse = {(r["x"] // 5, r["y"] // 5) for r in shadow.where("shadow").collect()}
    assert coarse == {(0, k) for k in range(11)}


def test_scaler_and_standardize(spark):
    rows = [("t", "train", dt.date(2020, 1, i + 1), 1.0, v) for i, v in enumerate([1.0, 2.0, 3.0, None])]
    rows.append(("q", "test", dt.date(2020, 1, 1), 1.0, 4.0))
    aligned = spark.createDataFrame(rows, "site string, split string, date date, SWC double, TS double")
    stats = dataset.scaler_stats(aligned, ["TS"]).collect()[0]
    assert (stats["n"], stats["mean"], stats["std"]) == (3, 2.0, 1.0)
    out = dataset.standardize(aligned, {"TS": (2.0, 1.0)}, ["TS"]).orderBy("site", "date")
    assert [r["TS"] for r in out.collect()] == [2.0, -1.0, 0.0, 1.0, 0.0]


def test_split_rejects_unknown_or_repeated_sites(spark):
    sites = spark.createDataFrame([("a",), ("b",), ("c",)], "site string")
    assert {r["site"]: r["split"] for r in dataset.split_by_site(sites, ["a"], ["b"]).collect()} \
        == {"a": "validation", "b": "test", "c": "train"}
    with pytest.raises(ValueError):
        dataset.split_by_site(sites, ["a"], ["a"])
    with pytest.raises(ValueError):
        dataset.split_by_site(sites, ["zz"], [])


def test_mask_near_sites_equals_full_mask_at_the_sites(spark):
    # A made-up 330 x 330 scene with square cloud blocks and dark ground.
    import numpy as np
    rng = np.random.default_rng(7)
    size = 330
    cloud = np.zeros((size, size), dtype=bool)
    for _ in range(90):
        x0, y0 = rng.integers(0, size - 6, 2)
        w = int(rng.integers(2, 7))
        cloud[x0:x0 + w, y0:y0 + w] = True
    cloud[156:164, 166:174] = True
    cloud[250:255, 270:275] = True
    nir = np.where(rng.random((size, size)) < 0.9, 900.0, 4000.0)
    rows = [("big", int(x), int(y), 100.0, float(nir[x, y]), 100.0, 100.0, 4)
            for x in range(size) for y in range(size)]
    optical = spark.createDataFrame(rows, "scene_id string, x int, y int, B4 double, B8 double, "
                                          "B8A double, B11 double, SCL int")
    clouds = spark.createDataFrame([("big", int(x), int(y), 80.0 if cloud[x, y] else 10.0)
                                    for x in range(size) for y in range(size)],
                                   "scene_id string, x int, y int, probability double")
    scenes = spark.createDataFrame(
        [("optical_sr", "big", 0, 5.0, 135.0, None, None, 0.0, 0.0, 0.001),
         ("optical_cloudprob", "big", 0, None, None, None, None, 0.0, 0.0, 0.001)],
        "product string, scene_id string, time_ms long, cloudy_pct double, "
        "solar_azimuth double, polarisations array<string>, instrument_mode string, "
        "origin_lon double, origin_lat double, cell_size double")
    cells = spark.createDataFrame([("big", x, y) for x, y in [(5, 5), (160, 170), (320, 20),
                                                               (150, 76), (226, 299)]],
                                  "scene_id string, x int, y int")
    full = raster.cloud_shadow_layers(optical, clouds, scenes)
    block = raster.reach_block()
    near = raster.cloud_shadow_layers(raster.near_cells(optical, cells, block),
                                      raster.near_cells(clouds, cells, block), scenes)
    assert near.count() < full.count()

    def at_cells(layers):
        return {(r["x"], r["y"]): (r["cloudmask"], r["eroded"], r["m"])
                for r in layers.join(cells, ["scene_id", "x", "y"]).collect()}

    want = at_cells(full)
    assert {v[0] for v in want.values()} == {True, False}
    assert at_cells(near) == want


def test_alignment_averages_two_rows_for_one_site_day(spark):
    rows = spark.createDataFrame(
        [("a", dt.date(2018, 1, 1), 10.0, 1.0), ("a", dt.date(2018, 1, 1), 11.0, 1.0),
         ("a", dt.date(2021, 1, 1), 10.0, 1.0), ("a", dt.date(2021, 1, 1), 12.0, 1.0)],
        "site string, date date, SWC double, TS double")
    splits = spark.createDataFrame([("a", "train")], "site string, split string")
    one = dataset.align_sites(rows, splits, features=["TS"]).where("SWC IS NOT NULL").collect()
    assert [(r["date"], r["SWC"], r["TS"]) for r in one] == [(dt.date(2018, 1, 1), 10.5, 1.0)]
    outside = rows.where(F.year("date") == 2021)
    assert dataset.align_sites(outside, splits, features=["TS"]).where("SWC IS NOT NULL").count() == 0


def test_mask_layers_are_opened_in_small_groups(spark, monkeypatch):
    real = raster.open_arrays

    def checked(tile, x, y, value, erosion, dilation):
        assert len(value) <= 200_000
        return real(tile, x, y, value, erosion, dilation)

    monkeypatch.setattr(raster, "open_arrays", checked)
    # Made-up scenes of 80 by 80 pixels, all set.
    pixels = spark.range(60 * 6400).selectExpr("cast(id div 6400 as string) as scene_id", "cast(id % 80 as int) + 20 as x",
                                               "cast(id % 6400 div 80 as int) + 20 as y", "true as m")
    assert raster.open_layer(pixels, "m").where("eroded and cloudmask").count() == 60 * 6400
