"""Hand-computed cases of the window recipes and scalar functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moistura.functions import scalar
from moistura.functions.series import dry_days, interpolate_gaps, smooth_series


def _series(spark, values, col="v"):
    start = dt.date(2020, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"site string, date date, {col} double")


def _column(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_bounded_interpolation_limit_one(spark):
    df = _series(spark, [None, None, 1, None, None, None, 5, None, None])
    out = _column(interpolate_gaps(df, "v", 1, out="f"), "f")
    assert out == [None, 1, 1, 2, None, 4, 5, 5, None]


def test_interpolation_keeps_known_values_and_all_null_series(spark):
    assert _column(interpolate_gaps(_series(spark, [None] * 4), "v", 30), "v") == [None] * 4
    assert _column(interpolate_gaps(_series(spark, [3, 4]), "v", 30), "v") == [3, 4]


def test_dry_days(spark):
    out = _column(dry_days(_series(spark, [0, None, 2, 0, 0, 1], "P")), "DD")
    assert out == [1, 2, 0, 1, 2, 0]


def test_smoothing_window_is_offset(spark):
    out = _column(smooth_series(_series(spark, range(1, 21)), ["v"]), "v_smooth")
    assert out[11:17] == [8, 9, 10, 11, 12, 13]
    assert all(v is None for i, v in enumerate(out) if not 11 <= i <= 16)


def test_smoothing_needs_all_values(spark):
    values = list(range(1, 21))
    values[2] = None
    out = _column(smooth_series(_series(spark, values), ["v"]), "v_smooth")
    assert out[11:17] == [None, None, None, 11, 12, 13]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(10.0, None, 20.0, 3000.0, 1000.0, 15000.0),
                                (None, None, None, 0.0, 0.0, None)],
                               "a double, b double, c double, n double, r double, lst double")
    out = df.select(scalar.mean_across(["a", "b", "c"]).alias("m"),
                    scalar.normalized_difference("n", "r").alias("nd"),
                    scalar.convert_units("lst", 0.02, -273.15).alias("t")).collect()
    assert out[0]["m"] == 15 and out[1]["m"] is None
    assert out[0]["nd"] == 0.5 and out[1]["nd"] is None
    assert out[0]["t"] == pytest.approx(26.85)


def test_compact_timestamps_and_day_first_dates(spark):
    df = spark.createDataFrame([("201802281230", "28/02/2018"), ("201813011200", "31/02/2019"),
                                ("VAR_INFO_P", " 1/11/2019"), ("20180228123", "2019-11-15")],
                               "t string, d string")
    out = df.select(scalar.parse_compact_timestamp("t").alias("ts"),
                    scalar.parse_day_first_date("d").alias("day")).collect()
    assert out[0]["ts"] == dt.datetime(2018, 2, 28, 12, 30)
    assert out[0]["day"] == dt.date(2018, 2, 28)
    assert all(r["ts"] is None and r["day"] is None for r in out[1:])


def test_epoch_days_are_utc(spark):
    df = spark.createDataFrame([(1490784979453,), (86_399_999,), (86_400_000,)], "ms long")
    days = [r[0] for r in df.select(scalar.epoch_ms_to_date("ms")).collect()]
    assert days == [dt.date(2017, 3, 29), dt.date(1970, 1, 1), dt.date(1970, 1, 2)]


def test_good_reading_flag_is_exact(spark):
    df = spark.createDataFrame([("G", 1.0), ("G ", 1.0), ("g", 1.0), ("G", None),
                                ("G", float("nan")), ("D01", 1.0)], "flag string, value double")
    assert df.where(scalar.is_good_reading()).count() == 1
    assert df.select(F.count(scalar.sentinel_to_null(F.lit(-9999.0)))).first()[0] == 0
