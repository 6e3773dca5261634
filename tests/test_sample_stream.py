"""Samples of arriving scenes and pixels, on made-up scenes with written-out results."""

import datetime
import tempfile

from moistura.functions.series import fill_calendar_gaps
from moistura.schemas import SCENES, TABLES
from moistura.streaming import sample_stream

DAY_MS = 86_400_000


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def test_wide_scene_gives_samples_at_all_its_sites_in_any_order_of_arrival(spark):
    root = tempfile.mkdtemp(prefix="moistura-samples-")
    scenes_dir, pixels_dir = root + "/scenes", root + "/pixels"
    sites = spark.sql("""
        select site, longitude, 0.5d latitude, date'1970-01-01' start_date, date'1970-02-01' end_date
        from values ('near', 0.5d), ('far', 2.5d), ('outside', 4.5d) as t(site, longitude)""")
    scene = {"product": "thermal_lst", "scene_id": "s", "time_ms": DAY_MS, "origin_lon": 0.0, "origin_lat": 0.0, "cell_size": 1.0}
    pixels = [{"scene_id": "s", "x": x, "y": 0, "LST_Day_1km": 10.0 * x} for x in range(4)]
    thermal = TABLES["thermal_pixels"]

    def arrive(rows, schema, folder):
        _rows(spark, schema, rows).write.mode("append").parquet(folder)

    def drain():
        sample_stream.start(spark, scenes_dir, {"thermal_lst": pixels_dir}, sites, root + "/out", root + "/checkpoint").awaitTermination()
        return sorted((r.site, r.date, r.value) for r in sample_stream.samples(spark, root + "/out").collect())

    arrive([], SCENES, scenes_dir)
    arrive(pixels[:2], thermal, pixels_dir)
    assert drain() == []
    arrive([scene], SCENES, scenes_dir)
    day = datetime.date(1970, 1, 2)
    assert drain() == [("near", day, 0.0)]
    arrive(pixels[2:], thermal, pixels_dir)
    assert drain() == [("far", day, 20.0), ("near", day, 0.0)]


def test_gaps_are_filled_from_one_scan(spark):
    path = tempfile.mkdtemp(prefix="moistura-gaps-") + "/daily"
    spark.sql("""select * from values ('a', date'2020-01-01', 1), ('a', date'2020-01-04', 4), ('b', date'2020-01-09', 9)
                 as t(site, date, value)""").write.parquet(path)
    filled = fill_calendar_gaps(spark.read.parquet(path), ["site"])
    assert {(r.site, r.date.day): r.value for r in filled.collect()} == {
        ("a", 1): 1, ("a", 2): None, ("a", 3): None, ("a", 4): 4, ("b", 9): 9}
    assert filled._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
