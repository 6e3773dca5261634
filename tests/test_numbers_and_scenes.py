from moistura.functions.scalar import coerce_numeric
from moistura.operators.sampling import scene_footprints


def test_only_plain_numbers_are_numbers(spark):
    texts = {" 41.5 ": 41.5, "-3": -3.0, "1e2": 100.0, ".5": 0.5, "NaN": None, "Infinity": None, "41.5d": None, "n/a": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", coerce_numeric("t").alias("x")).collect()
    assert {r.t: r.x for r in rows} == texts


def test_a_scene_listed_twice_counts_once_by_its_earliest_time(spark):
    scenes = spark.createDataFrame(
        [("radar_grd", "a", t, 1.0, 2.0, 0.1) for t in (86_400_000, 0, 0)],
        "product string, scene_id string, time_ms long, origin_lon double, origin_lat double, cell_size double")
    pixels = spark.createDataFrame([("a", 0, 3), ("a", 5, 1)], "scene_id string, x int, y int")
    row, = scene_footprints(scenes, pixels, "radar_grd").collect()
    assert (row.time_ms, row.x0, row.x1, row.y0, row.y1, str(row.date)) == (0, 0, 5, 1, 3, "1970-01-01")
