"""Per-sensor daily means from a stream of readings."""

import datetime as dt
import os

from moistura.schemas import PROBE_READINGS
from moistura.streaming import probe_stream


def reading(day, hour, value, flag="G"):
    return ("net", "a", "s1", "soil_moisture", 0.0, 0.05, dt.datetime(2020, 1, day, hour), value, flag)


def test_late_and_repeated_readings_count_once_without_state(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / part) for part in ("landing", "out", "checkpoint"))
    # Made-up readings: the second batch repeats one, adds a late one to the first day, and opens a new day.
    for rows in ([reading(1, 0, 1.0), reading(2, 0, 5.0)],
                 [reading(1, 0, 1.0), reading(1, 6, 3.0), reading(1, 7, 9.0, "D"), reading(3, 0, 7.0)]):
        spark.createDataFrame(rows, PROBE_READINGS).coalesce(1).write.mode("append").parquet(landing)
        probe_stream.start(spark, landing, out, ckpt).awaitTermination()
    days = {r["date"].day: (r["n"], r["mean_value"]) for r in probe_stream.current_table(spark, out).collect()}
    assert days == {1: (2, 2.0), 2: (1, 5.0), 3: (1, 7.0)}
    assert not os.path.exists(f"{ckpt}/state")
