"""Batch merges of arriving readings keep the stored daily table equal to a full recompute."""

import datetime as dt
import random
import tempfile

import pytest

from moistura.operators.probes import ingest_probes
from moistura.schemas import PROBE_READINGS
from moistura.settings import Settings
from moistura.streaming import incremental


def _row(site, sensor, variable, day, value, depth=(0.0, 0.05), flag="G"):
    return ("N", site, sensor, variable, depth[0], depth[1], dt.datetime(2020, 1, day, 6), value, flag)


def test_late_snow_deletes_and_late_reading_extends(spark):
    # Made-up readings for two sites; snow arrives late for site "a".
    batches = [
        [_row("a", "m1", "soil_moisture", 1, 0.2), _row("a", "m1", "soil_moisture", 3, 0.3),
         _row("b", "m2", "soil_moisture", 1, 0.1)],
        [_row("a", "s1", "snow_depth", 3, 5.0, depth=(0.0, 0.0), flag="D01"),
         _row("b", "m2", "soil_moisture", 4, 0.4), _row("b", "m2", "soil_moisture", 4, 0.4)],
        [_row("a", "m1", "soil_moisture", 2, 0.25)],
    ]
    store = tempfile.mkdtemp(prefix="moistura-merge-")
    seen = []
    for k, rows in enumerate(batches):
        df = spark.createDataFrame(rows, PROBE_READINGS)
        incremental.merge_batch(spark, df, k, store, Settings(network="N"))
        seen += rows
        got = {(r["site"], r["date"].day): r["SWC"]
               for r in incremental.stored_table(spark, store).collect()}
        want = {(r["site"], r["date"].day): r["SWC"]
                for r in ingest_probes(spark.createDataFrame(seen, PROBE_READINGS), "N").collect()}
        assert got == want, (k, got, want)
    assert ("a", 3) not in got
    assert got[("b", 2)] is None and got[("b", 4)] == 40.0


def test_rerunning_a_batch_changes_nothing(spark):
    rows = [_row("c", "m3", "soil_moisture", 1, 0.2), _row("c", "m3", "soil_moisture", 2, 0.4)]
    store = tempfile.mkdtemp(prefix="moistura-merge-")
    df = spark.createDataFrame(rows, PROBE_READINGS)
    incremental.merge_batch(spark, df, 0, store, Settings(network="N"))
    first = sorted(incremental.stored_table(spark, store).collect())
    incremental.merge_batch(spark, df, 0, store, Settings(network="N"))
    assert sorted(incremental.stored_table(spark, store).collect()) == first


@pytest.mark.parametrize("literal", [False, True])
def test_any_split_of_readings_gives_the_whole_ingest(spark, literal):
    # Made-up readings with missing numbers, repeats, bad flags and snow, dealt into batches at random.
    rng = random.Random(5)
    rows = []
    for _ in range(150):
        variable = rng.choice(["soil_moisture", "soil_moisture", "soil_temperature", "snow_depth"])
        value = rng.choice([0.0, 3.0, float("nan"), None]) if variable == "snow_depth" else rng.choice([0.25, 0.5, 8.0, None])
        rows.append(_row(rng.choice("ef"), variable[:7] + rng.choice("12"), variable, rng.randint(1, 28), value,
                         (0.0, 0.0), rng.choice(["G", "G", "G", "D01"])))
    rows += rng.sample(rows, 30)
    settings = Settings(network="N", literal_snow=literal)
    store = tempfile.mkdtemp(prefix="moistura-merge-")
    for k in range(3):
        incremental.merge_batch(spark, spark.createDataFrame(rows[k::3], PROBE_READINGS), k, store, settings)
    table = lambda df: {(r["site"], r["date"]): (pytest.approx(r["SWC"]), pytest.approx(r["TS"])) for r in df.collect()}
    want = ingest_probes(spark.createDataFrame(rows, PROBE_READINGS), "N", literal_snow=literal)
    got = {(r["site"], r["date"]): (r["SWC"], r["TS"]) for r in incremental.stored_table(spark, store).collect()}
    assert got == table(want) and got
