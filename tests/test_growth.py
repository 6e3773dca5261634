"""Work that must not grow with what is stored, with the rows a task reads, or with the sites it holds."""

import tracemalloc

import numpy as np
import pandas as pd

from moistura.operators import lstm, model, probes, raster, sampling
from moistura.schemas import PROBE_READINGS
from moistura.settings import DEFAULT
from moistura.streaming import incremental


def test_copies_of_readings_are_looked_for_after_the_readings_are_dealt(spark, tmp_path):
    spark.createDataFrame([], PROBE_READINGS).write.parquet(str(tmp_path / "readings"))
    good = probes.good_readings(spark.read.parquet(str(tmp_path / "readings")), None, [probes.SOIL_MOISTURE], None)
    plan = good._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_a_derived_side_of_many_megabytes_is_not_broadcast(spark):
    side = spark.range(400_000).selectExpr("concat('a scene with a name of some length ', id) scene_id")
    joined = side.join(sampling.broadcast_if_small(side), "scene_id")
    assert "ResolvedHint" not in joined._jdf.queryExecution().analyzed().toString()


def test_steps_of_an_epoch_do_not_grow_with_the_sites_of_a_task():
    # Made-up sequences of 64 days, one window each.
    rng, shape = np.random.default_rng(5), lstm.ModelShape(7)
    state = {"flat": lstm.flatten(lstm.init_params(shape)).tolist(), "mean": 0.0, "scale": 1.0, "scaler": None, "step": 0}

    def steps(sites, shorter=0):
        days = [64 - shorter * i for i in range(sites)]
        rows = pd.DataFrame([{"site": str(i), "roles": {"m": "train"}, "x": list(rng.normal(size=(n, 7))), "y": rng.normal(size=n),
                              "observed": np.ones(n, dtype=bool)} for i, n in enumerate(days)])
        out, = model._epoch_task({"m": state}, shape, model.TrainConfig())(iter([rows]))
        found = dict(zip(out["pos"], out["value"]))
        assert found[model.LEARNED_DAYS] == sum(days)
        return found[model.STEPS]
    assert [steps(n) for n in (1, 4, 40)] == [1, 4, 4]
    assert steps(40, shorter=1) == 4


def test_many_sites_are_dealt_to_one_task_per_core_with_flat_features(spark):
    cores = spark.sparkContext.defaultParallelism
    sequences = spark.range(3 * cores).selectExpr("string(id) site", "array(array(1d, 2d), array(3d, null)) x")
    spread = model.spread_by_site(sequences)
    assert spread.rdd.getNumPartitions() == cores
    assert spread.first()["x"] == [1.0, 2.0, 3.0, None]


def test_parts_in_which_copies_are_looked_for_grow_in_number_with_the_readings(spark, tmp_path, monkeypatch):
    spark.range(100).selectExpr("'N' network", "'s' site", "string(id) sensor_id", "'soil_moisture' variable", "0d depth_from", "0d depth_to",
                                "timestamp_ntz'2020-01-01' ts", "0.2d value", "'G' flag").write.parquet(str(tmp_path / "readings"))
    monkeypatch.setattr(probes, "TASK_READINGS", 5, raising=False)
    good = probes.good_readings(spark.read.parquet(str(tmp_path / "readings")), None, [probes.SOIL_MOISTURE], None)
    assert good.count() == 100 and good.rdd.getNumPartitions() == 20


def test_a_batch_is_summarised_in_one_pass_over_its_readings(spark, tmp_path):
    spark.createDataFrame([], PROBE_READINGS).write.parquet(str(tmp_path / "readings"))
    summary = incremental.summarize_sensor_days(spark.read.parquet(str(tmp_path / "readings")), DEFAULT, 0)
    assert summary._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_scenes_that_begin_at_cell_0_are_opened_without_copies_of_their_pixels(spark, tmp_path, monkeypatch):
    real, log = raster.open_arrays, str(tmp_path / "rows")

    def counted(tile, x, y, value, erosion, dilation):
        with open(log, "a") as f:
            f.write(f"{len(value)}\n")
        return real(tile, x, y, value, erosion, dilation)

    monkeypatch.setattr(raster, "open_arrays", counted)
    # Made-up scenes of 15 by 15 pixels, all set; one band holds no number.
    pixels = spark.range(40 * 225).selectExpr("string(id div 225) scene_id", "int(id % 15) x", "int(id % 225 div 15) y", "true m", "double('NaN') B8")
    assert raster.open_layer(pixels, "m").where("eroded and cloudmask and B8 is null").count() == 40 * 225
    with open(log) as f:
        assert sum(map(int, f)) == 40 * 225


def _most_memory(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_predictions_take_less_memory_than_the_days_they_read():
    params = lstm.init_params(lstm.ModelShape(7))
    x = np.random.default_rng(1).normal(size=(20, 4000, 7))
    assert _most_memory(lambda: lstm.predict(params, x)) < 0.5 * x.nbytes


def test_sites_are_computed_only_for_the_models_they_train_or_validate(monkeypatch):
    # Made-up sequences of 64 days; each of two models leaves out half of the sites.
    rng, shape, real, computed = np.random.default_rng(5), lstm.ModelShape(7), lstm.predict, []
    state = {"flat": lstm.flatten(lstm.init_params(shape)).tolist(), "mean": 0.0, "scale": 1.0, "scaler": None, "step": 0}
    monkeypatch.setattr(lstm, "predict", lambda params, x: computed.append(x.shape[0] * x.shape[1]) or real(params, x))
    rows = pd.DataFrame([{"site": str(i), "roles": {"ab"[i % 2]: "train"}, "x": rng.normal(size=64 * 7), "y": rng.normal(size=64),
                          "observed": np.ones(64, dtype=bool)} for i in range(10)])
    out, = [pd.concat(model._epoch_task({"a": state, "b": state}, shape, model.TrainConfig())(iter([rows])))]
    assert sum(computed) == 10
    assert out[out["pos"] == model.TRAIN_DAYS]["value"].tolist() == [320, 320]
