"""Distributed training: resumable after a failure, and never worse than its start on validation."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from moistura.operators import model
from moistura.plans.estimate_jobs import estimate_days
from moistura.plans.model_jobs import feature_group_ablation, load_model, site_cross_validation
from moistura.schemas import FEATURES, TRAINING_TABLE


def _sequences(spark, seed=0, days=30):
    # Made-up sequences: three training sites and one validation site.
    rng = np.random.default_rng(seed)
    rows = []
    for site, split in [("a", "train"), ("b", "train"), ("c", "train"), ("v", "validation")]:
        x = rng.normal(size=(days, 7))
        y = 20 + 3 * x[:, 0] + rng.normal(size=days)
        obs = rng.random(days) > 0.2
        rows.append((site, split, [list(map(float, d)) for d in x],
                     [float(v) if o else 0.0 for v, o in zip(y, obs)], [bool(o) for o in obs]))
    return spark.createDataFrame(rows, "site string, split string, x array<array<double>>, "
                                       "y array<double>, observed array<boolean>")


def test_resume_after_a_failure_matches_an_uninterrupted_run(spark, monkeypatch):
    seqs = _sequences(spark)
    cfg = model.TrainConfig(epochs=4, restore_best=False, max_rate=0.05, half_cycle=2,
                            progress_every=1)
    straight, hist, _ = model.train(seqs, 7, cfg, progress_dir=tempfile.mkdtemp() + "/p")
    progress = tempfile.mkdtemp() + "/p"
    real_save = model.save_progress

    def crash_after_two(spark_, path, key, epoch, state):
        real_save(spark_, path, key, epoch, state)
        if epoch == 2:
            raise RuntimeError("simulated loss of the driver")

    monkeypatch.setattr(model, "save_progress", crash_after_two)
    with pytest.raises(RuntimeError):
        model.train(seqs, 7, cfg, progress_dir=progress)
    monkeypatch.setattr(model, "save_progress", real_save)
    resumed, hist2, _ = model.train(seqs, 7, cfg, progress_dir=progress)
    np.testing.assert_allclose(resumed, straight, rtol=1e-9, atol=1e-12)
    assert [h["epoch"] for h in hist2] == [0, 1, 2, 3, 4]


def test_best_epoch_is_never_worse_than_the_start_on_validation(spark):
    seqs = _sequences(spark, seed=1)
    cfg = model.TrainConfig(epochs=3)
    flat, history, baseline = model.train(seqs, 7, cfg)
    shape = model.lstm.ModelShape(7)
    start = model.lstm.flatten(model.lstm.init_params(shape, cfg.seed, baseline))
    val = seqs.where("split = 'validation'")
    assert model.evaluate_mae(val, flat, shape, cfg) <= model.evaluate_mae(val, start, shape, cfg) + 1e-12


def test_model_learns_a_known_signal(spark):
    seqs = _sequences(spark, seed=2, days=600)
    flat, history, baseline = model.train(seqs, 7, model.TrainConfig(epochs=12))
    val = model.daily_predictions(model.predict_sequences(seqs.where("split = 'validation'"), flat, 7), "2020-01-01")
    scores = model.evaluate(val, baseline).first()
    assert scores["mae"] < 0.8 * scores["baseline_mae"]
    assert val.select("prediction").distinct().count() > 500
    assert history[-1]["train_mae"] < history[0]["train_mae"]


def test_models_trained_together_equal_those_trained_alone(spark):
    seqs = _sequences(spark, seed=3, days=60)
    roles = {"first": {"a": "train", "b": "train", "v": "validation"}, "second": {"b": "train", "c": "train"}}
    given = {name: seqs.withColumn("roles", F.create_map(F.lit(name), F.create_map(
        *[F.lit(x) for pair in sites.items() for x in pair])[F.col("site")])) for name, sites in roles.items()}
    together = given["first"].drop("split").join(given["second"].select("site", F.col("roles").alias("more")), "site") \
        .withColumn("roles", F.map_concat("roles", "more")).drop("more")
    cfg = model.TrainConfig(epochs=3, restore_best=False)
    trained = model.train_models(together, 7, cfg)
    for name, alone in given.items():
        one = model.train_models(alone.drop("split"), 7, cfg)[name]
        np.testing.assert_allclose(trained[name].flat, one.flat, rtol=1e-7, atol=1e-9)
        assert [h["epoch"] for h in one.history] == [0, 1, 2, 3]
        assert trained[name].baseline == pytest.approx(one.baseline)


def test_errors_of_the_kept_epoch_are_those_of_the_returned_weights(spark):
    seqs = _sequences(spark, seed=4, days=500)
    flat, history, baseline = model.train(seqs, 7, model.TrainConfig(epochs=5))
    kept, = [h for h in history if h["kept"]]
    daily = model.daily_predictions(model.predict_sequences(seqs, flat, 7), "2020-01-01")
    scores = {r["split"]: r["mae"] for r in model.evaluate(daily, baseline).collect()}
    assert scores == {"train": pytest.approx(kept["train_mae"]), "validation": pytest.approx(kept["val_mae"])}
    assert kept["epoch"] > 0 and kept["train_mae"] < history[0]["train_mae"]


def test_estimates_for_unmeasured_days_of_sites_of_any_length(spark, tmp_path):
    # Made-up daily rows whose moisture follows one feature; a quarter of the days and one whole site are unmeasured.
    rng, rows = np.random.default_rng(6), []
    for site, days in (("a", 700), ("b", 900), ("c", 40)):
        for i in range(days):
            x = [float(v) for v in rng.normal(5, 2, 7)]
            moisture = 20 + 3 * x[0] + float(rng.normal())
            measured = site != "c" and rng.random() < 0.75
            rows.append((site, dt.date(2018, 1, 1) + dt.timedelta(i), moisture if measured else None, None if i % 50 == 0 else x[0], *x[1:], moisture))
    columns = "site string, date date, SWC double, " + ", ".join(f"{f} double" for f in FEATURES)
    days = spark.createDataFrame(rows, columns + ", truth double")
    path = str(tmp_path / "model")
    got = estimate_days(days.drop("truth"), model.TrainConfig(epochs=12), path).join(days.select("site", "date", "truth"), ["site", "date"])
    assert got.count() == len(rows) and got.where("estimate IS NULL OR isnan(estimate)").count() == 0
    assert got.where("SWC IS NULL").agg(F.avg(F.abs(F.col("estimate") - F.col("truth")))).first()[0] < 3.5
    assert load_model(spark, path)[1][0][1] == pytest.approx(5, abs=0.3)
    nothing = estimate_days(days.drop("truth").withColumn("SWC", F.lit(None).cast("double")), model.TrainConfig(epochs=1), path)
    assert nothing.where("estimate IS NULL").count() == len(rows)


def test_every_site_is_scored_by_a_model_of_other_sites(spark, tmp_path):
    # A made-up sheet: moisture follows a feature, one site has no labels.
    rng, rows = np.random.default_rng(9), []
    for site in "abcdefg":
        for i in range(260):
            x = [float(v) for v in rng.normal(10, 3, 7)]
            label = None if site == "g" else 15 + 2 * x[1] + float(rng.normal())
            rows.append(((dt.date(2018, 1, 1) + dt.timedelta(i)).strftime("%d/%m/%Y"), site, label, *x))
    spark.createDataFrame(rows, TRAINING_TABLE).write.parquet(str(tmp_path / "training_table.parquet"))
    scores = {r["site"]: r for r in site_cross_validation(spark, str(tmp_path), 3, model.TrainConfig(epochs=15)).collect()}
    assert {s: r["fold"] for s, r in scores.items()} == {s: i % 3 for i, s in enumerate("abcdefg")}
    assert scores["g"]["n_days"] == 0 and scores["g"]["mae"] is None and scores["g"]["baseline_mae"] is None
    assert sum(scores[s]["mae"] for s in "abcdef") < 0.8 * sum(scores[s]["baseline_mae"] for s in "abcdef")
    others = [r[2] for r in rows if r[1] in "bcef"]
    mean = sum(others) / len(others)
    own = [abs(mean - r[2]) for r in rows if r[1] == "a"]
    assert scores["a"]["baseline_mae"] == pytest.approx(sum(own) / len(own))


def test_leaving_out_the_feature_that_matters_costs_most(spark, tmp_path):
    # Two made-up sheets: moisture follows radar VV; the second sheet holds other VV values.
    rng, sheets = np.random.default_rng(4), ([], [])
    vv = [f.name for f in TRAINING_TABLE].index("VV")
    for site in "abcd":
        for i in range(300):
            row = [(dt.date(2018, 1, 1) + dt.timedelta(i)).strftime("%d/%m/%Y"), site, None, *(float(v) for v in rng.normal(10, 3, 7))]
            row[2] = 15 + 2 * row[vv]
            for sheet, value in zip(sheets, (row[vv], float(rng.normal()))):
                sheet.append((*row[:vv], value, *row[vv + 1:]))
    found = []
    for name, sheet in zip("12", sheets):
        spark.createDataFrame(sheet, TRAINING_TABLE).write.parquet(str(tmp_path / name / "training_table.parquet"))
        rows = feature_group_ablation(spark, str(tmp_path / name), 2, model.TrainConfig(epochs=10, enough_days=100)).collect()
        found.append({r["left_out"]: r for r in rows})
    assert len(found[0]) == 5 and all(r["n_days"] == 1200 for r in found[0].values())
    assert found[0]["none"]["increase"] == 0
    assert max(found[0], key=lambda name: found[0][name]["mae"]) == "VV,VH" and found[0]["VV,VH"]["increase"] > 1
    assert found[1]["VV,VH"]["mae"] == pytest.approx(found[0]["VV,VH"]["mae"])
    assert found[1]["none"]["mae"] != pytest.approx(found[0]["none"]["mae"])
