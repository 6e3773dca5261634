"""Data-parallel training and scoring of the sequence model on Spark.

Several models train side by side, such as those of a cross-validation: every
site has a role in each of them, and a key tells their weights apart. Each
epoch is one Spark job, however many models there are. Every task takes many
optimiser steps over windows of its own sites' days with the NumPy model
(``mapInPandas``, Arrow batches) and emits its weights as ``(model, pos, value)``
rows, weighted by the days it learned from. A grouped sum averages them, so only
~1,000 numbers a model reach the driver. The training sequences are checkpointed
once so every epoch reads them without recomputing their lineage.
"""

from __future__ import annotations

import hashlib
import json
import sys
import zlib
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moistura.operators import lstm
from moistura.operators.dataset import TRAIN, VALIDATION
from moistura.session import reliable_checkpoint

# The task functions and the NumPy model travel to the Python workers by value,
# so executors need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(lstm)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a task reports beside its weights: summed errors and counts of both splits, its steps, and the days it learned from.
TRAIN_ERROR, TRAIN_DAYS, VAL_ERROR, VAL_DAYS, STEPS, TASKS, LEARNED_DAYS = range(-1, -8, -1)
SUMS_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("pos", T.IntegerType()),
                            T.StructField("value", T.DoubleType())])
#: Sequences predicted together, counted once per model.
PREDICTED_TOGETHER = 256
#: Groups into which a task deals its sites to train on: each group takes its steps together, so an epoch's steps stay few.
SITE_GROUPS = 4
#: The key of the model where there is only one.
ONLY = ""


@dataclass(frozen=True)
class TrainConfig:
    """Model and schedule; defaults are two LSTM(8) layers with dropout 0.1.

    With at least ``enough_days`` labelled training days the model always moves
    away from the constant it starts from; with fewer, only if that lowers the
    error on validation sites.
    """

    units: int = 8
    dropout: float = 0.1
    l2: float = 1e-4
    epochs: int = 30
    base_rate: float = 1e-3
    max_rate: float = 0.02
    half_cycle: int = 100
    window_days: int = 64
    mask_unobserved: bool = True
    restore_best: bool = True
    enough_days: int = 1000
    seed: int = 42
    progress_every: int = 5


@dataclass
class Trained:
    """A trained model: weights in target units, its mean training target, and one history row per epoch from 0.

    ``baseline`` is null when no training day is observed.
    """

    flat: np.ndarray
    history: list[dict]
    baseline: float | None


def _site_rng(seed: int, step: int, site: str) -> np.random.Generator:
    return np.random.default_rng([seed, step, zlib.crc32(site.encode("utf-8"))])


def flat_features(sequences: DataFrame) -> DataFrame:
    """Sequences with all features in one array, day after day, so that a task reads an array per site and not one per day."""
    return sequences.withColumn("x", F.flatten("x"))


def scaled_sequence(x, features: int, scaler: tuple[list, list] | None) -> np.ndarray:
    """One flat sequence as an array (days, features); with a scaler, standardised and then 0 where a value is missing."""
    x = np.asarray(x, dtype=np.float64).reshape(-1, features)
    if scaler is None:
        return x
    mean, deviation = (np.array([np.nan if v is None else v for v in part], dtype=np.float64) for part in scaler)
    deviation[deviation == 0] = np.nan
    return np.nan_to_num((x - mean) / deviation, nan=0.0, posinf=0.0, neginf=0.0)


def _equally_long(lengths: list, most: int) -> list[list[int]]:
    """Positions of equal lengths (or other values) together, at most ``most`` at a time, in order of first appearance."""
    same: dict = {}
    for i, length in enumerate(lengths):
        same.setdefault(length, []).append(i)
    return [rows[at:at + most] for rows in same.values() for at in range(0, len(rows), most)]


def predict_all(params: dict[str, np.ndarray], sequences: list[np.ndarray]) -> list[np.ndarray]:
    """Predictions for sequences of any lengths; equally long ones are computed together."""
    out: list[np.ndarray] = [np.empty(0)] * len(sequences)
    for some in _equally_long([len(x) for x in sequences], PREDICTED_TOGETHER):
        for i, prediction in zip(some, lstm.predict(params, np.stack([sequences[i] for i in some]))):
            out[i] = prediction
    return out


def _epoch_task(states: dict[str, dict], shape: lstm.ModelShape, cfg: TrainConfig, learn: bool = True):
    """Build the per-partition function that measures every model's weights and then trains them.

    The errors are those of the weights the epoch starts with, without dropout,
    on the sites that train and validate a model. Training takes one step per
    window of days that has an observation. A task with many sites takes it for
    several of them at once, so its steps don't grow in number with its sites.
    Shorter sequences are then filled up with days that count for nothing.
    """

    def run(batches):
        names = list(states)
        mine = {name: np.array(state["flat"]) for name, state in states.items()}
        optimisers = {name: lstm.Adam() for name in states}
        sums = {name: dict.fromkeys([TRAIN_ERROR, TRAIN_DAYS, VAL_ERROR, VAL_DAYS, STEPS, LEARNED_DAYS], 0.0) for name in states}

        def measure(name, trains, prediction, y, weight):
            total = sums[name]
            total[TRAIN_ERROR if trains else VAL_ERROR] += float(np.sum(weight * np.abs(prediction - y)))
            total[TRAIN_DAYS if trains else VAL_DAYS] += float(weight.sum())

        def train_on(site, learners, xs, ys, weight):
            """One step of all learning models together for every window of some sites' days; ``site`` is the first of them."""
            rngs = [_site_rng(cfg.seed, states[name]["step"], site) for name in learners]
            for day in range(0, weight.shape[1], cfg.window_days):
                part = slice(day, day + cfg.window_days)
                n = float(weight[:, part].sum())
                if not n:
                    continue
                current = lstm.unflatten(np.array([mine[name] for name in learners]), shape)
                drawn = [[lstm.dropout_masks(rng, (*weight[:, part].shape, cfg.units), cfg.dropout) for _ in range(2)] for rng in rngs]
                masks = tuple(np.stack(layer) for layer in zip(*drawn))
                _, grads = lstm.loss_and_grads(current, xs[:, :, part], ys[:, :, part], weight[:, part], masks)
                pull = {k: 2 * cfg.l2 * v if k in ("U1", "U2") else np.zeros_like(v) for k, v in current.items()}
                for name, step in zip(learners, lstm.flatten(grads) / n + lstm.flatten(pull)):
                    rate = lstm.cyclic_rate(states[name]["step"] + int(sums[name][STEPS]), cfg.base_rate, cfg.max_rate, cfg.half_cycle)
                    mine[name] = optimisers[name].update(mine[name], step, rate)
                    sums[name][STEPS] += 1
                    sums[name][LEARNED_DAYS] += n

        for pdf in batches:
            weights = [np.asarray(o, dtype=np.float64) if cfg.mask_unobserved else np.ones(len(o)) for o in pdf["observed"]]
            together = -(-len(pdf) // SITE_GROUPS)
            # Sites that train the same models come together, by length, so that they can take their steps together.
            order = sorted(range(len(pdf)), key=lambda i: len(weights[i])) if together > 1 else range(len(pdf))
            kinds = [str(sorted(dict(pdf["roles"].iloc[i]).items())) if together > 1 else len(weights[i]) for i in order]
            for rows in _equally_long(kinds, max(1, PREDICTED_TOGETHER // len(names))):
                rows = [order[at] for at in rows]
                roles = [dict(pdf["roles"].iloc[i]) for i in rows]
                # A model that none of these sites trains or validates is not computed for them.
                asked = [name for name in names if any(role.get(name) in (TRAIN, VALIDATION) for role in roles)]
                if not asked:
                    continue
                lengths = [len(weights[i]) for i in rows]
                xs = np.zeros((len(asked), len(rows), max(lengths), shape.features))
                ys, counts = np.zeros(xs.shape[:-1]), np.zeros(xs.shape[1:-1])
                for at, (i, days) in enumerate(zip(rows, lengths)):
                    raw, target = scaled_sequence(pdf["x"].iloc[i], shape.features, None), np.asarray(pdf["y"].iloc[i], dtype=np.float64)
                    counts[at, :days] = weights[i]
                    for k, name in enumerate(asked):
                        xs[k, at, :days] = scaled_sequence(raw, shape.features, states[name]["scaler"])
                        ys[k, at, :days] = (target - states[name]["mean"]) / states[name]["scale"]
                alike: dict[tuple, list] = {}
                predictions = lstm.predict(lstm.unflatten(np.array([states[name]["flat"] for name in asked]), shape), xs)
                for at, (i, days, role) in enumerate(zip(rows, lengths, roles)):
                    for k, name in enumerate(asked):
                        if role.get(name) in (TRAIN, VALIDATION):
                            measure(name, role[name] == TRAIN, predictions[k, at, :days], ys[k, at, :days], weights[i])
                    learners = [k for k, name in enumerate(asked) if learn and role.get(name) == TRAIN]
                    if learners:
                        alike.setdefault(tuple(learners), []).append(at)
                for learners, sites in alike.items():
                    for some in (sites[at:at + together] for at in range(0, len(sites), together)):
                        days = slice(max(lengths[at] for at in some))
                        train_on(pdf["site"].iloc[rows[some[0]]], [asked[k] for k in learners], xs[np.ix_(learners, some)][:, :, days],
                                 ys[np.ix_(learners, some)][:, :, days], counts[some, days])
        for name, total in sums.items():
            if total[STEPS]:
                total |= {TASKS: 1.0} | dict(enumerate(mine[name] * total[LEARNED_DAYS]))
            yield pd.DataFrame({"model": name, "pos": np.array(list(total), dtype=np.int32), "value": list(total.values())})

    return run


def spread_by_site(sequences: DataFrame) -> DataFrame:
    """Hash the sites over the tasks, make their features flat and checkpoint them.

    Sequence tables come from few files; without this every epoch would run
    its NumPy work in a single task. Sites are sorted, so a rerun takes the same steps.
    Many sites are dealt to one task per core: as an epoch takes a task about as
    long with few sites as with many, more tasks would only queue.
    """
    spark = sequences.sparkSession
    sites = sequences.select("site").distinct().count()
    cores = spark.sparkContext.defaultParallelism
    parts = max(1, sites if sites <= 2 * cores else cores)
    return reliable_checkpoint(flat_features(sequences).repartition(parts, "site").sortWithinPartitions("site"))


PROGRESS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("epoch", T.LongType()),
    T.StructField("state", T.StringType()),
])


def _progress_key(cfg: TrainConfig, sequences: DataFrame, scalers: dict) -> str:
    """Identifies a training run: the configuration, the scaling and a fingerprint of its sequences and their roles."""
    roles = F.to_json(F.array_sort(F.map_entries("roles")))
    print_ = sequences.agg(F.count("*"), F.sum(F.xxhash64("site", roles, "x", "y", "observed").cast("decimal(38,0)"))).first()
    return hashlib.sha256(json.dumps([asdict(cfg), repr(print_), repr(scalers)]).encode()).hexdigest()[:16]


def save_progress(spark, path: str, key: str, epoch: int, state: dict) -> None:
    """Replace the stored progress of a run with the state after ``epoch`` (a few KB)."""
    row = [(key, epoch, json.dumps(state))]
    spark.createDataFrame(row, PROGRESS_SCHEMA).write.mode("overwrite").json(path)


def load_progress(spark, path: str, key: str) -> dict | None:
    """The stored state of the same run, if any."""
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).json(path).where(F.col("key") == key).collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    return json.loads(max(rows, key=lambda r: r["epoch"])["state"])


def _reduce(sequences: DataFrame, task) -> dict[str, dict[int, float]]:
    rows = (sequences.select("site", "roles", "x", "y", "observed").mapInPandas(task, SUMS_SCHEMA)
            .groupBy("model", "pos").agg(F.sum("value").alias("value")).collect())
    out: dict[str, dict[int, float]] = {}
    for row in rows:
        out.setdefault(row["model"], {})[row["pos"]] = row["value"]
    return out


def observed_targets(sequences: DataFrame) -> dict[str, tuple[float, float, int]]:
    """Per model: mean, deviation and number of the observed targets of its training sites; models without any are left out."""
    rows = (sequences.select(F.explode("roles").alias("model", "role"), "y", "observed").where(F.col("role") == TRAIN)
            .select("model", F.explode(F.arrays_zip("y", "observed")).alias("d")).where("d.observed")
            .groupBy("model").agg(F.avg("d.y").alias("m"), F.stddev_pop("d.y").alias("s"), F.count("*").alias("n")).collect())
    return {r["model"]: (r["m"], r["s"] or 1.0, r["n"]) for r in rows}


def in_target_units(flat: np.ndarray, shape: lstm.ModelShape, mean: float, scale: float) -> np.ndarray:
    """Weights whose output is ``mean + scale * output``."""
    params = lstm.unflatten(flat, shape)
    return lstm.flatten(params | {"Wd": params["Wd"] * scale, "bd": params["bd"] * scale + mean})


def with_roles(sequences: DataFrame) -> DataFrame:
    """Sequences for one model, whose roles are their splits."""
    return sequences.withColumn("roles", F.create_map(F.lit(ONLY), F.col("split")))


def evaluate_mae(sequences: DataFrame, flat: np.ndarray, shape: lstm.ModelShape,
                 cfg: TrainConfig) -> float | None:
    """Mean absolute error on the observed days of training and validation sites, null if there are none."""
    state = {ONLY: {"flat": flat, "mean": 0.0, "scale": 1.0, "scaler": None, "step": 0}}
    out = _reduce(with_roles(flat_features(sequences)), _epoch_task(state, shape, cfg, learn=False)).get(ONLY, {})
    count = out.get(TRAIN_DAYS, 0.0) + out.get(VAL_DAYS, 0.0)
    return (out[TRAIN_ERROR] + out[VAL_ERROR]) / count if count else None


def _measured(state: dict, out: dict[int, float], cfg: TrainConfig) -> None:
    """Complete the history row of the weights an epoch started with, and remember them if they are the best so far."""
    row = state["history"][-1]
    for name, error, days in (("train_mae", TRAIN_ERROR, TRAIN_DAYS), ("val_mae", VAL_ERROR, VAL_DAYS)):
        row[name] = state["scale"] * out[error] / out[days] if out.get(days) else None
    start = state["history"][0]
    enough = state["days"] >= cfg.enough_days
    if row["epoch"] == 0:
        better = True
    elif enough and not row["train_mae"] < start["train_mae"]:
        better = False
    else:
        watched = "val_mae" if row["val_mae"] is not None else "train_mae" if enough else None
        best = state["history"][state["best_epoch"]]
        better = watched is not None and (row[watched] < best[watched] or (enough and best["epoch"] == 0))
    if better:
        state["best_epoch"], state["best_flat"] = row["epoch"], list(state["flat"])


def train_models(sequences: DataFrame, features: int, cfg: TrainConfig = TrainConfig(), progress_dir: str | None = None,
                 scalers: dict[str, tuple[list, list]] | None = None) -> dict[str, Trained]:
    """Fit all models named in ``roles``, a map from model to ``train`` or ``validation`` for every site.

    ``scalers`` holds each model's feature means and deviations, if features are
    not standardised yet. With ``restore_best`` a model keeps the weights of the
    epoch with the lowest error on its validation sites, or on its training
    sites where it has none. An epoch's errors are measured in the next epoch's
    job. A model without an observed training day stays as it starts.

    With ``progress_dir`` the state after every ``progress_every`` epochs and
    after the last is saved, and a rerun of the same run resumes after the last
    saved epoch instead of starting over.
    """
    shape, spark = lstm.ModelShape(features, cfg.units), sequences.sparkSession
    sequences = spread_by_site(sequences.select("site", "roles", "x", "y", "observed"))
    names = [r[0] for r in sequences.select(F.explode(F.map_keys("roles")).alias("model")).distinct().orderBy("model").collect()]
    if not names:
        return {}
    scalers = scalers or {}
    key = _progress_key(cfg, sequences, scalers) if progress_dir else ""
    saved = load_progress(spark, progress_dir, key) if progress_dir else None
    if saved is not None:
        states, first_epoch = saved["states"], saved["epoch"] + 1
    else:
        targets, start = observed_targets(sequences), lstm.flatten(lstm.init_params(shape, cfg.seed)).tolist()
        first_epoch, states = 1, {}
        for name in names:
            mean, scale, days = targets.get(name, (None, 1.0, 0))
            first = {"epoch": 0, "steps": 0, "learning_rate": None, "train_mae": None, "val_mae": None}
            states[name] = {"flat": start, "mean": mean or 0.0, "baseline": mean, "scale": scale, "days": days, "step": 0,
                            "scaler": scalers.get(name), "history": [first], "best_epoch": 0, "best_flat": start}
    for epoch in range(first_epoch, cfg.epochs + 2):
        # One job more than there are epochs: it only measures the last one's weights.
        out = _reduce(sequences, _epoch_task(states, shape, cfg, learn=epoch <= cfg.epochs))
        for name, state in states.items():
            sums = out.get(name, {})
            _measured(state, sums, cfg)
            if epoch > cfg.epochs:
                continue
            if sums.get(LEARNED_DAYS):
                state["flat"] = [sums[i] / sums[LEARNED_DAYS] for i in range(shape.size())]
                state["step"] += round(sums[STEPS] / sums[TASKS])
            rate = lstm.cyclic_rate(max(0, state["step"] - 1), cfg.base_rate, cfg.max_rate, cfg.half_cycle)
            state["history"].append({"epoch": epoch, "steps": state["step"], "learning_rate": rate,
                                     "train_mae": None, "val_mae": None})
        if progress_dir and epoch <= cfg.epochs and (epoch % cfg.progress_every == 0 or epoch == cfg.epochs):
            save_progress(spark, progress_dir, key, epoch, {"states": states, "epoch": epoch})
    trained = {}
    for name, state in states.items():
        kept = state["best_epoch"] if cfg.restore_best else cfg.epochs
        flat = np.array(state["best_flat"] if cfg.restore_best else state["flat"])
        history = [row | {"kept": row["epoch"] == kept} for row in state["history"]]
        trained[name] = Trained(in_target_units(flat, shape, state["mean"], state["scale"]), history, state["baseline"])
    return trained


def train(sequences: DataFrame, features: int, cfg: TrainConfig = TrainConfig(),
          progress_dir: str | None = None) -> tuple[np.ndarray, list[dict], float | None]:
    """Fit one model on the ``train`` split, monitored on ``validation``: its weights, history and mean training target."""
    used = with_roles(sequences.where(F.col("split").isin(TRAIN, VALIDATION)))
    trained = train_models(used, features, cfg, progress_dir).get(ONLY)
    if trained is None:
        shape = lstm.ModelShape(features, cfg.units)
        return lstm.flatten(lstm.init_params(shape, cfg.seed)), [], None
    return trained.flat, trained.history, trained.baseline


def predict_models(sequences: DataFrame, models: dict[str, Trained], features: int, cfg: TrainConfig = TrainConfig(),
                   scalers: dict[str, tuple[list, list]] | None = None) -> DataFrame:
    """Prediction arrays beside targets for every sequence (site, model, x, y, observed) by the model it names.

    The small weights ride in the closure. Other columns are carried along;
    sequences may differ in length.
    """
    shape, scalers = lstm.ModelShape(features, cfg.units), scalers or {}
    weights = {name: trained.flat for name, trained in models.items()}

    def run(batches):
        params = {name: lstm.unflatten(flat, shape) for name, flat in weights.items()}
        for pdf in batches:
            predictions = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            for name, rows in pdf.groupby("model"):
                xs = [scaled_sequence(x, features, scalers.get(name)) for x in rows["x"]]
                for at, prediction in zip(rows.index, predict_all(params[name], xs)):
                    predictions.at[at] = prediction
            yield pdf.drop(columns="x").assign(prediction=predictions)

    sequences = spread_by_site(sequences)
    schema = T.StructType([f for f in sequences.schema if f.name != "x"]).add("prediction", T.ArrayType(T.DoubleType()))
    return sequences.mapInPandas(run, schema)


def predict_sequences(sequences: DataFrame, flat: np.ndarray, features: int,
                      cfg: TrainConfig = TrainConfig()) -> DataFrame:
    """Prediction arrays beside targets for every sequence, from one model."""
    given = sequences.select("site", "split", "x", "y", "observed", F.lit(ONLY).alias("model"))
    return predict_models(given, {ONLY: Trained(flat, [], None)}, features, cfg).select("site", "split", "prediction", "y", "observed")


def daily_predictions(predictions: DataFrame, start: str) -> DataFrame:
    """One row per site and calendar day: prediction beside the target and observed flag."""
    days = F.posexplode(F.arrays_zip("prediction", "y", "observed"))
    return (predictions.select("site", "split", days.alias("i", "d"))
            .select("site", "split", F.date_add(F.lit(start).cast("date"), F.col("i")).alias("date"),
                    F.col("d.prediction").alias("prediction"), F.col("d.y").alias("y"),
                    F.col("d.observed").alias("observed")))


def evaluate(daily: DataFrame, baseline: float | None) -> DataFrame:
    """Per split over observed days: count, MAE, MSE and the MAE of a constant baseline."""
    err = F.col("prediction") - F.col("y")
    obs = F.col("observed")
    return (daily.groupBy("split")
            .agg(F.count_if(obs).alias("n_days"), F.avg(F.when(obs, F.abs(err))).alias("mae"),
                 F.avg(F.when(obs, err * err)).alias("mse"),
                 F.avg(F.when(obs, F.abs(F.lit(baseline).cast("double") - F.col("y")))).alias("baseline_mae")))
