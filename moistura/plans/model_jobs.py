"""Model-data and model jobs over the model's input sheet.

Held-out sites are explicit lists; when none are given, ``default_held_out``
chooses them by name, so runs over the same sheet are repeatable.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moistura.operators import dataset, lstm, model
from moistura.schemas import FEATURES
from moistura.session import reliable_checkpoint, workspace
from moistura.settings import DEFAULT, Settings
from moistura.sources.exports import current_version, save_and_reload, write_table
from moistura.sources.tables import Tables

SEQUENCES = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("split", T.StringType()),
    T.StructField("x", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("y", T.ArrayType(T.DoubleType())),
    T.StructField("observed", T.ArrayType(T.BooleanType())),
])


def read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input sheet with its declared schema."""
    return Tables(spark, data_dir).training_table


def default_held_out(raw: DataFrame, start: str = dataset.CALENDAR_START,
                     end: str = dataset.CALENDAR_END) -> tuple[list[str], list[str]]:
    """Of the sites with labelled days in the calendar, the first by name for validation, the second for testing.

    At least one such site stays for training: of two, the first is for testing
    and none for validation; a single one is not held out. Only three names
    reach the driver.
    """
    rows = dataset.valid_rows(dataset.parse_training_rows(raw))
    labelled = rows.where(F.col("SWC").isNotNull()
                          & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    names = [r["site"] for r in labelled.select("site").distinct().orderBy("site").limit(3).collect()]
    return names[:len(names) // 3], names[len(names) // 3:len(names) - 1][:1]


def _held_out(raw: DataFrame, val_sites, test_sites):
    if val_sites is None and test_sites is None:
        return default_held_out(raw)
    return list(val_sites or []), list(test_sites or [])


def parse_training_table(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Valid distinct rows of the sheet in the compiled schema; bad dates quarantined raw."""
    raw = read_training_table(spark, data_dir)
    write_table(dataset.quarantined_rows(raw),
                workspace(spark, f"{settings.project_name}_training_quarantine"))
    return dataset.valid_rows(dataset.parse_training_rows(raw))


def training_table_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site of the sheet: rows, invalid dates, repeats, labelled days, valid span."""
    return dataset.sheet_quality(read_training_table(spark, data_dir))


def site_split(spark: SparkSession, data_dir: str, val_sites: list[str] | None = None,
               test_sites: list[str] | None = None) -> DataFrame:
    """Every site of the sheet assigned to train, validation or test."""
    raw = read_training_table(spark, data_dir)
    val, test = _held_out(raw, val_sites, test_sites)
    return dataset.split_by_site(raw.select(F.col("ID").alias("site")), val, test)


def aligned_site_calendar(spark: SparkSession, data_dir: str, val_sites=None, test_sites=None,
                          start: str = dataset.CALENDAR_START,
                          end: str = dataset.CALENDAR_END) -> DataFrame:
    """Every site of every split on the shared calendar; unlabelled days carry no features."""
    raw = read_training_table(spark, data_dir)
    rows = dataset.valid_rows(dataset.parse_training_rows(raw))
    splits = site_split(spark, data_dir, val_sites, test_sites)
    return dataset.align_sites(rows, splits, start, end)


def training_scaler_stats(spark: SparkSession, data_dir: str, val_sites=None,
                          test_sites=None) -> DataFrame:
    """Feature means and sample deviations over the training sites."""
    return dataset.scaler_stats(aligned_site_calendar(spark, data_dir, val_sites, test_sites))


def _standardized(spark: SparkSession, data_dir: str, val_sites, test_sites) -> tuple[DataFrame, dict]:
    aligned = reliable_checkpoint(aligned_site_calendar(spark, data_dir, val_sites, test_sites))
    stats = dataset.stats_dict(dataset.scaler_stats(aligned))
    return dataset.standardize(aligned, stats), stats


def standardized_features(spark: SparkSession, data_dir: str, val_sites=None,
                          test_sites=None) -> DataFrame:
    """Features scaled with training statistics and zero-filled; target and observed flag."""
    return _standardized(spark, data_dir, val_sites, test_sites)[0]


def _sequences(spark: SparkSession, data_dir: str, val_sites, test_sites, settings: Settings) -> tuple[DataFrame, dict]:
    standardized, stats = _standardized(spark, data_dir, val_sites, test_sites)
    path = workspace(spark, f"{settings.project_name}_sequences")
    reloaded = save_and_reload(dataset.pack_sequences(standardized), path, SEQUENCES, partition_by=["split"])
    return reloaded.select(*SEQUENCES.fieldNames()), stats


def model_sequences(spark: SparkSession, data_dir: str, val_sites=None, test_sites=None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """One equal-length sequence per site, written partitioned by split and reloaded."""
    return _sequences(spark, data_dir, val_sites, test_sites, settings)[0]


def dataset_shape(spark: SparkSession, data_dir: str, val_sites=None,
                  test_sites=None) -> DataFrame:
    """Sites, time steps, features and samples of each split."""
    return dataset.dataset_shape(model_sequences(spark, data_dir, val_sites, test_sites))


HISTORY = T.StructType([T.StructField("epoch", T.IntegerType()), T.StructField("steps", T.LongType()),
                        T.StructField("learning_rate", T.DoubleType()),
                        T.StructField("train_mae", T.DoubleType()),
                        T.StructField("val_mae", T.DoubleType()), T.StructField("kept", T.BooleanType())])
#: A stored model: its size, the features it reads and how to scale them, its weights and its mean training target.
SAVED_MODEL = ("units int, features array<string>, feature_mean array<double>, feature_deviation array<double>, "
               "weights array<double>, baseline double")


def save_model(spark: SparkSession, path: str, trained: model.Trained, scaler: tuple[list, list],
               config: model.TrainConfig) -> None:
    """Write a model with the scaling of its features, so that it can be applied to raw ones."""
    row = (config.units, FEATURES, *scaler, trained.flat.tolist(), trained.baseline)
    write_table(spark.createDataFrame([row], SAVED_MODEL), path)


def load_model(spark: SparkSession, path: str) -> tuple[model.Trained, tuple[list, list], model.TrainConfig]:
    """A stored model, its feature scaling and its size."""
    row = spark.read.schema(SAVED_MODEL).parquet(current_version(spark, path)).first()
    trained = model.Trained(np.array(row["weights"]), [], row["baseline"])
    return trained, (row["feature_mean"], row["feature_deviation"]), model.TrainConfig(units=row["units"])


def fit(spark: SparkSession, data_dir: str, val_sites=None, test_sites=None,
        settings: Settings = DEFAULT, config: model.TrainConfig = model.TrainConfig()) -> tuple[DataFrame, model.Trained]:
    """Train on train sites, monitor on validation; save the model and its history; return sequences and model."""
    sequences, stats = _sequences(spark, data_dir, val_sites, test_sites, settings)
    progress = workspace(spark, f"{settings.project_name}_model_progress")
    trained = model.Trained(*model.train(sequences, len(FEATURES), config, progress_dir=progress))
    write_table(spark.createDataFrame(trained.history, HISTORY), workspace(spark, f"{settings.project_name}_model_history"))
    scaler = tuple([stats.get(f, (None, None))[i] for f in FEATURES] for i in (0, 1))
    save_model(spark, workspace(spark, f"{settings.project_name}_model_weights"), trained, scaler, config)
    return sequences, trained


def train_sequence_model(spark: SparkSession, data_dir: str, val_sites=None,
                         test_sites=None) -> DataFrame:
    """Per-epoch history of the recurrent model's training, with the model's weights on the epoch that was kept."""
    trained = fit(spark, data_dir, val_sites, test_sites)[1]
    rows = [row | {"weights": trained.flat.tolist() if row["kept"] else None} for row in trained.history]
    return spark.createDataFrame(rows, T.StructType([*HISTORY, T.StructField("weights", T.ArrayType(T.DoubleType()))]))


def training_curve(spark: SparkSession, data_dir: str, val_sites=None, test_sites=None) -> DataFrame:
    """Error on training and validation sites with each epoch's weights, from the untrained start on, and which were kept."""
    trained = fit(spark, data_dir, val_sites, test_sites)[1]
    return spark.createDataFrame(trained.history, HISTORY).select("epoch", "learning_rate", "train_mae", "val_mae", "kept")


def _predictions(spark: SparkSession, data_dir: str, val_sites, test_sites):
    sequences, trained = fit(spark, data_dir, val_sites, test_sites)
    preds = model.predict_sequences(sequences, trained.flat, len(FEATURES))
    daily = model.daily_predictions(preds, dataset.CALENDAR_START)
    if trained.baseline is None:  # nothing was learned
        daily = daily.withColumn("prediction", F.lit(None).cast("double"))
    return trained.baseline, daily


def held_out_predictions(spark: SparkSession, data_dir: str, val_sites=None,
                         test_sites=None) -> DataFrame:
    """Daily predictions for the test sites from the model trained on the training sites."""
    _, daily = _predictions(spark, data_dir, val_sites, test_sites)
    return daily.where(F.col("split") == dataset.TEST).select(
        "site", "date", "prediction", "y", "observed")


def held_out_evaluation(spark: SparkSession, data_dir: str, val_sites=None,
                        test_sites=None) -> DataFrame:
    """MAE and MSE per split on observed days, beside a constant training-mean baseline."""
    baseline, daily = _predictions(spark, data_dir, val_sites, test_sites)
    return model.evaluate(daily, baseline).select("split", "n_days", "mae", "mse", "baseline_mae")


#: Inputs left out together when their worth is measured.
FEATURE_GROUPS = ("TS", "TA,P", "VV,VH", "NDVI,NDWI")
#: Stands for a model that reads every feature.
NOTHING = "none"


def _unseen_site_errors(spark: SparkSession, data_dir: str, folds: int, config: model.TrainConfig,
                        left_out: tuple[str, ...] = (NOTHING,)) -> DataFrame:
    """Errors on every site of models that never saw it, once for each comma-separated list of features left out.

    Sites are dealt into folds by name. All models train in the same Spark
    jobs, each on the other folds' sites and with their scaling. A feature that
    is left out has no scaling and reads as 0 everywhere, in training as well.
    """
    raw = read_training_table(spark, data_dir)
    # Only the names are ordered in one place.
    number = F.row_number().over(Window.orderBy("site")) - 1
    splits = raw.select(F.col("ID").alias("site")).distinct().select("site", (number % folds).cast("string").alias("split"))
    rows = dataset.valid_rows(dataset.parse_training_rows(raw))
    aligned = reliable_checkpoint(dataset.align_sites(rows, splits))
    scalers = {f"{fold}:{names}": tuple([None if feature in names.split(",") else value for feature, value in zip(FEATURES, part)]
                                        for part in scaler)
               for fold, scaler in dataset.fold_scalers(aligned, [str(i) for i in range(folds)]).items() for names in left_out}
    days = aligned.withColumn("y", F.coalesce("SWC", F.lit(0.0))).withColumn("observed", F.col("SWC").isNotNull())
    every = F.create_map(*[F.lit(x) for name in scalers for x in (name, dataset.TRAIN)])
    others = F.map_filter(every, lambda name, _: F.substring_index(name, ":", 1) != F.col("split"))
    sequences = reliable_checkpoint(dataset.pack_sequences(days).withColumn("roles", others))
    progress = workspace(spark, "site_cross_validation_progress")
    models = model.train_models(sequences, len(FEATURES), config, progress, scalers)
    known = {name: trained for name, trained in models.items() if trained.baseline is not None}
    for name in set(scalers) - set(known):  # no observed day in the other folds
        models[name] = model.Trained(lstm.flatten(lstm.init_params(lstm.ModelShape(len(FEATURES), config.units))), [], None)
    asked = (sequences.select("site", "split", "x", "y", "observed", F.explode(F.array(*map(F.lit, left_out))).alias("left_out"))
             .withColumn("model", F.concat_ws(":", "split", "left_out")))
    predicted = model.predict_models(asked, models, len(FEATURES), config, scalers)
    means = F.create_map(*[F.lit(x) for name, trained in known.items() for x in (name, trained.baseline)]) if known \
        else F.lit(None).cast("map<string,double>")
    day = F.filter(F.arrays_zip("prediction", "y", "observed"), lambda d: d["observed"])
    mean_error = lambda error: F.try_divide(F.aggregate(F.transform("day", error), F.lit(0.0), lambda total, x: total + x), F.size("day"))
    return (predicted.select("left_out", "site", F.col("split").cast("int").alias("fold"), day.alias("day"),
                             F.try_element_at(means, F.col("model")).alias("mean"))
            .select("left_out", "site", "fold", F.size("day").cast("long").alias("n_days"),
                    F.when(F.col("mean").isNotNull(), mean_error(lambda d: F.abs(d["prediction"] - d["y"]))).alias("mae"),
                    mean_error(lambda d: F.abs(F.col("mean") - d["y"])).alias("baseline_mae")))


def site_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5,
                          config: model.TrainConfig = model.TrainConfig()) -> DataFrame:
    """Error on every site of a model that never saw it, beside that of a constant."""
    return _unseen_site_errors(spark, data_dir, folds, config).drop("left_out")


def feature_group_ablation(spark: SparkSession, data_dir: str, folds: int = 5,
                           config: model.TrainConfig = model.TrainConfig()) -> DataFrame:
    """Error on unseen sites when a group of features is left out of training: which inputs are worth fetching.

    ``increase`` is the error a group's absence adds to that of the full model.
    """
    cases = (NOTHING, *FEATURE_GROUPS)
    errors = _unseen_site_errors(spark, data_dir, folds, config, cases).where("mae is not null")
    total = errors.groupBy("left_out").agg(F.sum("n_days").alias("n_days"), F.sum(F.col("mae") * F.col("n_days")).alias("error"))
    mae = F.try_divide("error", "n_days")
    full = F.max(F.when(F.col("left_out") == NOTHING, F.col("mae"))).over(Window.partitionBy())  # over five rows
    return (spark.createDataFrame([(c,) for c in cases], "left_out string").join(total, "left_out", "left")
            .select("left_out", F.coalesce("n_days", F.lit(0)).alias("n_days"), mae.alias("mae"))
            .withColumn("increase", F.col("mae") - full))
