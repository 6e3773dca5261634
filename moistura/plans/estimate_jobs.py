"""Soil-moisture estimates from remote features where nothing was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moistura.operators import dataset, model
from moistura.plans.compile_jobs import compile_daily_features
from moistura.plans.model_jobs import load_model, save_model
from moistura.schemas import FEATURES
from moistura.session import reliable_checkpoint, workspace
from moistura.settings import DEFAULT, Settings
from moistura.sources.exports import save_and_reload

ESTIMATES = T.StructType([T.StructField("site", T.StringType()), T.StructField("date", T.DateType()),
                          T.StructField("SWC", T.DoubleType()), T.StructField("estimate", T.DoubleType())])


def site_sequences(days: DataFrame) -> DataFrame:
    """Every site's days in a row (site, start, roles, model, x, y, observed), with raw features.

    Sites with a measured day train the model; days without one keep their
    features. Sequences are as long as the sites' records.
    """
    measured = F.col("SWC").isNotNull()
    packed = dataset.pack_sequences(days.withColumns({"split": F.lit(dataset.TRAIN), "y": F.coalesce("SWC", F.lit(0.0)), "observed": measured}))
    trains = F.create_map(F.lit(model.ONLY), F.lit(dataset.TRAIN))
    return packed.withColumn("roles", F.map_filter(trains, lambda name, role: F.array_contains("observed", True))) \
        .withColumn("model", F.lit(model.ONLY)).drop("split")


def estimate_days(days: DataFrame, config: model.TrainConfig, model_path: str, progress_dir: str | None = None) -> DataFrame:
    """Add ``estimate`` to daily rows (site, date, SWC, features), one per site and day without gaps.

    The model learns from the measured days and is stored with the scaling of
    its features; the estimates are made by the stored model. They are null
    only if no day at all is measured.
    """
    spark = days.sparkSession
    days = reliable_checkpoint(days.select("site", "date", "SWC", *FEATURES))
    row = days.where("SWC is not null").agg(*[f(c).alias(f"{name}_{c}") for c in FEATURES
                                              for name, f in (("mean", F.avg), ("std", F.stddev_samp))]).first()
    scaler = ([row[f"mean_{c}"] for c in FEATURES], [row[f"std_{c}"] for c in FEATURES])
    sequences = reliable_checkpoint(site_sequences(days))
    trained = model.train_models(sequences, len(FEATURES), config, progress_dir, {model.ONLY: scaler}).get(model.ONLY)
    if trained is None:
        return days.select("site", "date", "SWC", F.lit(None).cast("double").alias("estimate"))
    save_model(spark, model_path, trained, scaler, config)
    stored, scaler, config = load_model(spark, model_path)
    predicted = model.predict_models(sequences.select("site", "start", "model", "x", "y", "observed"), {model.ONLY: stored},
                                     len(FEATURES), config, {model.ONLY: scaler})
    return (predicted.select("site", "start", F.posexplode(F.arrays_zip("prediction", "y", "observed")).alias("i", "d"))
            .select("site", F.date_add("start", F.col("i")).alias("date"), F.when(F.col("d.observed"), F.col("d.y")).alias("SWC"),
                    F.col("d.prediction").alias("estimate")))


def network_moisture_estimates(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                               config: model.TrainConfig = model.TrainConfig()) -> DataFrame:
    """Modelled soil moisture for every day of a network's sites, measured or not, from raw readings and scenes."""
    compiled = compile_daily_features(spark, data_dir, settings)
    name = f"{settings.project_name}_{settings.network}_estimates"
    estimates = estimate_days(compiled, config, workspace(spark, f"{name}_model"), workspace(spark, f"{name}_progress"))
    return save_and_reload(estimates, workspace(spark, name), ESTIMATES)
