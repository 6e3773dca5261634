"""Model data: parse the input sheet, split sites, align calendars, scale and pack sequences.

Per-site work is bounded by the shared calendar (1,200 days by default), so
packing one site's days into a sequence never collects an unbounded group.
Scaler statistics are one row per feature; they are read back to the driver
as a handful of numbers and inlined as literals, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moistura.functions.scalar import nan_to_null, parse_day_first_date
from moistura.schemas import FEATURES

TRAIN, VALIDATION, TEST = "train", "validation", "test"
CALENDAR_START = "2017-03-28"
CALENDAR_END = "2020-07-09"


def parse_training_rows(raw: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Distinct raw rows mapped to ``site, date, SWC, features`` plus a ``_valid`` flag."""
    features = features or FEATURES
    return raw.dropDuplicates().select(
        F.col("ID").alias("site"), parse_day_first_date("Date").alias("date"),
        nan_to_null("soil_moisture").alias("SWC"), *[nan_to_null(f).alias(f) for f in features],
        F.col("Date").alias("_raw_date"))


def valid_rows(parsed: DataFrame, features: list[str] | None = None) -> DataFrame:
    features = features or FEATURES
    return parsed.where(F.col("date").isNotNull()).select("site", "date", "SWC", *features)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose Date is not a strict day-first date, kept as they arrived."""
    return raw.where(parse_day_first_date("Date").isNull())


def sheet_quality(raw: DataFrame) -> DataFrame:
    """Per site: rows, invalid dates, repeats, labelled days and the valid date span."""
    copies = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
    date = parse_day_first_date("Date")
    labelled = F.when(nan_to_null("soil_moisture").isNotNull(), date)
    return (copies.groupBy(F.col("ID").alias("site"))
            .agg(F.sum("_copies").alias("rows"),
                 F.sum(F.when(date.isNull(), F.col("_copies")).otherwise(0)).alias("invalid_dates"),
                 F.count("*").alias("_distinct"),
                 F.countDistinct(labelled).alias("labelled_days"),
                 F.min(date).alias("first_day"), F.max(date).alias("last_day"))
            .select("site", "rows", "invalid_dates",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "labelled_days", "first_day", "last_day"))


def check_held_out(sites: DataFrame, val_sites: list[str], test_sites: list[str]) -> None:
    """Raise when a held-out site is listed twice or does not occur in ``sites``."""
    listed = list(val_sites) + list(test_sites)
    if len(set(listed)) != len(listed):
        raise ValueError(f"a held-out site is listed twice: {listed}")
    if listed:
        found = sites.where(F.col("site").isin(listed)).select("site").distinct().count()
        if found != len(listed):
            raise ValueError(f"held-out sites not found in the data: {listed}")


def split_by_site(sites: DataFrame, val_sites: list[str], test_sites: list[str]) -> DataFrame:
    """``(site, split)`` for every distinct site; validation and test by explicit lists."""
    distinct = sites.select("site").distinct()
    check_held_out(distinct, val_sites, test_sites)
    split = (F.when(F.col("site").isin(list(val_sites)), F.lit(VALIDATION))
             .when(F.col("site").isin(list(test_sites)), F.lit(TEST))
             .otherwise(F.lit(TRAIN)))
    return distinct.select("site", split.alias("split"))


def align_sites(rows: DataFrame, splits: DataFrame, start: str = CALENDAR_START,
                end: str = CALENDAR_END, features: list[str] | None = None) -> DataFrame:
    """Every site of every split on one shared calendar.

    A day keeps its features only when its target is present, and rows outside
    the calendar are dropped. Distinct rows for one site and day are one day:
    each column is the mean of its values.
    """
    features = features or FEATURES
    cols = ["SWC", *features]
    labelled = (rows.where(F.col("SWC").isNotNull() & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
                .groupBy("site", "date").agg(*[F.avg(c).alias(c) for c in cols]))
    calendar = splits.select("site", "split", F.explode(
        F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    return (calendar.join(labelled, ["site", "date"], "left")
            .select("site", "split", "date", *cols))


def scaler_stats(aligned: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per feature over training rows: count, mean and sample standard deviation (n >= 2)."""
    features = features or FEATURES
    train = aligned.where(F.col("split") == TRAIN)
    aggs = []
    for f in features:
        aggs += [F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__mean"),
                 F.stddev_samp(f).alias(f"{f}__std")]
    wide = train.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__n`, `{f}__mean`, `{f}__std`" for f in features)
    return wide.selectExpr(f"stack({len(features)}, {stack}) as (feature, n, mean, std)").select(
        "feature", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"))


def scaled(x: Column, mean: float | None, std: float | None) -> Column:
    """``(x - mean) / std``, then 0 for a missing value or an unusable deviation."""
    if mean is None or std is None or std == 0 or std != std:
        return F.lit(0.0)
    return F.coalesce((x - F.lit(mean)) / F.lit(std), F.lit(0.0))


def standardize(aligned: DataFrame, stats: dict[str, tuple[float | None, float | None]],
                features: list[str] | None = None) -> DataFrame:
    """Scale features with training statistics, zero-fill, and separate the target."""
    features = features or FEATURES
    return aligned.select(
        "site", "split", "date",
        *[scaled(F.col(f), *stats.get(f, (None, None))).alias(f) for f in features],
        F.coalesce(F.col("SWC"), F.lit(0.0)).alias("y"),
        F.col("SWC").isNotNull().alias("observed"))


def fold_scalers(aligned: DataFrame, folds: list[str], features: list[str] | None = None) -> dict[str, tuple[list, list]]:
    """Per fold: feature means and sample deviations over the days of all other folds (``split`` names a row's fold).

    One pass over the days, whatever the number of folds.
    """
    features = features or FEATURES
    other = {fold: F.col("split") != fold for fold in folds}
    row = aligned.agg(*[f(F.when(other[fold], F.col(c))).alias(f"{name}_{i}_{c}") for i, fold in enumerate(folds)
                        for c in features for name, f in (("mean", F.avg), ("std", F.stddev_samp))]).first()
    return {fold: ([row[f"mean_{i}_{c}"] for c in features], [row[f"std_{i}_{c}"] for c in features]) for i, fold in enumerate(folds)}


def stats_dict(stats: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """The per-feature (mean, std) pairs; one row per feature, so small by construction."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}


def pack_sequences(standardized: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per site: its first day, and its days in date order as feature vectors, targets and observed flags."""
    features = features or FEATURES
    days = F.array_sort(F.collect_list(F.struct(
        F.col("date"), F.array(*[F.col(f) for f in features]).alias("x"),
        F.col("y"), F.col("observed"))))
    return (standardized.groupBy("site", "split").agg(days.alias("_d"))
            .select("site", "split", F.element_at("_d", 1)["date"].alias("start"),
                    F.transform("_d", lambda d: d["x"]).alias("x"),
                    F.transform("_d", lambda d: d["y"]).alias("y"),
                    F.transform("_d", lambda d: d["observed"]).alias("observed")))


def dataset_shape(sequences: DataFrame) -> DataFrame:
    """Per split: sites, time steps, features per step and samples."""
    return (sequences.groupBy("split")
            .agg(F.count("*").alias("batch_length"), F.max(F.size("x")).alias("timesteps"),
                 F.max(F.size(F.element_at("x", 1))).alias("features"))
            .select("split", (F.col("batch_length") * F.col("timesteps")).alias("samples"),
                    "timesteps", "features", "batch_length"))
