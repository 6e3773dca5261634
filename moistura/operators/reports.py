"""Archive quality reports: flags, repeated deliveries, approximate percentiles and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moistura.functions.scalar import is_good_reading


def _missing(value: str = "value"):
    v = F.col(value)
    return v.isNull() | F.isnan(v)


def flag_profile(readings: DataFrame) -> DataFrame:
    """Per network, variable and exact flag: rows, distinct sites, rows without a value."""
    return (readings.groupBy("network", "variable", "flag")
            .agg(F.count("*").alias("readings"), F.countDistinct("site").alias("sites"),
                 F.count_if(_missing()).alias("null_values")))


def repeated_rows(readings: DataFrame) -> DataFrame:
    """Per network and site: all rows, distinct rows and the repeats between them.

    Grouping on every column first spreads a dense site over many tasks; the
    per-site totals are then a small second aggregation.
    """
    copies = readings.groupBy(*readings.columns).agg(F.count("*").alias("_copies"))
    return (copies.groupBy("network", "site")
            .agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def moisture_percentiles(readings: DataFrame, depth: tuple[float, float] = (0.0, 0.05),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of good surface moisture (%), per site.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so the archive's densest site never has to fit in one task.
    """
    lo, hi = depth
    good = (readings.where((F.col("variable") == "soil_moisture") & (F.col("depth_from") >= lo)
                           & (F.col("depth_to") <= hi) & is_good_reading())
            .dropDuplicates())
    pct = F.percentile_approx(F.col("value") * 100, [0.1, 0.5, 0.9], accuracy)
    return (good.groupBy("network", "site")
            .agg(F.count("*").alias("n"), pct.alias("_p"))
            .select("network", "site", "n", F.col("_p")[0].alias("p10"),
                    F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90")))


def active_sensors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors with a good reading per network and day (HyperLogLog++)."""
    return (readings.where(is_good_reading())
            .groupBy("network", F.to_date("ts").alias("date"))
            .agg(F.approx_count_distinct(F.struct("site", "sensor_id"), rsd)
                 .cast("double").alias("sensors")))
