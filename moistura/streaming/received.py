"""Keep probe readings as they arrived, and find those of the sensor-days that a batch touches.

A reading may repeat an earlier one by any delay and still counts once, so a
day's summary needs all its readings. They are kept in files by month instead
of in the memory of a running stream, and a batch reads only its own months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moistura.operators.probes import SENSOR_KEYS
from moistura.schemas import PROBE_READINGS
from moistura.streaming import sinks

MONTH = "_month"
RECEIVED = T.StructType([*PROBE_READINGS, T.StructField(MONTH, T.StringType())])
SENSOR_DAY = [*SENSOR_KEYS, "date"]


def receive(spark: SparkSession, batch: DataFrame, batch_id: int, received_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Store the batch; return the sensor-days that it touches, all readings received for them so far, and at most how many."""
    stamped = (batch.withColumn(MONTH, F.coalesce(F.date_format("ts", "yyyy-MM"), F.lit("none")))
               .withColumn(sinks.BATCH_COL, F.lit(batch_id).cast("long")))
    sinks.write_partitions(stamped.hint("rebalance", MONTH), received_dir, [MONTH, sinks.BATCH_COL])
    received = sinks.read_changes(spark, received_dir, RECEIVED)
    arrived = received.where(F.col(sinks.BATCH_COL) == batch_id)
    months = [r[0] for r in arrived.select(MONTH).distinct().collect()]
    day = F.to_date("ts").alias("date")
    touched = arrived.select(*SENSOR_KEYS, day).distinct()
    same_day = " and ".join(f"reading.{c} <=> touched.{c}" for c in SENSOR_DAY)
    earlier = received.where(F.col(MONTH).isin(months) & (F.col(sinks.BATCH_COL) < batch_id))
    # The batch's own readings all lie on days that it touches; only earlier ones are looked up.
    readings = arrived.select(*PROBE_READINGS.fieldNames()).unionByName(
        earlier.select(*PROBE_READINGS.fieldNames(), day).alias("reading")
        .join(touched.alias("touched"), F.expr(same_day), "left_semi").drop("date"))
    return touched, readings, arrived.count() + earlier.count()
