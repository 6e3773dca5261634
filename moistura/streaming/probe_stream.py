"""Streaming per-sensor daily means of probe readings.

Readings arrive as new Parquet files in arrival order; a row may arrive after
rows with later times by any delay, and identical rows count once however far
apart they arrive. Good readings are therefore kept in files, and each
micro-batch recomputes the sensor-days it touches from all their readings. It
writes them into a change log, and the current table is the latest row per
key, so days already emitted are corrected by late rows. The stream holds no
state in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moistura.functions.scalar import is_good_reading
from moistura.operators.probes import SENSOR_KEYS
from moistura.schemas import PROBE_READINGS
from moistura.session import join_path
from moistura.streaming import sinks
from moistura.streaming.received import SENSOR_DAY, receive

DAILY_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("variable", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("n", T.LongType()), T.StructField("mean_value", T.DoubleType()),
])


def daily_means(readings: DataFrame) -> DataFrame:
    """Per sensor and day: count and mean of the good readings, identical rows once."""
    good = readings.where(is_good_reading()).dropDuplicates()
    return (good.groupBy(*SENSOR_KEYS, F.to_date("ts").alias("date"))
            .agg(F.count("*").alias("n"), F.avg("value").alias("mean_value")))


def start(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
          files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream; returns the running query (``awaitTermination`` to drain)."""
    readings = (spark.readStream.schema(PROBE_READINGS)
                .option("maxFilesPerTrigger", files_per_trigger).parquet(input_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _, of_touched_days, _ = receive(spark, batch.where(is_good_reading()), batch_id, join_path(output_dir, "received"))
        sinks.append_changes(daily_means(of_touched_days).select(*DAILY_SCHEMA.fieldNames()), batch_id, join_path(output_dir, "daily"))

    writer = readings.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The daily means as of the last committed batch."""
    return sinks.latest_rows(sinks.read_changes(spark, join_path(output_dir, "daily"), DAILY_SCHEMA), SENSOR_DAY)
