"""Keep the stored probe daily table current as batches of readings arrive.

Three stores grow with every batch. *Received* keeps the readings as they came,
by month. *Sensors* keeps one summary per sensor and day. *Changes* keeps the
site-days of the daily table that a batch added, altered or deleted. A batch
reads the received readings of its own sensors' days only, since a repeated
reading counts once however late it comes. All else follows from the summaries,
which are small: the empty days inside a sensor's record, the means over
sensors and the snow days. A site-day that comes out as it was is not written
again.

Re-running a batch rewrites the batch's own partitions, and the streaming
checkpoint records which batches were committed, so a restart neither skips nor
repeats one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moistura.functions.scalar import is_good_reading, nan_to_null
from moistura.functions.series import ROUNDING, fill_calendar_gaps
from moistura.operators import probes
from moistura.schemas import PROBE_READINGS
from moistura.session import join_path
from moistura.settings import DEFAULT, Settings
from moistura.streaming import sinks
from moistura.streaming.received import SENSOR_DAY, receive

SENSOR_DAYS = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("variable", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("mean_value", T.DoubleType()), T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType()),
])
STORE_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("SWC", T.DoubleType()), T.StructField("TS", T.DoubleType()),
    T.StructField("_deleted", T.BooleanType()),
])


def summarize_sensor_days(readings: DataFrame, settings: Settings, at_most: int) -> DataFrame:
    """Mean, lowest and highest value per sensor and day: good surface readings, and snow depths with any flag.

    Both kinds are read in one pass over the readings, of which there are ``at_most`` so many.
    """
    measured = is_good_reading() & probes.is_selected(None, [probes.SOIL_MOISTURE, probes.SOIL_TEMPERATURE], settings.depth)
    used = probes.is_selected(settings.network) & (measured | probes.is_surface_snow())
    value = nan_to_null("value")
    return (probes.unique_readings(readings.where(used), at_most)
            .groupBy(*probes.SENSOR_KEYS, F.to_date("ts").alias("date"))
            .agg(F.avg(value).alias("mean_value"), F.min(value).alias("low"), F.max(value).alias("high")))


def site_days(sensor_days: DataFrame, literal_snow: bool = False) -> DataFrame:
    """The daily table (site, date, SWC, TS) that the sensors' summaries stand for."""
    is_snow = F.col("variable") == probes.SNOW_DEPTH
    measured = sensor_days.where(~is_snow).select(*SENSOR_DAY, "mean_value")
    days = probes.moisture_temperature_days(fill_calendar_gaps(measured, probes.SENSOR_KEYS))
    # Whether a day has snow, or bare ground, shows in its extreme depths.
    snow = sensor_days.where(is_snow).select(F.lit(None).cast("string").alias("network"), "site", "sensor_id",
                                             F.col("date").cast("timestamp").alias("ts"), F.explode(F.array("low", "high")).alias("value"))
    return probes.drop_snow_days(days, snow, literal_snow).select("site", "date", "SWC", "TS")


def _same(a: Column, b: Column) -> Column:
    return F.coalesce(F.abs(a - b) <= ROUNDING, a.isNull() & b.isNull())


def changed_days(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows to store so that ``before`` becomes ``now``: new and altered site-days, and deletions."""
    old, new = before.alias("old"), now.alias("new")
    pairs = old.join(new, (F.col("old.site") == F.col("new.site")) & (F.col("old.date") == F.col("new.date")), "full")
    gone, added = F.col("new.date").isNull(), F.col("old.date").isNull()
    same = _same(F.col("old.SWC"), F.col("new.SWC")) & _same(F.col("old.TS"), F.col("new.TS"))
    return (pairs.where(gone | added | ~same)
            .select(*[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("site", "date")], "new.SWC", "new.TS", gone.alias("_deleted")))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store_dir: str,
                settings: Settings = DEFAULT) -> None:
    """Store the batch, renew the summaries of its sensor-days, and record which site-days change."""
    received_dir, sensors_dir, changes_dir = (join_path(store_dir, part) for part in ("received", "sensors", "changes"))
    touched, readings, at_most = receive(spark, batch.where(F.col("network") == settings.network), batch_id, received_dir)
    sinks.append_changes(summarize_sensor_days(readings.dropna(subset=[*probes.SENSOR_KEYS, "ts"]), settings, at_most), batch_id, sensors_dir)

    sensor_days = sinks.latest_rows(sinks.read_before(spark, sensors_dir, SENSOR_DAYS, batch_id + 1), SENSOR_DAY)
    before = spark.createDataFrame([], STORE_SCHEMA)
    if sinks.path_exists(spark, changes_dir):
        before = sinks.latest_rows(sinks.read_before(spark, changes_dir, STORE_SCHEMA, batch_id), ["site", "date"]).where(~F.col("_deleted"))
    if not settings.literal_snow:  # by the literal rule, a first snow sensor changes the days of all sites
        sites = touched.select("site").distinct()
        sensor_days, before = (df.join(sites, "site", "left_semi") for df in (sensor_days, before))
    sinks.append_changes(changed_days(before, site_days(sensor_days, settings.literal_snow)), batch_id, changes_dir)


def start(spark: SparkSession, input_dir: str, store_dir: str, checkpoint_dir: str,
          settings: Settings = DEFAULT, files_per_trigger: int = 1, available_now: bool = True):
    """Watch ``input_dir`` for reading files and merge each batch into the stored table."""
    readings = (spark.readStream.schema(PROBE_READINGS)
                .option("maxFilesPerTrigger", files_per_trigger).parquet(input_dir))
    writer = (readings.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, k: merge_batch(spark, df, k, store_dir, settings)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The daily table as of the last committed batch."""
    changes = sinks.read_changes(spark, join_path(store_dir, "changes"), STORE_SCHEMA)
    return (sinks.latest_rows(changes, ["site", "date"]).where(~F.col("_deleted"))
            .select("site", "date", "SWC", "TS"))
