"""Probe-network ingest: long sensor readings to one daily row per site.

Plan shape: one scan with the network / variable / depth predicates pushed
into Parquet, a de-duplication, one aggregation per sensor and day (map-side
partial aggregation keeps the dense site from overloading a task), and then
only daily-grain data is joined or windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moistura.functions.scalar import is_good_reading
from moistura.functions.series import daily_calendar, fill_calendar_gaps

SOIL_MOISTURE = "soil_moisture"
SOIL_TEMPERATURE = "soil_temperature"
SNOW_DEPTH = "snow_depth"
SURFACE_DEPTH = (0.0, 0.05)
SENSOR_KEYS = ["site", "sensor_id", "variable"]
#: Readings among which a task looks for copies, about 400 bytes each: this bounds its memory.
TASK_READINGS = 1_000_000


def select_sensors(readings: DataFrame, network: str | None = None,
                   variables: list[str] | None = None,
                   depth: tuple[float, float] | None = None) -> DataFrame:
    """Readings of one network, some variables and sensors inside ``[lo, hi]`` metres."""
    return readings.where(is_selected(network, variables, depth))


def is_selected(network: str | None = None, variables: list[str] | None = None, depth: tuple[float, float] | None = None) -> Column:
    """The condition of ``select_sensors``."""
    cond = F.lit(True)
    if network is not None:
        cond = cond & (F.col("network") == network)
    if variables is not None:
        cond = cond & F.col("variable").isin(list(variables))
    if depth is not None:
        lo, hi = depth
        cond = cond & (F.col("depth_from") >= lo) & (F.col("depth_to") <= hi)
    return cond


def keep_good_readings(readings: DataFrame) -> DataFrame:
    """Rows whose flag is exactly ``G`` and whose value is a number."""
    return readings.where(is_good_reading())


def good_readings(readings: DataFrame, network: str | None, variables: list[str] | None,
                  depth: tuple[float, float] | None, distinct: bool = True) -> DataFrame:
    """Selected, good, optionally de-duplicated readings (identical rows count once).

    All readings are counted first, which reads no values of a Parquet table.
    """
    out = keep_good_readings(select_sensors(readings, network, variables, depth))
    return unique_readings(out, readings.count()) if distinct else out


def unique_readings(readings: DataFrame, at_most: int) -> DataFrame:
    """Identical rows once.

    Readings are dealt by sensor and day before copies are looked for: nearly
    all differ, so a search where they are read would hold every row in memory
    and drop hardly any. There are at least ``spark.sql.shuffle.partitions``
    parts, and more where ``at_most`` readings would make them large.
    """
    parts = max(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-at_most // TASK_READINGS))
    return (readings.withColumn("_day", F.to_date("ts")).repartition(parts, "site", "sensor_id", "_day")
            .dropDuplicates().drop("_day"))


def station_catalog(stations: DataFrame, network: str) -> DataFrame:
    """One network's stations with coordinates; repeated identical rows give one row."""
    return (stations.where(F.col("network") == network)
            .select("site", "longitude", "latitude").distinct())


def sensor_daily_means(good: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per sensor and day: count and mean of good values.

    Every day from the sensor's first to its last good day gets a row; days
    without readings have ``n = 0`` and a null mean.
    """
    keys = keys or SENSOR_KEYS
    daily = (good.groupBy(*keys, F.to_date("ts").alias("date"))
             .agg(F.count("*").alias("n"), F.avg("value").alias("mean_value")))
    return (fill_calendar_gaps(daily, keys)
            .select(*keys, "date", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "mean_value"))


def moisture_temperature_days(sensor_days: DataFrame, scale: float = 100.0) -> DataFrame:
    """Site-day means over sensors: SWC (moisture x ``scale``) and TS.

    Days exist where a moisture sensor has a (possibly empty) day; days with
    temperature only are left out. One aggregation replaces the left join of
    two per-variable tables, and several sensors never multiply rows.
    """
    var = F.col("variable")
    return (sensor_days.groupBy("site", "date")
            .agg((F.avg(F.when(var == SOIL_MOISTURE, F.col("mean_value"))) * scale).alias("SWC"),
                 F.avg(F.when(var == SOIL_TEMPERATURE, F.col("mean_value"))).alias("TS"),
                 F.max((var == SOIL_MOISTURE).cast("int")).alias("_has_moisture"))
            .where("_has_moisture = 1")
            .drop("_has_moisture"))


def is_surface_snow() -> Column:
    """Snow-depth reading at the surface (depth 0 to 0), any flag."""
    return (F.col("variable") == SNOW_DEPTH) & (F.col("depth_from") == 0) & (F.col("depth_to") == 0)


def snow_readings(readings: DataFrame, network: str | None = None) -> DataFrame:
    """Surface snow-depth readings (depth 0 to 0), any flag, identical rows once."""
    out = readings.where(is_surface_snow())
    if network is not None:
        out = out.where(F.col("network") == network)
    return out.dropDuplicates()


def daily_snow_counts(snow: DataFrame) -> DataFrame:
    """Per network, site and day: readings, readings with snow (depth > 0), snow day flag."""
    v = F.col("value")
    is_snow = v.isNotNull() & ~F.isnan(v) & (v > 0)
    return (snow.groupBy("network", "site", F.to_date("ts").alias("date"))
            .agg(F.count("*").alias("readings"),
                 F.count_if(is_snow).alias("snow_readings"))
            .withColumn("snow_day", F.col("snow_readings") > 0))


def drop_snow_days(daily: DataFrame, snow: DataFrame, literal: bool = False) -> DataFrame:
    """Remove snow-covered site-days.

    Default: drop a site-day whose snow count says snow (depth > 0); days
    without snow data stay. ``literal=True`` keeps, when any snow sensor
    exists, only site-days inside a snow sensor's span of that site and with no
    reading at depth <= 0 that day.
    """
    if not literal:
        snowy = daily_snow_counts(snow).where("snow_day").select("site", "date")
        return daily.join(snowy, ["site", "date"], "left_anti")
    v = F.col("value")
    days = snow.select("site", "sensor_id", F.to_date("ts").alias("date"), v)
    spans = days.groupBy("site", "sensor_id").agg(F.min("date").alias("start_date"),
                                                  F.max("date").alias("end_date"))
    covered = daily_calendar(spans, ["site"]).distinct()
    bare = days.where(v <= 0).select("site", "date").distinct()
    # With no snow sensor at all the literal rule keeps every day; probing for
    # one row decides the plan branch without reading the table.
    if not snow.take(1):
        return daily
    return (daily.join(covered, ["site", "date"], "left_semi")
            .join(bare, ["site", "date"], "left_anti"))


def site_extents(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Catalog rows: coordinates and the first and last day of each site's daily rows."""
    spans = daily.groupBy("site").agg(F.min("date").alias("start_date"),
                                      F.max("date").alias("end_date"))
    return (stations.join(spans, "site", "inner")
            .select("site", "latitude", "longitude", "start_date", "end_date"))


def ingest_probes(readings: DataFrame, network: str, depth: tuple[float, float] = SURFACE_DEPTH,
                  literal_snow: bool = False) -> DataFrame:
    """Raw probe readings of one network to daily ``(site, date, SWC, TS)``, snow days removed."""
    good = good_readings(readings, network, [SOIL_MOISTURE, SOIL_TEMPERATURE], depth)
    days = moisture_temperature_days(sensor_daily_means(good))
    snow = snow_readings(readings, network)
    return drop_snow_days(days, snow, literal=literal_snow).select("site", "date", "SWC", "TS")


def moisture_sensor_days(readings: DataFrame, network: str | None = None) -> DataFrame:
    """Daily mean soil moisture of every sensor at any depth."""
    good = good_readings(readings, network, [SOIL_MOISTURE], None)
    keys = ["network", "site", "depth_from", "depth_to", "sensor_id"]
    return good.groupBy(*keys, F.to_date("ts").alias("date")).agg(F.avg("value").alias("mean_value"))


def depth_profile(readings: DataFrame, scale: float = 100.0) -> DataFrame:
    """Daily soil moisture per site and sensor depth, over every network and depth."""
    return (moisture_sensor_days(readings).groupBy("network", "site", "depth_from", "depth_to", "date")
            .agg((F.avg("mean_value") * scale).alias("SWC"),
                 F.count("*").cast("int").alias("sensors")))


def root_zone(sensor_days: DataFrame, scale: float = 100.0) -> DataFrame:
    """Per site and day: the mean over sensor depths, each weighted by the soil layer it stands for.

    A sensor's depth is the middle of its range, to the millimetre; sensors at
    one depth are averaged. A layer reaches halfway to the depths above and
    below that have a value that day, the first from the surface and the last
    down to its own depth.
    """
    depth = F.round((F.col("depth_from") + F.col("depth_to")) * 500).cast("long").alias("mm")
    levels = (sensor_days.where("depth_from >= 0").groupBy("site", "date", depth)
              .agg((F.avg("mean_value") * scale).alias("value")))
    by_depth = Window.partitionBy("site", "date").orderBy("mm")
    # Twice the layer's thickness is the distance between its neighbours, with the first depth mirrored at the surface.
    above = F.coalesce(F.lag("mm").over(by_depth), -F.col("mm"))
    below = F.coalesce(F.lead("mm").over(by_depth), F.col("mm"))
    return (levels.withColumn("weight", below - above).groupBy("site", "date")
            .agg(F.coalesce(F.try_divide(F.sum(F.col("value") * F.col("weight")), F.sum("weight")), F.avg("value")).alias("root_zone"),
                 F.count("*").cast("int").alias("levels"), (F.max("mm") / 1000).alias("deepest")))


def measured_moisture_days(readings: DataFrame, depth: tuple[float, float] = SURFACE_DEPTH, scale: float = 100.0) -> DataFrame:
    """Measured soil moisture (network, site, date, SWC) of every network's site-days, snow days removed."""
    good = good_readings(readings, None, [SOIL_MOISTURE], depth)
    sensors = (good.groupBy("network", "site", "sensor_id", F.to_date("ts").alias("date"))
               .agg(F.avg("value").alias("mean_value")))
    days = sensors.groupBy("network", "site", "date").agg((F.avg("mean_value") * scale).alias("SWC"))
    snowy = daily_snow_counts(snow_readings(readings)).where("snow_day")
    return days.join(snowy, ["network", "site", "date"], "left_anti")


def site_representativeness(days: DataFrame) -> DataFrame:
    """Per network and site: how closely the site follows its network's mean soil moisture over time.

    A site's difference on a day is its departure from the mean of all sites
    measured that day, relative to that mean. ``error`` joins the mean and the
    spread of its differences; the smaller, the better the site stands for its
    network. Days with one measured site, or a mean of 0, say nothing.
    """
    together = Window.partitionBy("network", "date")
    mean = F.avg("SWC").over(together)
    usable = (F.count("*").over(together) > 1) & (mean != 0)
    return (days.select("network", "site", F.when(usable, F.try_divide(F.col("SWC") - mean, mean)).alias("difference"))
            .groupBy("network", "site")
            .agg(F.count("difference").alias("days"), F.avg("difference").alias("mean_difference"),
                 F.stddev_samp("difference").alias("deviation"))
            .withColumn("error", F.hypot("mean_difference", "deviation")))
