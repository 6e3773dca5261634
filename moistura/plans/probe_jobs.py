"""Probe-network jobs: station list, daily station table, site catalog and their exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moistura.functions.series import daily_calendar, departures, interpolate_gaps, seasonal_percentile, smooth_series
from moistura.operators import probes
from moistura.schemas import PROBE_DAILY, SITE_CATALOG
from moistura.settings import DEFAULT, Settings
from moistura.sources.exports import save_and_reload, site_catalog_path, station_table_path
from moistura.sources.tables import Tables

RADAR_FIRST_DAY = "2014-10-03"
OPTICAL_FIRST_DAY = "2017-03-28"


def good_surface_readings(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                          variable: str = probes.SOIL_MOISTURE) -> DataFrame:
    """One variable's good readings from the network's sensors inside the depth range."""
    t = Tables(spark, data_dir)
    return (probes.good_readings(t.probe_readings, settings.network, [variable], settings.depth,
                                 distinct=False)
            .select("site", "sensor_id", "depth_from", "depth_to", "ts", "value"))


def sensor_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's daily count and mean of good readings, empty days inside its record kept."""
    t = Tables(spark, data_dir)
    good = probes.good_readings(t.probe_readings, None,
                                [probes.SOIL_MOISTURE, probes.SOIL_TEMPERATURE], None)
    return probes.sensor_daily_means(good)


def network_station_list(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """The network's stations with coordinates."""
    return probes.station_catalog(Tables(spark, data_dir).stations, settings.network)


def _surface_sensor_days(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    t = Tables(spark, data_dir)
    good = probes.good_readings(t.probe_readings, settings.network,
                                [probes.SOIL_MOISTURE, probes.SOIL_TEMPERATURE], settings.depth)
    return probes.sensor_daily_means(good)


def moisture_temperature_days(spark: SparkSession, data_dir: str,
                              settings: Settings = DEFAULT) -> DataFrame:
    """Site-day soil moisture (%) and soil temperature before snow removal."""
    return probes.moisture_temperature_days(_surface_sensor_days(spark, data_dir, settings))


def daily_snow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snow-covered readings per network, site and day."""
    snow = probes.snow_readings(Tables(spark, data_dir).probe_readings)
    return probes.daily_snow_counts(snow)


def snow_free_days(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                   literal: bool = False) -> DataFrame:
    """Moisture and temperature days with snow-covered site-days removed."""
    days = moisture_temperature_days(spark, data_dir, settings)
    snow = probes.snow_readings(Tables(spark, data_dir).probe_readings, settings.network)
    return probes.drop_snow_days(days, snow, literal=literal).select("site", "date", "SWC", "TS")


def build_probe_daily(spark: SparkSession, data_dir: str,
                      settings: Settings = DEFAULT) -> DataFrame:
    """The daily station table as a lazy plan (not written)."""
    readings = Tables(spark, data_dir).probe_readings
    return probes.ingest_probes(readings, settings.network, settings.depth,
                                literal_snow=settings.literal_snow)


def write_probe_daily(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the daily station table under its agreed name and return the reloaded table."""
    path = station_table_path(spark, settings.project_name, "ISMN")
    return save_and_reload(build_probe_daily(spark, data_dir, settings), path, PROBE_DAILY)


def write_probe_catalog(spark: SparkSession, data_dir: str, daily: DataFrame,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Write the site catalog derived from a daily table and return the reloaded catalog."""
    stations = network_station_list(spark, data_dir, settings)
    catalog = probes.site_extents(daily, stations)
    path = site_catalog_path(spark, settings.project_name, "ISMN")
    return save_and_reload(catalog, path, SITE_CATALOG)


def probe_daily_station_table(spark: SparkSession, data_dir: str,
                              settings: Settings = DEFAULT) -> DataFrame:
    """Raw readings of one network to one row per site and day, snow days removed, written."""
    return write_probe_daily(spark, data_dir, settings)


def probe_site_catalog(spark: SparkSession, data_dir: str,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Coordinates and first / last day of each site's daily record, written as a table."""
    daily = write_probe_daily(spark, data_dir, settings)
    return write_probe_catalog(spark, data_dir, daily, settings)


def station_table_export(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Save the daily station table under ``<project>_ISMN_Dataframe`` and reload it."""
    return write_probe_daily(spark, data_dir, settings)


def site_catalog_export(spark: SparkSession, data_dir: str,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Save the site catalog under ``<project>_ISMN_site_info`` and reload it."""
    return probe_site_catalog(spark, data_dir, settings)


def catalog_plan(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The site catalog as a lazy plan over the raw tables (nothing written)."""
    stations = network_station_list(spark, data_dir, settings)
    return probes.site_extents(build_probe_daily(spark, data_dir, settings), stations)


def site_daily_calendar(spark: SparkSession, data_dir: str,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Every catalog site and every day of its record."""
    return daily_calendar(catalog_plan(spark, data_dir, settings), ["site"])


def mission_gate_of(catalog: DataFrame) -> DataFrame:
    """Whether radar and optical missions started before each site's record ended."""
    return catalog.select("site",
                          (F.col("end_date") > F.lit(RADAR_FIRST_DAY).cast("date")).alias("radar"),
                          (F.col("end_date") > F.lit(OPTICAL_FIRST_DAY).cast("date")).alias("optical"))


def mission_gate(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per catalog site: can radar and optical products cover it."""
    return mission_gate_of(catalog_plan(spark, data_dir, settings))


def smoothed_climate_series(spark: SparkSession, data_dir: str,
                            settings: Settings = DEFAULT) -> DataFrame:
    """15-row moving means of SWC and TS per site, rows i-11 .. i+3."""
    daily = build_probe_daily(spark, data_dir, settings)
    return smooth_series(daily, ["SWC", "TS"]).select("site", "date", "SWC_smooth", "TS_smooth")


def fill_moisture_gaps(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                       limit: int = 2) -> DataFrame:
    """Daily SWC on the dense calendar with short gaps linearly filled."""
    daily = build_probe_daily(spark, data_dir, settings)
    stations = network_station_list(spark, data_dir, settings)
    calendar = daily_calendar(probes.site_extents(daily, stations), ["site"])
    swc = calendar.join(daily.select("site", "date", "SWC"), ["site", "date"], "left")
    return interpolate_gaps(swc, "SWC", limit, out="SWC_filled").select(
        "site", "date", "SWC", "SWC_filled")


def daily_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily soil moisture per site and sensor depth, all networks and depths."""
    return probes.depth_profile(Tables(spark, data_dir).probe_readings)


def root_zone_moisture(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Depth-weighted soil moisture of the whole sensor profile per site and day, beside the surface value."""
    profile = probes.root_zone(probes.moisture_sensor_days(Tables(spark, data_dir).probe_readings, settings.network))
    surface = build_probe_daily(spark, data_dir, settings).select("site", "date", "SWC")
    return profile.join(surface, ["site", "date"], "left").select("site", "date", "root_zone", "SWC", "levels", "deepest")


def moisture_anomaly_days(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                          deviations: float = 2.0) -> DataFrame:
    """Days on which a site's soil moisture departs unusually far from its own smoothed series."""
    smooth = smooth_series(build_probe_daily(spark, data_dir, settings), ["SWC"])
    return departures(smooth, "SWC", "SWC_smooth", deviations).select("site", "date", "SWC", "SWC_smooth", "score")


def seasonal_moisture_percentile(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Drought state of every measured day: its soil moisture as a percentile of the site's same-season days of all years."""
    days = probes.measured_moisture_days(Tables(spark, data_dir).probe_readings, settings.depth)
    return seasonal_percentile(days, "SWC", ["network", "site"]).select(
        "network", "site", "date", "SWC", "percentile", "season_days", "years")


def representative_stations(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """How well each station stands for its network's soil moisture over time, to compare with coarse satellite cells."""
    return probes.site_representativeness(probes.measured_moisture_days(Tables(spark, data_dir).probe_readings, settings.depth))
