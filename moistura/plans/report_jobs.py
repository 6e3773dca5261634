"""Report jobs over the probe archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moistura.operators import reports
from moistura.sources.tables import Tables


def sensor_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings carry each exact flag, per network and variable."""
    return reports.flag_profile(Tables(spark, data_dir).probe_readings)


def repeated_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries per network and site."""
    return reports.repeated_rows(Tables(spark, data_dir).probe_readings)


def approx_moisture_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate soil-moisture percentiles per site across the archive."""
    return reports.moisture_percentiles(Tables(spark, data_dir).probe_readings)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of sensors reporting good data per network and day."""
    return reports.active_sensors(Tables(spark, data_dir).probe_readings)
