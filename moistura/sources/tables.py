"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moistura.schemas import TABLES
from moistura.session import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(join_path(data_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).probe_readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
