"""Tables written under agreed names in the workspace and read back with declared schemas.

A table's folder holds one folder per write, its versions, and a short log that
names the current one. A write replaces a table by adding a version and then
its line in the log. So a result that is still being read keeps its files, a
write that fails leaves the old table in place, and a rerun after a failure
leaves exactly one current copy. Earlier versions stay until someone removes
them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moistura.session import join_path, workspace

VERSION_LOG = "number long, version string"


def station_table_path(spark: SparkSession, project: str, source: str) -> str:
    return workspace(spark, f"{project}_{source}_Dataframe")


def site_catalog_path(spark: SparkSession, project: str, source: str) -> str:
    return workspace(spark, f"{project}_{source}_site_info")


def compiled_path(spark: SparkSession, project: str) -> str:
    return workspace(spark, f"{project}_compiled_dataframe")


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """The table's versions by number, the current one last; a log has one short line per write."""
    try:
        rows = spark.read.schema(VERSION_LOG).json(join_path(path, "log")).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r["number"], r["version"]) for r in rows)


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the current copy of the table at ``path``; fails by name if none was ever written."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table has been saved as {path}")
    return join_path(path, versions[-1][1])


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` and return the new copy's folder; CSV keeps a header and writes nulls as empty fields."""
    if partition_by:
        # Rebalance on the partition columns: AQE merges small partitions and splits
        # skewed ones, so each output folder gets a few well-sized files.
        df = df.hint("rebalance", *partition_by)
    version = f"version-{uuid.uuid4().hex}"
    writer = df.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(join_path(path, version))
    spark = df.sparkSession
    number = max((n for n, _ in _versions(spark, path)), default=0) + 1
    spark.createDataFrame([(number, version)], VERSION_LOG).coalesce(1).write.mode("append").json(join_path(path, "log"))
    return join_path(path, version)


def _read(spark: SparkSession, folder: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("dateFormat", "yyyy-MM-dd")
    return reader.load(folder)


def read_written(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Reload the current copy of a written table with its declared schema."""
    return _read(spark, current_version(spark, path), schema, fmt)


def save_and_reload(df: DataFrame, path: str, schema: T.StructType, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Write, then read this very copy back: the result no longer carries the upstream lineage."""
    folder = write_table(df.select(*schema.fieldNames()), path, fmt, partition_by)
    return _read(df.sparkSession, folder, schema, fmt)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """The model's input sheet from CSV with its declared schema; dates stay text for strict parsing."""
    from moistura.schemas import TRAINING_TABLE
    return spark.read.schema(TRAINING_TABLE).option("header", True).csv(path)
