"""Daily feature assembly: remote variables per site and day, then the compiled table.

Per-variable daily series are merged in long form with one aggregation keyed
by ``(site, date)`` instead of a chain of outer joins. The calendar rows ride
along in the same union, so the dense grid costs no extra join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moistura.functions.scalar import convert_units, normalized_difference
from moistura.functions.series import dry_days, interpolate_gaps

REMOTE_VARIABLES = ["TS", "TA", "P", "VV", "VH", "NDVI", "NDWI", "DD"]
GROUND_ORDER = ["SWC", "TS", "TA", "P"]
KELVIN = 273.15


def thermal_variables(first: DataFrame) -> DataFrame:
    """Surface temperature in degC from the scaled kelvin band."""
    return first.select("site", "date",
                        convert_units("LST_Day_1km", 0.02, -KELVIN).alias("TS"))


def reanalysis_variables(first: DataFrame) -> DataFrame:
    """Air temperature in degC and precipitation in mm per day."""
    return first.select("site", "date",
                        convert_units("mean_2m_air_temperature", 1.0, -KELVIN).alias("TA"),
                        convert_units("total_precipitation", 1000.0).alias("P"))


def radar_variables(first: DataFrame) -> DataFrame:
    """Backscatter in dB, unchanged."""
    return first.select("site", "date", "VV", "VH")


def optical_variables(first: DataFrame) -> DataFrame:
    """Vegetation index and vegetation water index from (masked) reflectances."""
    return first.select("site", "date",
                        normalized_difference("B8", "B4").alias("NDVI"),
                        normalized_difference("B8A", "B11").alias("NDWI"))


def merge_on_calendar(calendar: DataFrame, frames: list[DataFrame],
                      variables: list[str]) -> DataFrame:
    """Wide ``(site, date, *variables)`` with one row per calendar row.

    Every frame is ``(site, date, <some variables>)`` with at most one row per
    site and day; variables missing from all frames stay null columns.
    """
    long_parts = [calendar.select("site", "date", F.lit("_calendar").alias("variable"),
                                  F.lit(None).cast("double").alias("value"))]
    for frame in frames:
        present = [v for v in variables if v in frame.columns]
        if present:
            long_parts.append(frame.unpivot(["site", "date"], present, "variable", "value"))
    merged = long_parts[0]
    for part in long_parts[1:]:
        merged = merged.unionByName(part)
    aggs = [F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in variables]
    # Partitioning by site serves both this aggregate and the per-site windows that
    # follow, so the daily grain is shuffled once; a site holds at most a few
    # thousand days per variable, so this key cannot skew.
    return (merged.repartition("site").groupBy("site", "date")
            .agg(F.max((F.col("variable") == "_calendar").cast("int")).alias("_cal"), *aggs)
            .where("_cal = 1").drop("_cal"))


def assemble_remote(calendar: DataFrame, frames: list[DataFrame], variables: list[str],
                    interpolate_index: bool = True, limit: int = 30) -> DataFrame:
    """Requested remote variables on the dense calendar, indices gap-filled, dry days counted."""
    base = [v for v in variables if v != "DD"]
    if "DD" in variables and "P" not in base:
        base.append("P")
    out = merge_on_calendar(calendar, frames, base)
    if interpolate_index:
        for v in ("NDVI", "NDWI"):
            if v in base:
                out = interpolate_gaps(out, v, limit)
    if "DD" in variables:
        out = dry_days(out, "P")
    return out.select("site", "date", *variables)


def resolve_variables(ground_columns: list[str], variables: list[str],
                      overwrite: bool = False) -> tuple[list[str], list[str]]:
    """Split requested variables into those taken from the ground and from remote sensing.

    A ground column wins over the remote one of the same name unless ``overwrite``.
    """
    ground = [v for v in variables if v in ground_columns and not overwrite]
    remote = [v for v in variables if v not in ground]
    return ground, remote


def compile_features(remote: DataFrame, ground: DataFrame, ground_columns: list[str],
                     variables: list[str], overwrite: bool = False) -> DataFrame:
    """Ground values joined onto the dense remote calendar; columns ordered SWC, TS, TA, P, rest."""
    from_ground, from_remote = resolve_variables(ground_columns, variables, overwrite)
    ground_cols = ["SWC", *[v for v in from_ground if v != "SWC"]]
    joined = (remote.select("site", "date", *from_remote)
              .join(ground.select("site", "date", *ground_cols), ["site", "date"], "left"))
    ordered = [c for c in GROUND_ORDER if c in ground_cols or c in from_remote]
    rest = [v for v in variables if v not in ordered]
    return joined.select("site", "date", *ordered, *rest)
