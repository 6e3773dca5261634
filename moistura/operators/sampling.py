"""Point extraction: the value of every scene at each site's cell.

Sites are matched to scenes without a cross join. Each scene's footprint (its
origin, cell size and the pixel extent seen in its pixel table) is exploded
onto the coarse tiles it overlaps, each site onto its own tile, and the two
meet on an equi-join of the tile key. The exact cell test then runs on the few
candidate pairs, which finally meet the pixel table on ``(scene_id, x, y)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moistura.functions.scalar import epoch_ms_to_date, nan_to_null
from moistura.session import reliable_checkpoint

PRODUCT_BANDS: dict[str, list[str]] = {
    "optical_sr": ["B4", "B8", "B8A", "B11"],
    "radar_grd": ["VV", "VH"],
    "thermal_lst": ["LST_Day_1km"],
    "reanalysis_daily": ["mean_2m_air_temperature", "total_precipitation"],
}
DEFAULT_TILE_DEGREES = 1.0
#: Size up to which a derived side of a join is broadcast. A job has many such joins, and each sends its side through the driver.
BROADCAST_BYTES = 8 << 20


def scene_footprints(scenes: DataFrame, pixels: DataFrame, product: str) -> DataFrame:
    """One row per scene of ``product`` with its day and pixel extent.

    A scene listed more than once counts by its earliest time.
    """
    extent = pixels.groupBy("scene_id").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                            F.min("y").alias("y0"), F.max("y").alias("y1"))
    rows = (scenes.where(F.col("product") == product)
            .groupBy("product", "scene_id")
            .agg(F.min(F.struct("time_ms", "origin_lon", "origin_lat", "cell_size")).alias("first"))
            .select("product", "scene_id", "first.*"))
    return (rows.join(extent, "scene_id", "inner")
            .withColumn("date", epoch_ms_to_date("time_ms")))


def _tile(c: Column, tile: float) -> Column:
    return F.floor(c / F.lit(tile))


def site_scene_candidates(footprints: DataFrame, sites: DataFrame,
                          tile: float = DEFAULT_TILE_DEGREES) -> DataFrame:
    """Pairs of site and scene where the site's cell lies in the scene's pixel extent.

    ``sites`` has ``site, longitude, latitude, start_date, end_date``; a scene counts
    when its day is in ``[start_date, end_date)``.
    """
    cs = F.col("cell_size")
    lon0 = F.col("origin_lon") + (F.col("x0") - 1) * cs
    lon1 = F.col("origin_lon") + (F.col("x1") + 2) * cs
    lat0 = F.col("origin_lat") + (F.col("y0") - 1) * cs
    lat1 = F.col("origin_lat") + (F.col("y1") + 2) * cs
    scene_tiles = footprints.select(
        "*", F.explode(F.sequence(_tile(lon0, tile), _tile(lon1, tile))).alias("tx")
    ).select("*", F.explode(F.sequence(_tile(lat0, tile), _tile(lat1, tile))).alias("ty"))
    # Pass ``sites`` through ``site_catalog_side`` (or any broadcast-hinted catalog): the
    # pairs are then made where the scenes are, so a tile crowded with scenes cannot
    # skew a task.
    site_tiles = sites.select("site", "longitude", "latitude", "start_date", "end_date",
                              _tile(F.col("longitude"), tile).alias("tx"),
                              _tile(F.col("latitude"), tile).alias("ty"))
    x = F.floor((F.col("longitude") - F.col("origin_lon")) / cs).cast("int")
    y = F.floor((F.col("latitude") - F.col("origin_lat")) / cs).cast("int")
    return (scene_tiles.join(site_tiles, ["tx", "ty"], "inner")
            .withColumn("x", x).withColumn("y", y)
            .where((F.col("x") >= F.col("x0")) & (F.col("x") <= F.col("x1"))
                   & (F.col("y") >= F.col("y0")) & (F.col("y") <= F.col("y1"))
                   & (F.col("date") >= F.col("start_date")) & (F.col("date") < F.col("end_date")))
            .select("site", "product", "scene_id", "time_ms", "date", "x", "y"))


def site_catalog_side(catalog: DataFrame) -> DataFrame:
    """Checkpoint the site catalog once per job and hint it for broadcast when its size allows.

    The hint survives later projections, so every tile join of the job reuses
    this one measurement.
    """
    return broadcast_if_small(catalog)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a derived side and broadcast it only when its rows, as text, fit in ``max_bytes``."""
    df = reliable_checkpoint(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def sample_at_sites(footprints: DataFrame, pixels: DataFrame, sites: DataFrame,
                    bands: list[str], tile: float = DEFAULT_TILE_DEGREES) -> DataFrame:
    """Wide samples: one row per (site, scene) whose pixel table has the site's cell."""
    candidates = broadcast_if_small(site_scene_candidates(footprints, sites, tile))
    types = dict(pixels.dtypes)
    px = pixels.select("scene_id", "x", "y",
                       *[nan_to_null(b).alias(b) if types[b] in ("double", "float") else F.col(b)
                         for b in bands])
    return (candidates.join(px, ["scene_id", "x", "y"], "inner")
            .select("site", "product", "scene_id", "time_ms", "date", *bands))


def to_long(samples: DataFrame, bands: list[str]) -> DataFrame:
    """One row per sample and band, null values kept."""
    return samples.unpivot(["site", "product", "scene_id", "time_ms", "date"], bands,
                           "band", "value")


def first_sample_per_day(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The sample with the smallest (time_ms, scene_id) per site, product and day.

    An aggregate with ``min_by`` rather than a ranking window: it is combined
    map-side and needs no sort.
    """
    keys = keys or ["site", "product", "date"]
    rest = [c for c in samples.columns if c not in keys]
    pick = F.min_by(F.struct(*rest), F.struct("time_ms", "scene_id"))
    return samples.groupBy(*keys).agg(pick.alias("_s")).select(*keys, "_s.*")
