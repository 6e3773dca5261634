"""Cloud and shadow masking on pixel tables ``(scene_id, x, y, bands...)``.

``x`` grows east and ``y`` north. Morphology never gathers a scene into one
task and never multiplies pixels by their neighbours: the layer is cut into
tiles with a margin as wide as the discs reach, many tiles travel to a task
together, and each tile is worked on as an array. A pixel is shuffled once, or
a few times if it lies on a margin.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moistura.functions.scalar import nan_to_null
from moistura.session import reliable_checkpoint

OPTICAL = "optical_sr"
CLOUD_LAYER = "optical_cloudprob"
RADAR = "radar_grd"
PIXEL_KEY = ["scene_id", "x", "y"]
OPTICAL_BANDS = ["B4", "B8", "B8A", "B11"]
WATER_CLASS = 6
#: Pixels along a coarse cell, in which cloud shadows are projected.
COARSE_CELL = 5
#: Pixels along a tile, and pixels that a task works on together, about as many as a tile has: this bounds its memory.
TILE_CELLS, TASK_PIXELS = 256, 100_000

# Task functions travel by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filter_optical_scenes(scenes: DataFrame, max_cloud: float = 80.0) -> DataFrame:
    """Optical scenes whose own cloudiness is at most ``max_cloud`` percent."""
    return (scenes.where((F.col("product") == OPTICAL) & (F.col("cloudy_pct") <= max_cloud))
            .select("scene_id", "time_ms", "cloudy_pct", "solar_azimuth").dropDuplicates())


def filter_radar_scenes(scenes: DataFrame) -> DataFrame:
    """Radar scenes in IW mode carrying both VV and VH."""
    pol = F.col("polarisations")
    return (scenes.where((F.col("product") == RADAR) & (F.col("instrument_mode") == "IW")
                         & F.array_contains(pol, "VV") & F.array_contains(pol, "VH"))
            .select("scene_id", "time_ms").dropDuplicates())


def usable_optical_scenes(scenes: DataFrame, max_cloud: float = 80.0) -> DataFrame:
    """Clear-enough optical scenes that have a cloud-probability layer (matched once)."""
    layers = scenes.where(F.col("product") == CLOUD_LAYER).select("scene_id")
    return filter_optical_scenes(scenes, max_cloud).join(layers, "scene_id", "left_semi")


def scene_grids(scenes: DataFrame) -> DataFrame:
    """One row per optical scene with its time and grid; a scene listed more than once counts by its earliest row."""
    return (scenes.where(F.col("product") == OPTICAL).groupBy("scene_id")
            .agg(F.min(F.struct("time_ms", "origin_lon", "origin_lat", "cell_size")).alias("first")).select("scene_id", "first.*"))


def attach_cloud_probability(optical_pixels: DataFrame, cloud_pixels: DataFrame,
                             usable: DataFrame) -> DataFrame:
    """Optical pixels of usable scenes with the cloud probability at the same cell."""
    px = optical_pixels.join(usable.select("scene_id"), "scene_id", "left_semi")
    return (px.join(cloud_pixels.select(*PIXEL_KEY, "probability"), PIXEL_KEY, "left")
            .select(*PIXEL_KEY, *OPTICAL_BANDS, "SCL", "probability"))


def flag_clouds(probability: str | Column = "probability", threshold: float = 50.0) -> Column:
    """Cloudy when probability exceeds the threshold (strict); no probability is not cloud."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.coalesce(p > threshold, F.lit(False))


def flag_dark_pixels(nir: str = "B8", scene_class: str = "SCL", nir_threshold: float = 0.15,
                     scale: float = 10_000.0) -> Column:
    """Dark non-water pixel: NIR below ``nir_threshold`` x scale; a null NIR is not dark."""
    return (F.coalesce(F.col(nir) < nir_threshold * scale, F.lit(False))
            & (F.col(scene_class) != WATER_CLASS))


def with_flags(pixels: DataFrame) -> DataFrame:
    return pixels.withColumn("cloud", flag_clouds()).withColumn("dark", flag_dark_pixels())


def disc_offsets(radius: float) -> list[tuple[int, int]]:
    r = int(math.floor(radius))
    return [(dx, dy) for dx in range(-r, r + 1) for dy in range(-r, r + 1)
            if dx * dx + dy * dy <= radius * radius]


def shaded_cells(flags: DataFrame, scenes: DataFrame, coarse: int = COARSE_CELL, steps: int = 10) -> DataFrame:
    """Coarse cells ``(scene_id, cx, cy)`` in the shade of a cloudy coarse cell.

    A cloudy coarse cell ``(cx, cy)`` shades ``(cx - round(k cos t), cy - round(k sin t))``
    for ``k = 0..steps`` with ``t = 90 - solar azimuth`` (degrees), i.e. cells lying
    away from the sun.
    """
    az = scenes.select("scene_id", "solar_azimuth").dropDuplicates(["scene_id"])
    cloudy = flags.where("cloud").select("scene_id", *_coarse(coarse)).distinct()
    theta = F.radians(F.lit(90.0) - F.col("solar_azimuth"))
    k = F.col("k").cast("double")
    return (cloudy.join(az, "scene_id", "inner")
            .select("scene_id", "cx", "cy", theta.alias("theta"),
                    F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
            .select("scene_id",
                    (F.col("cx") - F.round(k * F.cos("theta"))).cast("long").alias("cx"),
                    (F.col("cy") - F.round(k * F.sin("theta"))).cast("long").alias("cy"))
            .distinct())


def _coarse(coarse: int) -> list[Column]:
    return [F.floor(F.col("x") / coarse).alias("cx"), F.floor(F.col("y") / coarse).alias("cy")]


def project_shadows(flags: DataFrame, scenes: DataFrame, coarse: int = COARSE_CELL, steps: int = 10) -> DataFrame:
    """Add ``shadow``: dark pixels whose coarse cell is shaded."""
    shaded = shaded_cells(flags, scenes, coarse, steps).withColumn("_shaded", F.lit(True))
    return (flags.select("*", *_coarse(coarse)).join(shaded, ["scene_id", "cx", "cy"], "left")
            .withColumn("shadow", F.col("dark") & F.col("_shaded").isNotNull()).drop("cx", "cy", "_shaded"))


def open_arrays(tile: np.ndarray, x: np.ndarray, y: np.ndarray, value: np.ndarray,
                erosion: float, dilation: float) -> tuple[np.ndarray, np.ndarray]:
    """Erode and then dilate the pixels of several tiles at once: (eroded, dilated) per pixel.

    A pixel is eroded if it is set and so is every pixel around it that its tile
    has; it is dilated if an eroded one lies near.
    """
    pad = int(max(erosion, dilation))
    numbers, tile = np.unique(tile, return_inverse=True)
    low_x, low_y, high_x, high_y = (np.full(len(numbers), start, dtype=np.int64) for start in (1 << 40, 1 << 40, -(1 << 40), -(1 << 40)))
    for low, high, at in ((low_x, high_x, x), (low_y, high_y, y)):
        np.minimum.at(low, tile, at)
        np.maximum.at(high, tile, at)
    height = high_y - low_y + 1 + 2 * pad
    area = (high_x - low_x + 1 + 2 * pad) * height
    place = (np.cumsum(area) - area)[tile] + (x - low_x[tile] + pad) * height[tile] + y - low_y[tile] + pad
    clear = np.zeros(area.sum(), dtype=bool)
    clear[place[~value]] = True
    set_ = np.flatnonzero(value)
    kept = np.ones(len(set_), dtype=bool)
    for dx, dy in disc_offsets(erosion):
        kept &= ~clear[place[set_] + dx * height[tile[set_]] + dy]
    eroded = np.zeros(len(value), dtype=bool)
    eroded[set_[kept]] = True
    near = np.zeros(len(clear), dtype=bool)
    for dx, dy in disc_offsets(dilation):
        near[place[eroded] + dx * height[tile[eroded]] + dy] = True
    return eroded, near[place]


def open_layer(pixels: DataFrame, value: str, erosion: float = 2.0, dilation: float = 5.0) -> DataFrame:
    """Add ``eroded`` and ``cloudmask``: the layer ``value`` eroded by one disc, then dilated by another.

    Cells that a scene lacks are ignored. Pixels are cut into tiles, each with
    the margin that the discs reach into. Tiles meet half a tile away from cell
    0, as scenes begin there and would be copied into tiles that hold nothing
    else. The rows stay in Arrow's columns; only keys and the layer become arrays.
    """
    margin = math.ceil(erosion) + math.ceil(dilation)
    size = TILE_CELLS
    tiles = lambda c: F.explode(F.sequence(*(F.floor((F.col(c) + size // 2 + reach) / size) for reach in (-margin, margin))))
    tasks = pixels.count() // TASK_PIXELS + 1
    tiled = pixels.withColumn("_tx", tiles("x")).withColumn("_ty", tiles("y"))
    tiled = tiled.withColumn("_tile", F.xxhash64("scene_id", "_tx", "_ty"))
    columns = pixels.columns

    def work(rows: pa.Table) -> pa.Table:
        tile, tx, ty, x, y = (rows[c].to_numpy() for c in ("_tile", "_tx", "_ty", "x", "y"))
        eroded, near = open_arrays(tile, x, y, rows[value].fill_null(False).to_numpy(), erosion, dilation)
        own = ((x + size // 2) // size == tx) & ((y + size // 2) // size == ty)
        kept = rows.select(columns).filter(pa.array(own))
        return kept.append_column("eroded", pa.array(eroded[own])).append_column("cloudmask", pa.array(near[own]))

    schema = T.StructType([*pixels.schema, T.StructField("eroded", T.BooleanType()), T.StructField("cloudmask", T.BooleanType())])
    opened = tiled.groupBy(F.pmod("_tile", F.lit(tasks)).alias("_task")).applyInArrow(work, schema)
    return opened.select(*[nan_to_null(c).alias(c) if kind in ("double", "float") else c for c, kind in opened.dtypes])


STAGES = ["flags", "shadow", "eroded", "cloudmask"]


def cloud_shadow_layers(optical_pixels: DataFrame, cloud_pixels: DataFrame, scenes: DataFrame,
                        max_cloud: float = 80.0, erosion_radius: float = 2.0,
                        dilation_radius: float = 5.0, until: str = "cloudmask") -> DataFrame:
    """Per optical pixel of usable scenes: cloud, dark, shadow, m, eroded and cloudmask flags.

    ``until`` stops the chain early (``flags``, ``shadow``, ``eroded``) so a job
    that needs an intermediate layer does not pay for the later joins.
    """
    stop = STAGES.index(until)
    # One row per usable scene: materialised once so every branch reads the same few rows.
    usable = reliable_checkpoint(usable_optical_scenes(scenes, max_cloud))
    flags = with_flags(attach_cloud_probability(optical_pixels, cloud_pixels, usable))
    if stop == 0:
        return flags
    # Read for the clouds, for the pixels in their shade, and to size the tiles.
    flags = reliable_checkpoint(flags)
    flags = project_shadows(flags, usable).withColumn("m", F.col("cloud") | F.col("shadow"))
    if stop == 1:
        return flags
    opened = open_layer(reliable_checkpoint(flags), "m", erosion_radius, dilation_radius)
    return opened.drop("cloudmask") if stop == 2 else opened


def apply_mask(layers: DataFrame, mask: str = "cloudmask",
               bands: list[str] | None = None) -> DataFrame:
    """Bands set to null where the mask is true."""
    bands = bands or OPTICAL_BANDS
    return layers.select(*PIXEL_KEY, mask,
                         *[F.when(~F.col(mask), F.col(b)).alias(b) for b in bands])


def reach_block(coarse: int = 5, steps: int = 10, erosion_radius: float = 2.0,
                dilation_radius: float = 5.0) -> int:
    """Block size (pixels) whose 3 x 3 neighbourhood holds everything the mask at a pixel reads.

    The mask at a pixel reads ``m`` within erosion + dilation radius; ``m`` reads
    coarse cells up to ``steps`` coarse cells further along the sun ray. The
    block is a multiple of the coarse cell so coarse cells are never cut.
    """
    reach = int(math.ceil(erosion_radius + dilation_radius))
    coarse_reach = steps + int(math.ceil(reach / coarse)) + 1
    need = coarse_reach * coarse + reach
    return int(math.ceil(need / coarse) * coarse)


def near_cells(pixels: DataFrame, cells: DataFrame, block: int) -> DataFrame:
    """Pixels in the 3 x 3 blocks around given ``(scene_id, x, y)`` cells (an equi-join on blocks)."""
    return in_blocks(pixels, near_blocks(cells, block), block)


def near_blocks(cells: DataFrame, block: int) -> DataFrame:
    """The distinct ``(scene_id, bx, by)`` blocks in the 3 x 3 neighbourhood of the cells."""
    nine = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1)])
    return (cells.select("scene_id", F.floor(F.col("x") / block).alias("bx"),
                         F.floor(F.col("y") / block).alias("by"))
            .select("scene_id", "bx", "by", F.explode(nine).alias("o"))
            .select("scene_id", (F.col("bx") + F.col("o.i")).alias("bx"),
                    (F.col("by") + F.col("o.j")).alias("by"))
            .distinct())


def in_blocks(pixels: DataFrame, blocks: DataFrame, block: int) -> DataFrame:
    """Pixels whose block is among ``blocks`` (pass a broadcast side when it is small)."""
    keyed = pixels.withColumn("bx", F.floor(F.col("x") / block)).withColumn(
        "by", F.floor(F.col("y") / block))
    return keyed.join(blocks, ["scene_id", "bx", "by"], "left_semi").drop("bx", "by")
