"""Remote-sensing jobs: scene filters, cloud masking, point samples and daily remote features.

Each product is scanned once for all sites. The site catalog is small and is
checkpointed once per job so every branch reads the same few rows instead of
recomputing the ground ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moistura.functions.scalar import epoch_ms_to_date, nan_to_null, normalized_difference
from moistura.functions.series import daily_calendar, dry_days
from moistura.operators import features, raster, sampling
from moistura.plans.probe_jobs import OPTICAL_FIRST_DAY, RADAR_FIRST_DAY, catalog_plan
from moistura.session import reliable_checkpoint, workspace
from moistura.settings import DEFAULT, Settings
from moistura.sources.exports import save_and_reload
from moistura.sources.tables import Tables

MASKED_OPTICAL = T.StructType([
    T.StructField("scene_id", T.StringType()), T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()), T.StructField("cloudmask", T.BooleanType()),
    *[T.StructField(b, T.DoubleType()) for b in raster.OPTICAL_BANDS],
    T.StructField("date", T.DateType()),
])


def checkpointed_catalog(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """The probe site catalog, materialised once in the checkpoint folder and hinted for
    broadcast when its counted size allows."""
    return sampling.site_catalog_side(catalog_plan(spark, data_dir, settings))


def _gate(catalog: DataFrame, first_day: str) -> DataFrame:
    return catalog.where(F.col("end_date") > F.lit(first_day).cast("date"))


# ---- scene filters and masking ------------------------------------------------------------

def optical_scene_filter(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Optical scenes clear enough to use by their own cloudiness figure."""
    return raster.filter_optical_scenes(Tables(spark, data_dir).scenes, settings.max_cloud)


def radar_scene_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """IW-mode radar scenes with both VV and VH."""
    return raster.filter_radar_scenes(Tables(spark, data_dir).scenes)


def _layers(spark: SparkSession, data_dir: str, settings: Settings, until: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return raster.cloud_shadow_layers(t.optical_pixels, t.cloud_pixels, t.scenes,
                                      settings.max_cloud, until=until)


def optical_with_cloud_probability(spark: SparkSession, data_dir: str,
                                   settings: Settings = DEFAULT) -> DataFrame:
    """Pixels of usable optical scenes with their cloud probability."""
    t = Tables(spark, data_dir)
    usable = raster.usable_optical_scenes(t.scenes, settings.max_cloud)
    return raster.attach_cloud_probability(t.optical_pixels, t.cloud_pixels, usable)


def cloud_and_dark_flags(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Cloudy and dark non-water flags per optical pixel."""
    return _layers(spark, data_dir, settings, "flags").select(*raster.PIXEL_KEY, "cloud", "dark")


def shadow_projection(spark: SparkSession, data_dir: str,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Cloud-shadow flag per optical pixel."""
    return _layers(spark, data_dir, settings, "shadow").select(*raster.PIXEL_KEY, "shadow")


def eroded_cloud_shadow(spark: SparkSession, data_dir: str,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Cloud-or-shadow after erosion with a disc of radius 2."""
    return _layers(spark, data_dir, settings, "eroded").select(*raster.PIXEL_KEY, "eroded")


def masked_optical_table(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Write the masked optical pixels partitioned by scene day and return them reloaded."""
    t = Tables(spark, data_dir)
    layers = _layers(spark, data_dir, settings, "cloudmask")
    days = raster.scene_grids(t.scenes.where(F.col("cloudy_pct") <= settings.max_cloud)) \
        .select("scene_id", epoch_ms_to_date("time_ms").alias("date"))
    masked = raster.apply_mask(layers).join(days, "scene_id", "inner")
    path = workspace(spark, f"{settings.project_name}_masked_optical_pixels")
    return save_and_reload(masked, path, MASKED_OPTICAL, partition_by=["date"])


def cloud_shadow_mask(spark: SparkSession, data_dir: str,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Cloud and shadow mask per optical pixel, applied to the bands; written by scene day."""
    return masked_optical_table(spark, data_dir, settings).select(
        *raster.PIXEL_KEY, "cloudmask", *raster.OPTICAL_BANDS)


def scene_mask_fraction(spark: SparkSession, data_dir: str,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Share of each usable optical scene's pixels under the mask, beside its cloudiness."""
    mask = cloud_shadow_mask(spark, data_dir, settings)
    counts = mask.groupBy("scene_id").agg(F.count("*").alias("pixels"),
                                          F.count_if("cloudmask").alias("masked"))
    cloudy = (raster.filter_optical_scenes(Tables(spark, data_dir).scenes, settings.max_cloud)
              .groupBy("scene_id").agg(F.min("cloudy_pct").alias("cloudy_pct")))
    return (counts.join(cloudy, "scene_id", "left")
            .select("scene_id", "pixels", "masked",
                    (F.col("masked") / F.col("pixels")).alias("masked_fraction"), "cloudy_pct"))


def monthly_vegetation_composite(spark: SparkSession, data_dir: str,
                                 settings: Settings = DEFAULT) -> DataFrame:
    """Per grid cell and month: the median vegetation indices of the observations clear of cloud and shadow.

    Masked pixels carry no band values, so what lies under the mask has no part
    in a median. Grids that overlap stay apart.
    """
    usable = Tables(spark, data_dir).scenes.where(F.col("cloudy_pct") <= settings.max_cloud)
    pixels = cloud_shadow_mask(spark, data_dir, settings).join(raster.scene_grids(usable), "scene_id")
    month = F.trunc(epoch_ms_to_date("time_ms"), "month").alias("month")
    clear = pixels.withColumns({"NDVI": normalized_difference("B8", "B4"), "NDWI": normalized_difference("B8A", "B11")})
    return clear.groupBy("origin_lon", "origin_lat", "cell_size", "x", "y", month).agg(
        F.count("*").alias("observations"), F.count_if(~F.col("cloudmask")).alias("clear"),
        F.median("NDVI").alias("NDVI"), F.median("NDWI").alias("NDWI"))


# ---- point samples ------------------------------------------------------------------------

_PIXEL_TABLES = {"optical_sr": "optical_pixels", "radar_grd": "radar_pixels",
                 "thermal_lst": "thermal_pixels", "reanalysis_daily": "reanalysis_pixels"}


def product_samples(t: Tables, sites: DataFrame, product: str,
                    pixels: DataFrame | None = None, scene_filter: DataFrame | None = None,
                    bands: list[str] | None = None) -> DataFrame:
    """Wide samples of one product at the given sites (optionally filtered scenes / pixels)."""
    pixels = pixels if pixels is not None else getattr(t, _PIXEL_TABLES[product])
    bands = bands or sampling.PRODUCT_BANDS[product]
    if scene_filter is not None:
        pixels = pixels.join(scene_filter.select("scene_id"), "scene_id", "left_semi")
    footprints = sampling.scene_footprints(t.scenes, pixels, product)
    return sampling.sample_at_sites(footprints, pixels, sites, bands)


def site_product_samples(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Every band of every scene of the four products at each catalog site, long form."""
    t = Tables(spark, data_dir)
    sites = checkpointed_catalog(spark, data_dir, settings)
    parts = [sampling.to_long(product_samples(t, sites, p), bands)
             for p, bands in sampling.PRODUCT_BANDS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def first_sample_per_day(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Per site, product and day: the scene whose sample stands for that day."""
    t = Tables(spark, data_dir)
    sites = checkpointed_catalog(spark, data_dir, settings)
    parts = [sampling.first_sample_per_day(
        product_samples(t, sites, p).select("site", "product", "date", "time_ms", "scene_id"))
        .select("site", "product", "date", "scene_id") for p in sampling.PRODUCT_BANDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def site_scene_coverage(spark: SparkSession, data_dir: str,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Per site and product: days with a sample and their first and last day."""
    return (first_sample_per_day(spark, data_dir, settings)
            .groupBy("site", "product")
            .agg(F.count("*").alias("sample_days"), F.min("date").alias("first_day"),
                 F.max("date").alias("last_day")))


# ---- daily remote variables ---------------------------------------------------------------

def remote_frames(spark: SparkSession, data_dir: str, sites: DataFrame, variables: list[str],
                  settings: Settings = DEFAULT) -> list[DataFrame]:
    """Daily first-sample variable frames of the products the variables need."""
    t = Tables(spark, data_dir)
    need = set(variables) | ({"P"} if "DD" in variables else set())
    frames = []
    if "TS" in need:
        first = sampling.first_sample_per_day(product_samples(t, sites, "thermal_lst"))
        frames.append(features.thermal_variables(first))
    if need & {"TA", "P"}:
        first = sampling.first_sample_per_day(product_samples(t, sites, "reanalysis_daily"))
        frames.append(features.reanalysis_variables(first))
    if need & {"VV", "VH"}:
        radar_sites = _gate(sites, RADAR_FIRST_DAY)
        first = sampling.first_sample_per_day(product_samples(
            t, radar_sites, "radar_grd", scene_filter=raster.filter_radar_scenes(t.scenes)))
        frames.append(features.radar_variables(first))
    if need & {"NDVI", "NDWI"}:
        frames.append(features.optical_variables(
            optical_first_samples(spark, data_dir, sites, settings)))
    return frames


def optical_first_samples(spark: SparkSession, data_dir: str, sites: DataFrame,
                          settings: Settings = DEFAULT, masked: bool = True) -> DataFrame:
    """First optical sample per site and day with its mask state, for sites the optical mission covers.

    Bands are null under the mask, or as measured unless ``masked``.

    The mask is computed only on the pixel blocks around each site's cell: the
    mask at the site's pixel reads nothing further away, so the sample is the
    same as from the full mask while a full-size scene is almost entirely skipped.
    """
    t = Tables(spark, data_dir)
    optical_sites = _gate(sites, OPTICAL_FIRST_DAY)
    usable = raster.usable_optical_scenes(t.scenes, settings.max_cloud)
    optical = t.optical_pixels.join(usable.select("scene_id"), "scene_id", "left_semi")
    footprints = sampling.scene_footprints(t.scenes, optical, "optical_sr")
    cells = reliable_checkpoint(sampling.site_scene_candidates(footprints, optical_sites))
    block = raster.reach_block()
    blocks = sampling.broadcast_if_small(raster.near_blocks(cells, block))
    near_optical = raster.in_blocks(optical, blocks, block)
    near_cloud = raster.in_blocks(t.cloud_pixels, blocks, block)
    layers = raster.cloud_shadow_layers(near_optical, near_cloud, t.scenes, settings.max_cloud)
    pixels = raster.apply_mask(layers) if masked else layers
    samples = (cells.join(pixels, ["scene_id", "x", "y"], "inner")
               .select("site", "product", "scene_id", "time_ms", "date",
                       *[nan_to_null(b).alias(b) for b in raster.OPTICAL_BANDS], "cloudmask"))
    return sampling.first_sample_per_day(samples)


def remote_daily(spark: SparkSession, data_dir: str, sites: DataFrame, variables: list[str],
                 settings: Settings = DEFAULT) -> DataFrame:
    """Requested remote variables on the dense calendar of the given sites."""
    calendar = daily_calendar(sites, ["site"])
    frames = remote_frames(spark, data_dir, sites, variables, settings)
    return features.assemble_remote(calendar, frames, variables,
                                    interpolate_index=settings.interpolate_index,
                                    limit=settings.interpolate_limit)


def remote_weather_daily(spark: SparkSession, data_dir: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Remote surface temperature, air temperature and precipitation per site and day."""
    sites = checkpointed_catalog(spark, data_dir, settings)
    return remote_daily(spark, data_dir, sites, ["TS", "TA", "P"], settings)


def radar_backscatter_daily(spark: SparkSession, data_dir: str,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Radar VV and VH per site and day from usable radar scenes."""
    sites = checkpointed_catalog(spark, data_dir, settings)
    return remote_daily(spark, data_dir, sites, ["VV", "VH"], settings)


def vegetation_index_daily(spark: SparkSession, data_dir: str,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Cloud-masked NDVI and NDWI per site and day, gaps filled by bounded interpolation."""
    sites = checkpointed_catalog(spark, data_dir, settings)
    return remote_daily(spark, data_dir, sites, ["NDVI", "NDWI"],
                        settings.with_(interpolate_index=True))


def unmasked_vegetation_daily(spark: SparkSession, data_dir: str,
                              settings: Settings = DEFAULT) -> DataFrame:
    """NDVI and NDWI per site and day as measured, gaps filled, beside the mask state of each day's sample.

    A day under cloud or shadow counts like any other; ``masked`` tells which
    those are, and is null on days without a sample.
    """
    sites = checkpointed_catalog(spark, data_dir, settings)
    first = reliable_checkpoint(optical_first_samples(spark, data_dir, sites, settings, masked=False))
    daily = features.assemble_remote(daily_calendar(sites, ["site"]), [features.optical_variables(first)], ["NDVI", "NDWI"],
                                     limit=settings.interpolate_limit)
    return daily.join(first.select("site", "date", F.col("cloudmask").alias("masked")), ["site", "date"], "left")


def dry_day_streaks(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Consecutive dry days per site from remote daily precipitation."""
    sites = checkpointed_catalog(spark, data_dir, settings)
    weather = remote_daily(spark, data_dir, sites, ["P"], settings)
    return dry_days(weather.select("site", "date", "P"), "P").select("site", "date", "DD")


def longest_dry_spell(spark: SparkSession, data_dir: str,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Longest dry streak per site and the earliest day it was reached."""
    streaks = dry_day_streaks(spark, data_dir, settings)
    return streaks.groupBy("site").agg(
        F.max("DD").alias("max_dd"),
        F.min_by("date", F.struct(-F.col("DD"), F.col("date"))).alias("end_date"))


def remote_daily_features(spark: SparkSession, data_dir: str,
                          settings: Settings = DEFAULT) -> DataFrame:
    """All remote variables, dry days included, on every catalog site's dense calendar."""
    sites = checkpointed_catalog(spark, data_dir, settings)
    return remote_daily(spark, data_dir, sites, features.REMOTE_VARIABLES, settings)


def optical_clear_days(spark: SparkSession, data_dir: str,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Per site: days with an optical sample and how many were clear of cloud and shadow."""
    sites = checkpointed_catalog(spark, data_dir, settings)
    first = optical_first_samples(spark, data_dir, sites, settings)
    counts = first.groupBy("site").agg(F.count("*").alias("optical_days"),
                                       F.count_if(~F.col("cloudmask")).alias("clear_days"))
    return (sites.select("site").join(counts, "site", "left")
            .select("site", F.coalesce("optical_days", F.lit(0)).alias("optical_days"),
                    F.coalesce("clear_days", F.lit(0)).alias("clear_days"),
                    F.try_divide(F.col("clear_days"), F.col("optical_days")).alias("clear_fraction")))


def scene_cloudiness_calibration(spark: SparkSession, data_dir: str,
                                 settings: Settings = DEFAULT) -> DataFrame:
    """Per optical chip (scene grid): how the scenes' own cloudiness relates to the masked share.

    A chip whose mask hides far more or less than its scenes report is where the
    cloudiness filter and the mask disagree, i.e. where thresholds need care.
    """
    fractions = scene_mask_fraction(spark, data_dir, settings)
    grids = (Tables(spark, data_dir).scenes.where(F.col("product") == raster.OPTICAL)
             .select("scene_id", "origin_lon", "origin_lat", "cell_size")
             .dropDuplicates(["scene_id"]))
    joined = fractions.join(grids, "scene_id", "inner")
    r = F.corr("cloudy_pct", "masked_fraction")
    stats = joined.groupBy("origin_lon", "origin_lat", "cell_size").agg(
        F.count("*").alias("scenes"), F.avg("cloudy_pct").alias("mean_cloudy_pct"),
        F.avg("masked_fraction").alias("mean_masked_fraction"), r.alias("_r"),
        F.var_pop("cloudy_pct").alias("_vc"), F.var_pop("masked_fraction").alias("_vm"))
    usable_r = F.when((F.col("scenes") >= 3) & (F.col("_vc") > 0) & (F.col("_vm") > 0), F.col("_r"))
    return stats.select("origin_lon", "origin_lat", "cell_size", "scenes", "mean_cloudy_pct",
                        "mean_masked_fraction", usable_r.alias("r"))
