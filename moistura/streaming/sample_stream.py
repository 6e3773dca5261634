"""Extract station point samples continuously as scenes and pixels arrive.

Scene rows and pixel rows land in folders in any order: a pixel may arrive
before its scene. Each micro-batch only says which scenes got new rows; those
scenes are then sampled from the landed tables by the batch extraction, so a
sample appears once both sides are there, whatever the scene's size. No join
state is kept. Samples go to a change log whose partition belongs to the batch,
so a restart neither loses nor repeats any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moistura.operators import sampling
from moistura.schemas import SCENES, TABLES
from moistura.streaming import sinks

PIXEL_TABLE_OF = {"optical_sr": "optical_pixels", "radar_grd": "radar_pixels",
                  "thermal_lst": "thermal_pixels", "reanalysis_daily": "reanalysis_pixels"}
SAMPLE_KEYS = ["site", "product", "scene_id", "band"]
SAMPLES = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("scene_id", T.StringType()), T.StructField("time_ms", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("band", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def start(spark: SparkSession, scenes_dir: str, pixel_dirs: dict[str, str], sites: DataFrame,
          output_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the extraction; the samples of every scene touched by a batch are stored anew.

    ``sites`` is the fixed catalog, best passed through ``sampling.site_catalog_side``.
    """
    landed = {scenes_dir: SCENES} | {path: TABLES[PIXEL_TABLE_OF[p]] for p, path in pixel_dirs.items()}
    arrivals = reduce(DataFrame.union, [spark.readStream.schema(schema).parquet(path).select("scene_id")
                                        for path, schema in landed.items()])

    def extract(batch: DataFrame, batch_id: int) -> None:
        touched = sampling.broadcast_if_small(batch.distinct())
        of_touched = lambda path: spark.read.schema(landed[path]).parquet(path).join(touched, "scene_id", "left_semi")
        scenes, parts = of_touched(scenes_dir), []
        for product, path in pixel_dirs.items():
            pixels, bands = of_touched(path), sampling.PRODUCT_BANDS[product]
            footprints = sampling.scene_footprints(scenes, pixels, product)
            parts.append(sampling.to_long(sampling.sample_at_sites(footprints, pixels, sites, bands), bands))
        sinks.append_changes(reduce(DataFrame.unionByName, parts).select(*SAMPLES.fieldNames()), batch_id, output_dir)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(extract)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def samples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Samples as of the last committed batch."""
    changes = sinks.read_changes(spark, output_dir, SAMPLES)
    return sinks.latest_rows(changes, SAMPLE_KEYS).select(*SAMPLES.fieldNames())
