"""Declared schemas of every input table and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STATIONS = _struct(("gpi", T.LongType()), ("network", _S), ("site", _S), ("longitude", _D),
                   ("latitude", _D), ("elevation", _D), ("climate", _S))

PROBE_READINGS = _struct(("network", _S), ("site", _S), ("sensor_id", _S), ("variable", _S),
                         ("depth_from", _D), ("depth_to", _D), ("ts", T.TimestampNTZType()),
                         ("value", _D), ("flag", _S))

# Wide tower file lines; files differ in which probe columns they carry.
FLUX_METEO = _struct(("source_file", _S), ("TIMESTAMP_START", _S), ("TIMESTAMP_END", _S),
                     ("P", _D), ("TA", _D), ("TA_1", _D), ("TA_2", _D), ("SWC_1", _D),
                     ("SWC_2", _D), ("SWC_3", _D), ("SWC_10", _D), ("TS_1", _D), ("TS_2", _D),
                     ("TS_3", _D))

SITE_ATTRIBUTES = _struct(("source_file", _S), ("VARIABLE", _S), ("DATAVALUE", _S))

SCENES = _struct(("product", _S), ("scene_id", _S), ("time_ms", T.LongType()),
                 ("cloudy_pct", _D), ("solar_azimuth", _D),
                 ("polarisations", T.ArrayType(_S)), ("instrument_mode", _S),
                 ("origin_lon", _D), ("origin_lat", _D), ("cell_size", _D))

_PIXEL_KEY = (("scene_id", _S), ("x", T.IntegerType()), ("y", T.IntegerType()))
OPTICAL_PIXELS = _struct(*_PIXEL_KEY, ("B4", _D), ("B8", _D), ("B8A", _D), ("B11", _D),
                         ("SCL", T.IntegerType()))
CLOUD_PIXELS = _struct(*_PIXEL_KEY, ("probability", _D))
RADAR_PIXELS = _struct(*_PIXEL_KEY, ("VV", _D), ("VH", _D))
THERMAL_PIXELS = _struct(*_PIXEL_KEY, ("LST_Day_1km", _D))
REANALYSIS_PIXELS = _struct(*_PIXEL_KEY, ("mean_2m_air_temperature", _D),
                            ("total_precipitation", _D))

TRAINING_TABLE = _struct(("Date", _S), ("ID", _S), ("soil_moisture", _D), ("TS", _D),
                         ("TA", _D), ("P", _D), ("VV", _D), ("VH", _D), ("NDVI", _D),
                         ("NDWI", _D))

TABLES: dict[str, T.StructType] = {
    "stations": STATIONS,
    "probe_readings": PROBE_READINGS,
    "flux_meteo": FLUX_METEO,
    "site_attributes": SITE_ATTRIBUTES,
    "scenes": SCENES,
    "optical_pixels": OPTICAL_PIXELS,
    "cloud_pixels": CLOUD_PIXELS,
    "radar_pixels": RADAR_PIXELS,
    "thermal_pixels": THERMAL_PIXELS,
    "reanalysis_pixels": REANALYSIS_PIXELS,
    "training_table": TRAINING_TABLE,
}

# Output tables that are written and reloaded by later jobs.
PROBE_DAILY = _struct(("site", _S), ("date", T.DateType()), ("SWC", _D), ("TS", _D))
FLUX_DAILY = _struct(("site", _S), ("date", T.DateType()), ("SWC", _D), ("TS", _D),
                     ("TA", _D), ("P", _D))
SITE_CATALOG = _struct(("site", _S), ("latitude", _D), ("longitude", _D),
                       ("start_date", T.DateType()), ("end_date", T.DateType()))
REJECTED_FILES = _struct(("site_id", _S), ("reason", _S))

FEATURES = ["TS", "TA", "P", "VV", "VH", "NDVI", "NDWI"]
