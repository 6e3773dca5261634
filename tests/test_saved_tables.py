"""Written tables keep their versions, and the compile step reads nothing but them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moistura.plans import  probe_jobs
from moistura.schemas import PROBE_DAILY
from moistura.sources.exports import read_written, write_table


def test_results_held_at_once_stay_readable(spark, sf0001):
    first = probe_jobs.probe_daily_station_table(spark, sf0001)
    before = first.count()
    probe_jobs.probe_site_catalog(spark, sf0001)
    assert len(first.collect()) == before > 0


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", dt.date(2020, 1, 1), 1.0, 2.0)], PROBE_DAILY)
    write_table(rows, path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(rows.withColumn("SWC", F.raise_error(F.lit("made to fail")).cast("double")), path)
    assert read_written(spark, path, PROBE_DAILY).collect() == rows.collect()
    write_table(rows.withColumn("SWC", F.lit(3.0)), path)
    assert read_written(spark, path, PROBE_DAILY).first()["SWC"] == 3.0
