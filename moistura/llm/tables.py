"""The text tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moistura.session import join_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


#: Bytes of rows that a Python task receives at a time, so that its memory does not depend on how long texts are.
BATCH_BYTES = 8 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows, for functions that run in Python workers: from now on the session sends them at most ``BATCH_BYTES`` at a time."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(join_path(data_dir, f"{name}.parquet"))
