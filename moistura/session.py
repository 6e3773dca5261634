"""Session helpers and the shared workspace where jobs write their tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.moistura.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "moistura",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC days, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as hdfs:// or s3a:// intact."""
    out = root.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for tables written by the jobs.

    ``spark.moistura.workspace`` wins when set; otherwise a ``moistura``
    folder inside the shared checkpoint folder is used.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = join_path(checkpoint_root(spark), "moistura")
    return join_path(root, *parts)


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors (unlike local ones) and
    keep the plan's output partitioning, so later joins on the same key do not
    shuffle again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
