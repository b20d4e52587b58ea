"""Spark session settings for running the jobs locally or on a cluster.

On a cluster the session comes from the platform; `build_session` is for
local runs and tests. It never overrides a checkpoint folder that the
cluster already names.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "parlor", extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if master.startswith("local") and not checkpoint_dir(spark):
        # A local run has no shared folder; give it a fresh one of its own.
        local = tempfile.mkdtemp(prefix="parlor-ckpt-")
        spark.conf.set("spark.checkpoint.dir", local)
    require_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; fails when the session names none."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found
