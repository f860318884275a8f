"""Session construction and the shared folder where jobs keep their stages."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for epoch arithmetic and AQE
# for runtime re-planning (partition coalescing, skew-join splitting and
# conversion of small runtime sides to broadcast joins).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "vinyard",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the cluster has not named one in
    ``spark.checkpoint.dir`` already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or None


def require_checkpoint_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (a folder every executor can reach) "
            "before running vinyard jobs; stages are written there"
        )
    return root


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named input table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
