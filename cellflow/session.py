"""Spark session settings and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cellflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder; a cluster must name a folder
    every executor can reach.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="cellflow-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, worked out once and kept as a table in a new folder of ``work_dir``.

    Columns compress much better than the rows of a checkpoint or a shuffle.
    """
    path = f"{work_dir(df.sparkSession)}/cellflow-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Version of the layout of written tables. Restartable jobs resume from what
# an earlier run left in their folder, so a change of layout takes new folders.
STORE_LAYOUT = "4"


def output_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A stable output folder for one job over one folder of input tables.

    A URI names the same folder from every working directory; a plain path is
    made absolute first.
    """
    place = tables_dir.rstrip("/") if ":/" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/cellflow/layout-{STORE_LAYOUT}/{tag}/{name}"
