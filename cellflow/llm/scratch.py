"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellflow.session import work_dir


class Scratch:
    """A fresh folder for one job's intermediate tables.

    A written table cuts the lineage: after an executor is lost, only the
    tasks that read it run again. ``drop`` removes a table of this folder
    that later steps no longer read.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{work_dir(spark)}/cellflow-llm-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
