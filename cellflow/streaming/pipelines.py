"""Structured Streaming pipelines over trace files as they arrive.

A trace folder is read as a file stream. Landing is exactly once: valid
samples and rejected rows go to Parquet file sinks whose commit log, kept
with the query's checkpoint, makes a stopped and restarted run neither lose
nor double a row.

Counts per cell and hour depend on all samples of their hour: a late sample
can change a user's three nearest cells or fall between two earlier samples
and change a handover. Everything derived from one entity's samples depends
only on that entity, so landed samples are stored by hour and by a hash
bucket of the entity id. After each run the (hour, bucket) partitions that new
landed files touch are recomputed from all their landed samples and replace
the same partitions of the derived table. Distinct users add up across
buckets, since an entity lies in exactly one, so a view sums the buckets. A
refresh replaces partitions before it records the files it has seen, so
repeating it after a stop gives the same table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cellflow import params
from cellflow.operators import coverage as cov
from cellflow.operators import mobility as mob
from cellflow.plans import inputs as io
from cellflow.session import output_dir
from cellflow.sources import traces as tr


def trace_stream(spark: SparkSession, source: str, dataset: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A trace read as a stream of Parquet files with the trace's schema.

    ``source`` is a folder of files, or one file, which is then watched
    within its folder by name.
    """
    reader = spark.readStream.schema(tr.TRACE_SCHEMAS[params.check_dataset(dataset)])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.rstrip("/").endswith(".parquet") and not source.endswith("/"):
        folder, name = os.path.split(source.rstrip("/"))
        probe = spark.read.format("binaryFile").option("pathGlobFilter", name).load(folder)
        if probe.select("path").limit(1).count() > 0:
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


BUCKETS = 64


def entity_bucket(entity: str = "entity_id", buckets: int = BUCKETS) -> F.Column:
    """Hash bucket of an entity id, the unit of incremental refresh."""
    return F.pmod(F.xxhash64(F.col(entity)), F.lit(buckets)).cast("int")


def land_stream(spark: SparkSession, source: str, dataset: str, root: str,
                max_files_per_trigger: int | None = None) -> None:
    """Validate every arriving row; append samples and rejects; run until caught up.

    Samples go to ``root/samples`` partitioned by hour and entity bucket,
    rejects with their reason to ``root/rejects``. Progress lives in
    ``root/_checkpoints``.
    """
    checked = tr.validate_trace(trace_stream(spark, source, dataset, max_files_per_trigger),
                                dataset)
    good = (checked.where(F.col("reason").isNull()).select(*tr.SAMPLE_COLUMNS)
            .withColumn("bucket", entity_bucket()))
    bad = checked.where(F.col("reason").isNotNull()).select(*tr.REJECT_COLUMNS)
    runs = [
        good.writeStream.format("parquet").partitionBy("hour", "bucket")
        .option("path", f"{root}/samples")
        .option("checkpointLocation", f"{root}/_checkpoints/samples")
        .trigger(availableNow=True).start(),
        bad.writeStream.format("parquet")
        .option("path", f"{root}/rejects")
        .option("checkpointLocation", f"{root}/_checkpoints/rejects")
        .trigger(availableNow=True).start(),
    ]
    for q in runs:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


_LANDED = T.StructType([*tr.SAMPLE_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_LANDED).parquet(f"{root}/samples")


def landed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples landed so far, read through the sink's commit log."""
    return _landed(spark, root).select(*tr.SAMPLE_COLUMNS)


def refresh(spark: SparkSession, root: str, name: str,
            compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Recompute the (hour, bucket) partitions touched by newly landed files.

    ``compute`` maps the landed samples of some partitions to rows with
    ``hour`` and ``bucket`` columns. Partitions are replaced whole with
    dynamic partition overwrite; then the files seen are appended to a
    progress table. Each touched partition also gets one row that is not
    ``present``, so that one without results any more is replaced too.
    Returns the stored table, without those rows.
    """
    out, progress = f"{root}/{name}", f"{root}/_progress/{name}"
    files = _landed(spark, root).select(F.col("_metadata.file_path").alias("file"),
                                        "hour", "bucket").distinct()
    try:
        new = files.join(spark.read.parquet(progress), "file", "left_anti")
    except AnalysisException:
        new = files
    new = new.persist()
    # At most 24 x BUCKETS partition keys, a bounded list.
    touched = sorted(r["k"] for r in new.select(
        (F.col("hour") * BUCKETS + F.col("bucket")).alias("k")).distinct().collect())
    if touched:
        part = (F.col("hour") * BUCKETS + F.col("bucket")).isin(touched)
        rows = compute(_landed(spark, root).where(part).select(*tr.SAMPLE_COLUMNS))
        marks = new.select("hour", "bucket", F.lit(False).alias("present")).distinct()
        rows = rows.withColumn("present", F.lit(True)).unionByName(marks, allowMissingColumns=True)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "bucket").parquet(out))
        new.select("file").distinct().write.mode("append").parquet(progress)
    new.unpersist()
    try:
        return spark.read.parquet(out).where("present").drop("present")
    except AnalysisException:
        return compute(landed_samples(spark, root).where(F.lit(False)))


def users_by_bucket(grid: cov.CellGrid) -> Callable[[DataFrame], DataFrame]:
    """Distinct users per cell, hour and entity bucket."""
    def compute(s: DataFrame) -> DataFrame:
        att = cov.nearest_cells(grid.nearest_pairs(s, params.DEFAULT_K)).withColumn("bucket", entity_bucket())
        return (att.groupBy("cell_id", "hour", "bucket")
                .agg(F.count_distinct("entity_id").alias("users")))
    return compute


def handovers_by_bucket(grid: cov.CellGrid) -> Callable[[DataFrame], DataFrame]:
    """Handover events with the entity bucket."""
    return lambda s: (mob.detect_handovers(cov.serving_cell(grid.nearest_pairs(s)))
                      .withColumn("bucket", entity_bucket()))


def users_view(table: DataFrame) -> DataFrame:
    """Users per cell and hour: the sum over entity buckets."""
    return (table.groupBy("cell_id", F.col("hour").cast("int").alias("hour"))
            .agg(F.sum("users").cast("long").alias("users")))


def handovers_view(table: DataFrame) -> DataFrame:
    return table.select("entity_id", "sec", F.col("hour").cast("int").alias("hour"),
                        "from_cell", "to_cell")


def hourly_handovers_view(table: DataFrame) -> DataFrame:
    return mob.cell_hourly_handovers(handovers_view(table))


def _grid(spark: SparkSession, tables_dir: str) -> cov.CellGrid:
    return io.grid(spark, tables_dir)


def _stream_root(spark: SparkSession, tables_dir: str, dataset: str) -> str:
    return output_dir(spark, tables_dir, f"stream_{dataset}")


def _source(tables_dir: str, dataset: str) -> str:
    return io.table_path(tables_dir, params.TRACE_TABLES[dataset])


def stream_trace_validation(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                            root: str | None = None) -> DataFrame:
    """Land a trace read as a stream; return the valid samples landed so far."""
    root = root or _stream_root(spark, tables_dir, dataset)
    land_stream(spark, _source(tables_dir, dataset), dataset, root)
    return landed_samples(spark, root)


def stream_cell_hourly_users(spark: SparkSession, tables_dir: str,
                             root: str | None = None) -> DataFrame:
    """Users per cell and hour of the phone trace, kept current as it streams in."""
    root = root or _stream_root(spark, tables_dir, "phone")
    land_stream(spark, _source(tables_dir, "phone"), "phone", root)
    return users_view(refresh(spark, root, "cell_users", users_by_bucket(_grid(spark, tables_dir))))


def stream_handovers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Handover events of the phone trace, corrected as late samples arrive."""
    root = root or _stream_root(spark, tables_dir, "phone")
    land_stream(spark, _source(tables_dir, "phone"), "phone", root)
    return handovers_view(refresh(spark, root, "handovers",
                                  handovers_by_bucket(_grid(spark, tables_dir))))


def stream_cell_hourly_handovers(spark: SparkSession, tables_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Handovers per cell left and hour of the phone trace, kept current."""
    root = root or _stream_root(spark, tables_dir, "phone")
    land_stream(spark, _source(tables_dir, "phone"), "phone", root)
    return hourly_handovers_view(refresh(spark, root, "handovers",
                                         handovers_by_bucket(_grid(spark, tables_dir))))
