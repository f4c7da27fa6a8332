"""Jobs that write tables: region extract, landed traces and stored map layers.

Every write is safe to repeat: a rerun replaces exactly the partitions that
its parameters name and leaves the others alone. A job stopped half-way is
completed by running it again, with no row lost or doubled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from cellflow import params
from cellflow.operators import coverage as cov
from cellflow.operators import layers as lay
from cellflow.operators import load
from cellflow.operators import mobility as mob
from cellflow.plans import inputs as io
from cellflow.plans import jobs
from cellflow.session import output_dir
from cellflow.sources import catalog as cat
from cellflow.sources import exports as ex
from cellflow.sources import traces as tr

LAYER_PARTITIONS = ["dataset", "hour", "radio", "metric"]


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


# ---------------------------------------------------------------- region extract


def cell_extract_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the region's raw catalog lines as a headerless extract; return them."""
    path = path or output_dir(spark, tables_dir, "cell_extract")
    catalog = io.catalog(spark, tables_dir)
    cat.write_cell_extract(catalog, path)
    return cat.extract_lines(catalog)


def read_cell_extract(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the region extract, then read it back as cells without a second geofence."""
    path = path or output_dir(spark, tables_dir, "cell_extract")
    cat.write_cell_extract(io.catalog(spark, tables_dir), path)
    return cat.read_cell_extract(spark, path)


# ---------------------------------------------------------------- raw exports


def import_cell_exports(spark: SparkSession, tables_dir: str, path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Write the catalog as one export file per network, then load the files as a user receives them.

    Returns the cells of all valid lines with their file and line number; the
    others go to ``quarantine_path`` with file, line number and reason.
    """
    path = path or output_dir(spark, tables_dir, "cell_exports")
    ex.write_catalog_exports(io.catalog(spark, tables_dir), path)
    return load_cell_exports(spark, path, quarantine_path or output_dir(spark, tables_dir, "cell_export_rejects"))


def load_cell_exports(spark: SparkSession, path: str | list[str], quarantine_path: str) -> DataFrame:
    """Cells of export files that are already there; see ``import_cell_exports``."""
    checked = cat.validate_catalog(ex.read_catalog_exports(spark, path))
    _replace(checked.where("reason is not null").select("src_file", "line_no", "cell", "reason"), quarantine_path)
    return checked.where("reason is null").select(
        "src_file", "line_no", F.col("cell").alias("cell_id"), F.col("lat_v").alias("lat"),
        F.col("lon_v").alias("lon"), F.col("range_v").alias("range_m"), "radio")


def import_trace_exports(spark: SparkSession, tables_dir: str, path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Write all four traces as raw exports, then load them by column position into one samples table.

    Lines that give no sample go to ``quarantine_path``, by dataset, with the reason.
    """
    path = path or output_dir(spark, tables_dir, "trace_exports")
    quarantine_path = quarantine_path or output_dir(spark, tables_dir, "trace_export_rejects")
    loaded = []
    for d in params.DATASETS:
        ex.write_trace_export(io.raw_trace(spark, tables_dir, d), f"{path}/{d}")
        raw = ex.read_trace_export(spark, f"{path}/{d}", d)
        _replace(tr.rejects(raw, d), f"{quarantine_path}/dataset={d}")
        loaded.append(tr.samples(raw, d).select(F.lit(d).alias("dataset"), *tr.SAMPLE_COLUMNS))
    return reduce(DataFrame.unionByName, loaded)


# ---------------------------------------------------------------- stored catalog

# Exports that ``catalog_merge`` splits the catalog into, by time of update.
CATALOG_EXPORTS = 4


def _last_merge(spark: SparkSession, path: str) -> int:
    """The number of finished merges at ``path``."""
    try:
        merges = spark.read.schema("merge long").parquet(f"{path}/merges")
    except AnalysisException:
        return 0
    return merges.agg(F.max("merge")).first()[0] or 0


def read_stored_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog at ``path`` as the last finished merge left it; without one it is empty."""
    last = _last_merge(spark, path)
    if not last:
        return spark.createDataFrame([], cat.CATALOG_SCHEMA)
    return cat.read_cell_catalog(spark, f"{path}/copy={last % 2}")


def merge_catalog(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Merge catalog lines into the catalog stored at ``path``; return what is stored then.

    A newer line replaces the stored one of the same cell; other cells stay.
    Two copies take turns: a merge reads the current one and replaces the
    other, which counts only once it is whole. A merge that was stopped has
    changed nothing, and repeating one that finished changes nothing either.
    Only one merge at a time may write to a path, and a returned catalog can
    be read until the merge after the next begins.
    """
    merge = _last_merge(spark, path) + 1
    stored = read_stored_catalog(spark, path)
    _replace(cat.newest_lines(stored.unionByName(lines.select(*stored.columns))), f"{path}/copy={merge % 2}")
    spark.createDataFrame([(merge,)], "merge long").coalesce(1).write.mode("append").parquet(f"{path}/merges")
    return read_stored_catalog(spark, path)


def catalog_merge(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Bring a stored catalog up to date with the catalog's lines, export by export.

    The lines arrive as they were updated: each export holds those of one span
    of time, and the spans are equally long.
    """
    path = path or output_dir(spark, tables_dir, "stored_catalog")
    lines = io.catalog(spark, tables_dir)
    first, last = lines.agg(F.min("updated"), F.max("updated")).first()
    if first is None:
        return merge_catalog(spark, lines, path)
    span = (last - first) // CATALOG_EXPORTS + 1
    for start in range(first, last + 1, span):
        stored = merge_catalog(spark, lines.where(F.col("updated").between(start, start + span - 1)), path)
    return stored


# ---------------------------------------------------------------- trace landing


def _replace(df: DataFrame, folder: str, *partitions: str) -> None:
    """Replace what ``folder`` holds, also when there are no rows any more."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partitions).parquet(folder))


def _land_trace(spark: SparkSession, tables_dir: str, dataset: str, path: str,
                quarantine_path: str) -> None:
    checked = tr.validate_trace(io.raw_trace(spark, tables_dir, dataset), dataset)
    _replace(checked.where(F.col("reason").isNotNull()).select(*tr.REJECT_COLUMNS),
             f"{quarantine_path}/dataset={dataset}")
    # Each task writes one file per hour it holds; no hour is funnelled
    # through a single task, whatever its volume.
    good = checked.where(F.col("reason").isNull()).select(*tr.SAMPLE_COLUMNS)
    _replace(good.sortWithinPartitions("hour"), f"{path}/dataset={dataset}", "hour")


def trace_landing(spark: SparkSession, tables_dir: str, path: str | None = None,
                  quarantine_path: str | None = None) -> DataFrame:
    """Land all four traces as one samples table stored by dataset and hour.

    Valid rows go to ``path`` partitioned by dataset and hour; rejects go to
    ``quarantine_path`` partitioned by dataset, with their reason. Each
    dataset is one job that replaces all its own partitions, so rerunning
    after a stop yields exactly the same rows, and hours that a corrected
    trace no longer has disappear. Returns the landed samples.
    """
    path = path or output_dir(spark, tables_dir, "samples")
    quarantine_path = quarantine_path or output_dir(spark, tables_dir, "sample_rejects")
    for d in params.DATASETS:
        _land_trace(spark, tables_dir, d, path, quarantine_path)
    return read_landed(spark, path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema("entity_id string, sec int, lat double, lon double, dataset string, hour int")
            .parquet(path).select("dataset", *tr.SAMPLE_COLUMNS))


# ---------------------------------------------------------------- map layers


def _tag(df: DataFrame, dataset: str, hour, radio: str | None, metric: str) -> DataFrame:
    hour_col = F.col("hour") if isinstance(hour, str) else F.lit(hour)
    return df.select(*lay.LAYER_COLUMNS, F.lit(dataset).alias("dataset"),
                     hour_col.cast("int").alias("hour"),
                     F.lit(radio).cast("string").alias("radio"), F.lit(metric).alias("metric"))


def _replace_layer(rows: DataFrame, path: str, dataset: str, hour: int, radio: str | None,
                   metric: str) -> None:
    """Replace the folder of one layer, also when the layer has no rows any more."""
    values = (dataset, hour, radio or "__HIVE_DEFAULT_PARTITION__", metric)
    folder = "/".join([path, *(f"{k}={v}" for k, v in zip(LAYER_PARTITIONS, values))])
    _replace(rows.drop(*LAYER_PARTITIONS), folder)


def read_layers(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The stored layers; a ``schema`` lets a store without any row be read."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.select(*lay.LAYER_COLUMNS, F.col("dataset").cast("string"),
                     F.col("hour").cast("int"), F.col("radio").cast("string"),
                     F.col("metric").cast("string"))


def map_layer(spark: SparkSession, tables_dir: str, path: str | None = None, dataset: str = "phone",
              hour: int = 8, radio: str | None = None, metric: str = "users") -> DataFrame:
    """Build one layer and store it under its dataset, hour, radio and metric.

    An unknown dataset or metric raises before anything is written. Only the
    one partition of these parameters is replaced. Catalog lines and trace
    rows that cannot be read go to ``<path>_rejects``, with their reason.
    Returns the stored rows.
    """
    params.check_dataset(dataset)
    params.check_metric(metric)
    if hour is None:
        raise ValueError("a stored layer needs one hour")
    params.check_hour(hour)
    radio = params.normalize_radio(radio)
    path = (path or output_dir(spark, tables_dir, "layers")).rstrip("/")
    _replace(jobs.catalog_rejects(spark, tables_dir), f"{path}_rejects/catalog")
    _replace(jobs.trace_rejects(spark, tables_dir, dataset), f"{path}_rejects/traces/dataset={dataset}")
    rows = _tag(jobs.layer(spark, tables_dir, dataset, hour, radio, metric),
                dataset, hour, radio, metric)
    _replace_layer(rows, path, dataset, hour, radio, metric)
    stored = read_layers(spark, path, rows.schema)
    keep = ((F.col("dataset") == dataset) & (F.col("hour") == hour) & (F.col("metric") == metric)
            & (F.col("radio").isNull() if radio is None else F.col("radio") == radio))
    return stored.where(keep)


def _all_hours_layer(metric: str, dataset: str, cells: DataFrame, samples: DataFrame,
                     attachments: DataFrame) -> DataFrame:
    """One metric's layers for every hour at once, with an ``hour`` column."""
    first = cat.first_positions(cells)
    if metric == "cells":
        hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
        return lay.cells_layer(cells).select("*", hours)
    if metric == "positions":
        return lay.positions_layer(samples, dataset, extra=("hour",))
    if metric == "users":
        hourly = load.cell_hourly_users(attachments)
        totals = hourly.select("cell_id", "hour", F.col("users").alias("total"))
        return lay.totals_layer(totals, first, dataset, scope=("hour",))
    hand = mob.detect_handovers(attachments.where("rank = 1"))
    if metric == "handovers":
        totals = mob.cell_hourly_handovers(hand).select(
            "cell_id", "hour", F.col("handovers").alias("total"))
        return lay.totals_layer(totals, first, dataset, scope=("hour",))
    left = (hand.select(F.col("from_cell").alias("cell_id"), "hour").distinct()
            .join(first, "cell_id"))
    return lay.handover_ranges_layer(left, extra=("hour",))


def layer_backfill(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store every layer for all datasets, hours and metrics, with no radio.

    Each trace is validated and attached to cells once; all its metrics come
    from that. Rejected rows go to ``<path>_rejects``, valid samples to
    ``<path>_samples``. Each metric is one job over all 24 hours. A progress
    table beside the layers records finished ones; a rerun skips them and
    redoes any that was stopped, replacing the partitions it had begun to
    write. Returns the stored layers.
    """
    path = (path or output_dir(spark, tables_dir, "layer_backfill")).rstrip("/")
    progress_path = f"{path}_progress"
    try:
        done = {(r["dataset"], r["metric"]) for r in
                spark.read.parquet(progress_path).select("dataset", "metric").distinct().collect()}
    except AnalysisException:
        done = set()
    todo = {d: [m for m in params.METRICS if (d, m) not in done] for d in params.DATASETS}
    if any(todo.values()):
        _replace(jobs.catalog_rejects(spark, tables_dir), f"{path}_rejects/catalog")
        cells = io.region_cells(spark, tables_dir)
        grid = cov.CellGrid(cells)
    for d in (d for d in params.DATASETS if todo[d]):
        _land_trace(spark, tables_dir, d, f"{path}_samples", f"{path}_rejects/traces")
        samples = read_landed(spark, f"{path}_samples").where(F.col("dataset") == d).drop("dataset")
        attachments = cov.nearest_cells(grid.nearest_pairs(samples, params.DEFAULT_K)).checkpoint()
        for m in todo[d]:
            rows = _tag(_all_hours_layer(m, d, cells, samples, attachments), d, "hour", None, m)
            _overwrite_partitions(rows, path, LAYER_PARTITIONS)
            (spark.createDataFrame([(d, m)], "dataset string, metric string")
             .write.mode("append").parquet(progress_path))
    try:
        return read_layers(spark, path)
    except AnalysisException:
        return _tag(jobs.layer(spark, tables_dir, "phone", 0, None, "cells"),
                    "phone", 0, None, "cells").where(F.lit(False))
