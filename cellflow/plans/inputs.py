"""The input tables of a run, read from one folder of Parquet tables.

A folder holds ``cell_catalog`` and the four traces ``phone_trace``,
``taxi_trace``, ``bus_trace`` and ``truck_trace``, each as
``<folder>/<name>.parquet``. Every table is read with its explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow import params
from cellflow.operators.coverage import CellGrid, nearest_cells, serving_cell
from cellflow.sources import catalog as cat
from cellflow.sources import traces as tr


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it arrives in fewer splits.

    Parquet splits by row group, so a small table can arrive as one or two
    partitions and leave most cores idle through the expensive coverage
    join. A large input already has more splits than slots and is left as
    it is, without an extra shuffle.
    """
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark, cat.read_cell_catalog(spark, table_path(tables_dir, "cell_catalog")))


def scanned_trace(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """A trace as its files are split, for jobs that shuffle its rows at once anyway."""
    name = params.TRACE_TABLES[params.check_dataset(dataset)]
    return tr.read_trace_table(spark, table_path(tables_dir, name), dataset)


def raw_trace(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    return spread(spark, scanned_trace(spark, tables_dir, dataset))


def region_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.region_cells(catalog(spark, tables_dir))


def first_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.first_positions(region_cells(spark, tables_dir))


def samples(spark: SparkSession, tables_dir: str, dataset: str = "phone",
            hour: int | None = 8) -> DataFrame:
    return tr.samples(raw_trace(spark, tables_dir, dataset), dataset, hour)


def lookup_samples(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                   hour: int | None = 8) -> DataFrame:
    """``samples`` for ``CellGrid.nearest_pairs``, which brings each user's rows together itself."""
    return tr.samples(scanned_trace(spark, tables_dir, dataset), dataset, hour)


def grid(spark: SparkSession, tables_dir: str) -> CellGrid:
    """The region's cells tiled for the coverage join."""
    return CellGrid(region_cells(spark, tables_dir))


def coverage(spark: SparkSession, tables_dir: str, dataset: str = "phone",
             hour: int | None = 8) -> DataFrame:
    return grid(spark, tables_dir).pairs(samples(spark, tables_dir, dataset, hour))


def attachments(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                hour: int | None = 8) -> DataFrame:
    near = grid(spark, tables_dir).nearest_pairs(lookup_samples(spark, tables_dir, dataset, hour), params.DEFAULT_K)
    return nearest_cells(near)


def serving(spark: SparkSession, tables_dir: str, dataset: str = "phone",
            hour: int | None = 8) -> DataFrame:
    return serving_cell(grid(spark, tables_dir).nearest_pairs(lookup_samples(spark, tables_dir, dataset, hour)))
