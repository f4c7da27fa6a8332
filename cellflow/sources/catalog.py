"""The radio cell catalog: reading, validation, geofence and region extract.

The catalog arrives as exported text: positions and ranges are strings that
may be padded, empty or not numbers at all. Validation turns every line into
either a typed cell row or a quarantined reject, never both, never neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow import params
from cellflow.functions.geo import inside_region
from cellflow.functions.parse import parse_number
from cellflow.sources.exports import READ_OPTIONS, WRITE_OPTIONS

CATALOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("radio", T.StringType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("net", T.IntegerType()),
    T.StructField("area", T.LongType()),
    T.StructField("cell", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("lon", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("range_m", T.StringType()),
    T.StructField("samples", T.IntegerType()),
    T.StructField("changeable", T.IntegerType()),
    T.StructField("created", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("avg_signal", T.IntegerType()),
])

CELL_COLUMNS = ["cell_seq", "cell_id", "lat", "lon", "range_m", "radio"]


def read_cell_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog table (Parquet) with its explicit schema."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Every catalog line with its parsed numbers and the first failed field.

    Adds ``lat_v``, ``lon_v``, ``range_v`` (doubles, null when invalid) and
    ``reason`` ('lat', 'lon', 'range_m', or null for a valid line).
    """
    lat_v, lon_v, range_v = (parse_number(F.col(c)) for c in ("lat", "lon", "range_m"))
    return (catalog
            .withColumn("lat_v", lat_v)
            .withColumn("lon_v", lon_v)
            .withColumn("range_v", range_v)
            .withColumn("reason",
                        F.when(F.col("lat_v").isNull(), "lat")
                        .when(F.col("lon_v").isNull(), "lon")
                        .when(F.col("range_v").isNull(), "range_m")))


def catalog_cells(catalog: DataFrame) -> DataFrame:
    """Typed cells of every valid catalog line, repeated ids and lines kept."""
    return (validate_catalog(catalog)
            .where(F.col("reason").isNull())
            .select(F.col("line_id").alias("cell_seq"), F.col("cell").alias("cell_id"),
                    F.col("lat_v").alias("lat"), F.col("lon_v").alias("lon"),
                    F.col("range_v").alias("range_m"), "radio"))


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Quarantine: catalog lines with an invalid position or range, and why."""
    return (validate_catalog(catalog)
            .where(F.col("reason").isNotNull())
            .select("line_id", "src_file", "cell", "reason"))


def geofence(df: DataFrame, region: Sequence[tuple[float, float]] = params.REGION,
             lat: str = "lat", lon: str = "lon", bind: bool = False) -> DataFrame:
    """Rows whose (lat, lon) lies strictly inside the region.

    ``bind`` evaluates the coordinates once; see ``inside_region``.
    """
    return df.where(inside_region(F.col(lat), F.col(lon), region, bind=bind))


def region_cells(catalog: DataFrame,
                 region: Sequence[tuple[float, float]] = params.REGION) -> DataFrame:
    """Valid cells strictly inside the region: the only cells that may serve."""
    return geofence(catalog_cells(catalog), region, bind=True)


def geofence_text(catalog: DataFrame,
                  region: Sequence[tuple[float, float]] = params.REGION) -> DataFrame:
    """Catalog lines whose text position is a number pair strictly inside the region.

    A text that is no number counts as outside; the range is not looked at.
    """
    lat_v, lon_v = parse_number(F.col("lat")), parse_number(F.col("lon"))
    return (catalog.select("line_id", "cell", lat_v.alias("lat"), lon_v.alias("lon"))
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .where(inside_region(F.col("lat"), F.col("lon"), region, bind=True)))


def first_positions(cells: DataFrame) -> DataFrame:
    """One row per cell id: the values of its row with the lowest ``cell_seq``.

    Lines that share an id are one cell to every count; it is drawn where its
    first line puts it.
    """
    first = F.min_by(F.struct(*CELL_COLUMNS), F.col("cell_seq"))
    return (cells.groupBy("cell_id").agg(first.alias("f"))
            .select("cell_id", "f.cell_seq", "f.lat", "f.lon", "f.range_m", "f.radio"))


def duplicate_ids(cells: DataFrame) -> DataFrame:
    """Cell ids carried by two or more rows, with their rows and positions."""
    return (cells.groupBy("cell_id")
            .agg(F.count("*").alias("n_rows"),
                 F.sort_array(F.collect_list("cell_seq")).alias("seqs"),
                 F.count_distinct("lat", "lon").alias("n_positions"))
            .where(F.col("n_rows") >= 2))


# What tells stored cells apart; ``cell`` alone repeats between networks and areas.
IDENTITY = ("radio", "mcc", "net", "area", "cell")


def newest_lines(catalog: DataFrame) -> DataFrame:
    """Per cell identity, its line with the greatest ``updated``, then the greatest ``line_id``.

    Applied to parts of a catalog and then to their union, in any order and
    however often, it gives the same lines as applied to the whole.
    """
    order = ("updated", "line_id")
    rest = [c for c in CATALOG_SCHEMA.fieldNames() if c not in (*order, *IDENTITY)]
    return (catalog.groupBy(*IDENTITY).agg(F.max(F.struct(*order, *rest)).alias("newest"))
            .select(*IDENTITY, "newest.*").select(*CATALOG_SCHEMA.fieldNames()))


def extract_lines(catalog: DataFrame,
                  region: Sequence[tuple[float, float]] = params.REGION) -> DataFrame:
    """The raw catalog lines behind the region's cells, all columns as stored."""
    keep = region_cells(catalog, region).select(F.col("cell_seq").alias("line_id"))
    return catalog.join(keep, "line_id", "left_semi").select(*CATALOG_SCHEMA.fieldNames())


def write_cell_extract(catalog: DataFrame, path: str,
                       region: Sequence[tuple[float, float]] = params.REGION) -> None:
    """Write the region's raw lines as headerless CSV in ascending ``line_id``.

    Any earlier extract at ``path`` is replaced.
    """
    (extract_lines(catalog, region)
     .orderBy("line_id")
     .write.mode("overwrite").options(header="false", **WRITE_OPTIONS).csv(path))


def read_cell_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract back as cells, by position and without a second geofence."""
    raw = spark.read.schema(CATALOG_SCHEMA).options(header="false", **READ_OPTIONS).csv(path)
    return catalog_cells(raw)
