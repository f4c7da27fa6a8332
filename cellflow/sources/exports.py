"""Comma-separated export files of the cell catalog and the traces, written and read without loss.

Fields are taken by position. Text comes back exactly as it was, with line
breaks, quotes, commas and white space; an empty text stays apart from a
missing one, which is written without quotes. Numbers are read as text and
parsed by the same checks as everything else, so a line with an unreadable
number is quarantined, not dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow import params
from cellflow.sources.traces import TRACE_SCHEMAS

_FORMAT = {"quote": '"', "escape": '"', "lineSep": "\n",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {**_FORMAT, "nullValue": "", "emptyValue": '""'}
# The reader fills fields without any character with the null value, then looks for it again:
# it must be a text that no field has, or quoted empty texts would be lost as well.
# With quoted line breaks a file cannot be split, so each is read by one task.
READ_OPTIONS = {**_FORMAT, "nullValue": "\uffff missing \uffff", "emptyValue": "", "multiLine": "true", "mode": "PERMISSIVE"}

# Columns of one line of a catalog export file, in file order.
CATALOG_COLUMNS = ("radio", "mcc", "net", "area", "cell", "unit", "lon", "lat", "range_m",
                   "samples", "changeable", "created", "updated", "avg_signal")
# Lines in one written trace file; more files let more tasks read them back.
TRACE_FILE_LINES = 5_000_000


def _text_schema(columns: list[str] | tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def write_catalog_exports(catalog: DataFrame, path: str) -> None:
    """Write one file per ``src_file``, each with a header and its lines by ascending ``line_id``.

    The file of ``454.csv`` lies in the folder ``src_file=454.csv``. Earlier
    exports at ``path`` are replaced.
    """
    (catalog.repartition("src_file").sortWithinPartitions("src_file", "line_id")
     .select(*CATALOG_COLUMNS, "src_file")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .options(header="true", **WRITE_OPTIONS).partitionBy("src_file").csv(path))


def read_catalog_exports(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of catalog export files, each with a header, as text, with their file and place in it.

    ``path`` names files, or folders with files. ``src_file`` is taken from a
    folder ``src_file=...``, or else is the file's own name. ``line_no`` counts
    a file's lines from 1, without the header; a line whose text has line
    breaks is one.
    """
    raw = (spark.read.schema(_text_schema((*CATALOG_COLUMNS, "src_file")))
           .options(header="true", **READ_OPTIONS).csv(path)
           .select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place")))
    in_file = Window.partitionBy("file").orderBy("place")
    name = F.url_decode(F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B")))
    return raw.select(F.coalesce("src_file", name).alias("src_file"),
                      F.row_number().over(in_file).cast("long").alias("line_no"), *CATALOG_COLUMNS)


def write_trace_export(raw: DataFrame, path: str) -> None:
    """Write a trace table as lines without a header, all columns in table order."""
    (raw.write.mode("overwrite").option("maxRecordsPerFile", TRACE_FILE_LINES)
     .options(header="false", **WRITE_OPTIONS).csv(path))


def read_trace_export(spark: SparkSession, path: str | list[str], dataset: str,
                      quoted_breaks: bool = True) -> DataFrame:
    """Read headerless trace exports by position: id, time, longitude and latitude.

    Other columns may hold anything. Coordinates that are no number become
    null. Large exports whose texts have no line breaks are read by many tasks
    each if ``quoted_breaks`` is false.
    """
    schema = TRACE_SCHEMAS[params.check_dataset(dataset)]
    raw = (spark.read.schema(_text_schema(schema.fieldNames()))
           .options(**{**READ_OPTIONS, "header": "false", "multiLine": str(quoted_breaks).lower()}).csv(path))
    used = ("entity_id", "time_text", "stamp_text", "lon", "lat")
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields if f.name in used])
