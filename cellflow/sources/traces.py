"""Position traces of phones, taxis, buses and trucks.

Each trace is read with an explicit schema, every row is validated once, and
rows become either typed samples ``(entity_id, sec, hour, lat, lon)`` or
quarantined rejects with the first failed check ('time', 'lat', 'lon').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow import params
from cellflow.functions.parse import parse_time_of_day, split_stamp

_S, _D, _I = T.StringType(), T.DoubleType(), T.IntegerType()

TRACE_SCHEMAS = {
    "phone": T.StructType([T.StructField("entity_id", _S), T.StructField("time_text", _S),
                           T.StructField("lon", _D), T.StructField("lat", _D)]),
    "taxi": T.StructType([T.StructField("entity_id", _S), T.StructField("time_text", _S),
                          T.StructField("lon", _D), T.StructField("lat", _D),
                          T.StructField("occupied", _I), T.StructField("speed_kmh", _I)]),
    "bus": T.StructType([T.StructField("entity_id", _S), T.StructField("time_text", _S),
                         T.StructField("route", _S), T.StructField("lon", _D),
                         T.StructField("lat", _D), T.StructField("speed_kmh", _I)]),
    "truck": T.StructType([T.StructField("entity_id", _S), T.StructField("stamp_text", _S),
                           T.StructField("lon", _D), T.StructField("lat", _D),
                           T.StructField("speed_kmh", _I), T.StructField("load_kg", _I)]),
}

SAMPLE_SCHEMA = T.StructType([
    T.StructField("entity_id", _S), T.StructField("sec", _I), T.StructField("hour", _I),
    T.StructField("lat", _D), T.StructField("lon", _D),
])
SAMPLE_COLUMNS = SAMPLE_SCHEMA.fieldNames()
REJECT_COLUMNS = ["entity_id", "raw_time", "lat", "lon", "reason"]


def time_column(dataset: str) -> str:
    return "stamp_text" if params.check_dataset(dataset) == "truck" else "time_text"


def read_trace_table(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read one trace table (Parquet) with its explicit schema."""
    return spark.read.schema(TRACE_SCHEMAS[params.check_dataset(dataset)]).parquet(path)


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))


def validate_trace(raw: DataFrame, dataset: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every trace row with ``raw_time``, ``day``, ``sec``, ``hour`` and ``reason``.

    Trucks carry ``<date> <time>``: the stamp must split into exactly two
    tokens on white space, and the first is kept as ``day``. For the other
    traces ``day`` is null. ``reason`` is null for a valid row. ``carry``
    names further columns to keep.
    """
    tcol = F.col(time_column(dataset))
    # The parsed fields come out of a one-row generator. Filters on them then
    # stay above it instead of being pushed down with the parsing expression
    # copied into every condition, so each row's text is parsed once. A stamp
    # is split in a generator of its own, as its time is read several times.
    if dataset == "truck":
        date, time = split_stamp(tcol)
        raw = raw.select("*", F.inline(F.array(F.struct(date.alias("date_token"), time.alias("time_token")))))
        day, time_text = F.col("date_token"), F.col("time_token")
    else:
        day, time_text = F.lit(None).cast(_S), tcol
    parsed = F.inline(F.array(F.struct(day.alias("day"),
                                       parse_time_of_day(time_text).alias("sec"))))
    checked = raw.select("entity_id", tcol.alias("raw_time"), "lat", "lon", *carry, parsed)
    sec = F.col("sec")
    reason = (F.when(sec.isNull(), "time")
              .when(~_finite(F.col("lat")), "lat")
              .when(~_finite(F.col("lon")), "lon"))
    return checked.select("entity_id", "raw_time", "lat", "lon", "day", "sec",
                          F.floor(sec / 3600).cast("int").alias("hour"),
                          reason.alias("reason"), *carry)


def samples(raw: DataFrame, dataset: str, hour: int | None = None) -> DataFrame:
    """Valid rows as samples, optionally for one hour of the day; repeats kept."""
    params.check_hour(hour)
    valid = validate_trace(raw, dataset).where(F.col("reason").isNull())
    if hour is not None:
        valid = valid.where(F.col("hour") == hour)
    return valid.select(*SAMPLE_COLUMNS)


def rejects(raw: DataFrame, dataset: str) -> DataFrame:
    """Quarantine: rows that cannot become samples, with the first failed check."""
    return (validate_trace(raw, dataset).where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))


def truck_samples(raw: DataFrame) -> DataFrame:
    """Valid truck rows keeping the date token, so that days stay apart."""
    return (validate_trace(raw, "truck").where(F.col("reason").isNull())
            .select("entity_id", "day", "sec", "hour", "lat", "lon"))


def taxi_occupancy(raw: DataFrame) -> DataFrame:
    """Valid taxi rows as ``entity_id, sec, occupied``."""
    return (validate_trace(raw, "taxi", ("occupied",)).where(F.col("reason").isNull())
            .select("entity_id", "sec", "occupied"))


def quality_summary(raw: DataFrame, dataset: str) -> DataFrame:
    """One row of data-quality counts for a trace table.

    ``n_rows`` rows read, ``n_valid`` kept as samples, ``bad_time``,
    ``bad_lat``, ``bad_lon`` rejected by first failed check, ``n_repeats``
    rows that repeat an earlier whole row exactly, ``n_conflicts`` valid
    (entity_id, sec) keys with two or more distinct positions.
    """
    checked = validate_trace(raw, dataset)
    counts = checked.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason") == "time").alias("bad_time"),
        F.count_if(F.col("reason") == "lat").alias("bad_lat"),
        F.count_if(F.col("reason") == "lon").alias("bad_lon"))
    n_distinct = raw.distinct().agg(F.count("*").alias("n"))
    conflicts = (checked.where(F.col("reason").isNull())
                 .select("entity_id", "sec", "lat", "lon").distinct()
                 .groupBy("entity_id", "sec").agg(F.count("*").alias("n_pos"))
                 .agg(F.count_if(F.col("n_pos") >= 2).alias("n")))
    return counts.select(
        F.lit(dataset).alias("dataset"), "n_rows", "n_valid", "bad_time", "bad_lat", "bad_lon",
        (F.col("n_rows") - n_distinct.select("n").scalar()).alias("n_repeats"),
        conflicts.select("n").scalar().alias("n_conflicts"))
