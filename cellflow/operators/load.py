"""Network load per cell and hour: attachments, visits, users and their shapes.

Every count starts from the attachments of ``nearest_cells``: one row per
(entity, time, rank). A cell id is the cell's identity, so catalog rows that
share an id pool into one cell. All aggregates combine map-side before they
shuffle; the only windows run over groups whose size is bounded by the
number of seconds in an hour or the number of cells, never by trace volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24


def cell_hourly_users(attachments: DataFrame) -> DataFrame:
    """Distinct users per (cell_id, hour), over attachments of any rank."""
    return (attachments.groupBy("cell_id", "hour")
            .agg(F.count_distinct("entity_id").alias("users")))


def cell_hourly_user_ids(attachments: DataFrame) -> DataFrame:
    """The distinct user ids behind ``cell_hourly_users``, sorted by code point.

    The ids are made distinct by an aggregate first, so the list is built
    from one row per user, not from every attachment.
    """
    distinct = attachments.select("cell_id", "hour", "entity_id").distinct()
    return (distinct.groupBy("cell_id", "hour")
            .agg(F.sort_array(F.collect_list("entity_id")).alias("ids")))


def cell_hourly_attachments(attachments: DataFrame) -> DataFrame:
    """Attachment rows per (cell_id, hour); a cell twice in one key counts twice."""
    return attachments.groupBy("cell_id", "hour").agg(F.count("*").alias("attachments"))


def cell_hourly_visits(attachments: DataFrame) -> DataFrame:
    """Runs of the same user in each cell's log ordered by (sec, entity_id).

    A row starts a visit when its user differs from the row before. Within
    one second rows are sorted by user, so each distinct user of that second
    starts one run, except the first one of the second when it equals the
    last user of the previous second in the log. This turns the run count
    into per-second aggregates and one window over at most 3,600 seconds per
    (cell, hour), however many attachments a busy cell has.
    """
    # Shuffled once: all later steps find the rows of a cell and hour together.
    per_user = attachments.select("cell_id", "hour", "sec", "entity_id").distinct().repartition("cell_id", "hour")
    per_sec = (per_user.groupBy("cell_id", "hour", "sec")
               .agg(F.count("*").alias("n_users"),
                    F.min("entity_id").alias("first_user"),
                    F.max("entity_id").alias("last_user")))
    w = Window.partitionBy("cell_id", "hour").orderBy("sec")
    prev_last = F.lag("last_user").over(w)
    joined = F.coalesce(prev_last == F.col("first_user"), F.lit(False))
    return (per_sec.withColumn("runs", F.col("n_users") - joined.cast("long"))
            .groupBy("cell_id", "hour").agg(F.sum("runs").alias("visits")))


ACCESS_TYPE = "array<struct<sec:int,entity_id:string,dist_m:double>>"


def cell_access_log(attachments: DataFrame) -> DataFrame:
    """One nested row per cell: every attachment as (sec, entity_id, dist_m), sorted."""
    return (attachments.groupBy("cell_id")
            .agg(F.sort_array(F.collect_list(F.struct("sec", "entity_id", "dist_m")))
                 .cast(ACCESS_TYPE).alias("accesses")))


def cell_totals(hourly: DataFrame, value: str, keys: tuple[str, ...] = ("cell_id",)) -> DataFrame:
    """Sum of an hourly count per cell; over several hours users become user-hours."""
    return hourly.groupBy(*keys).agg(F.sum(value).cast("long").alias("total"))


def busiest_cell(totals: DataFrame) -> DataFrame:
    """The row with the largest total; ties go to the smallest cell_id."""
    return totals.orderBy(F.desc("total"), F.asc("cell_id")).limit(1)


def hour_profile(hourly: DataFrame, value: str, fill: Column) -> DataFrame:
    """Dense 24-slot profile per cell: slot h holds hour h's value or ``fill``.

    Each cell has at most 24 hourly rows, so the per-cell map stays small.
    """
    by_hour = (hourly.groupBy("cell_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("hour", value))).alias("m")))
    profile = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                          lambda h: F.coalesce(F.col("m")[h], fill))
    return by_hour.select("cell_id", profile.alias("profile"))


def top_cells_per_hour(hourly_users: DataFrame, k: int = 10) -> DataFrame:
    """The k cells with most users in each hour; ties by cell_id.

    ``row_number() <= k`` is planned with a partial group limit, so each map
    task sends at most k rows per hour to the final ranking.
    """
    w = Window.partitionBy("hour").orderBy(F.desc("users"), F.asc("cell_id"))
    return (hourly_users.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("hour", "rank", "cell_id", "users"))


def radio_hourly_users(attachments: DataFrame, first_positions: DataFrame) -> DataFrame:
    """Distinct users per (radio, hour); a user counts under every radio it uses.

    The cell-to-radio lookup has one row per region cell id, a table bounded
    by the catalog; it is joined by a shuffle or broadcast as the optimizer
    sees fit.
    """
    radio = first_positions.select("cell_id", "radio")
    return (attachments.select("cell_id", "hour", "entity_id").join(radio, "cell_id")
            .groupBy("radio", "hour").agg(F.count_distinct("entity_id").alias("users")))


def cell_hourly_load(attachments_n: DataFrame, visits: DataFrame, users: DataFrame,
                     handovers: DataFrame) -> DataFrame:
    """Attachments, visits, users and handovers per (cell_id, hour), missing as 0."""
    keys = ["cell_id", "hour"]
    load = attachments_n.join(visits, keys, "left").join(users, keys, "left")
    out = load.join(handovers, keys, "full")
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("attachments", "visits", "users", "handovers")])


def approx_distinct(col: str, lg_config_k: int = 14) -> Column:
    """Estimated distinct count from a mergeable HLL sketch.

    The sketch keeps exact hash coupons while a group is small and switches
    to 2^k registers (relative error about 1.04 / 2^(k/2), 0.8% for k = 14)
    only for large groups, so small counts are not rounded off and large
    ones cost a few kilobytes per group. Partial sketches merge map-side.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def approx_cell_hourly_users(attachments: DataFrame) -> DataFrame:
    """Estimated distinct users per (cell_id, hour)."""
    return (attachments.groupBy("cell_id", "hour")
            .agg(approx_distinct("entity_id").alias("users_est")))


def approx_cell_distance_quantiles(attachments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact attachment count and approximate median and 90th percentile distance per cell."""
    q = F.percentile_approx("dist_m", [0.5, 0.9], accuracy)
    return (attachments.groupBy("cell_id")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("cell_id", "n", F.col("q")[0].alias("p50_m"), F.col("q")[1].alias("p90_m")))
