"""Movement between cells: handovers, trajectories and handover graphs.

A handover happens when a user's serving cell changes between two
consecutive sampled times. It is charged to the cell left, at the later
time. The serving cell table has one row per (entity, second), so the
ordering window over one entity and hour holds at most 3,600 rows and over
one entity and day at most 86,400, whatever the trace volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.geo import haversine_m
from cellflow.operators.components import connected_components
from cellflow.session import stored

HANDOVER_COLUMNS = ["entity_id", "sec", "hour", "from_cell", "to_cell"]


def detect_handovers(serving: DataFrame, cross_hour: bool = False,
                     entity_keys: tuple[str, ...] = ("entity_id",)) -> DataFrame:
    """One event per change of serving cell between consecutive sampled times.

    By default each (entity, hour) is its own sequence, so the first sample of
    every hour gives no event. ``cross_hour=True`` orders each entity's whole
    day instead. ``entity_keys`` can add columns, such as a day, that keep
    sequences apart. Gaps in coverage are skipped over: an event may span
    uncovered times.
    """
    part = list(entity_keys) if cross_hour else [*entity_keys, "hour"]
    w = Window.partitionBy(*part).orderBy("sec")
    prev = F.lag("cell_id").over(w)
    return (serving.select(*entity_keys, "sec", "hour", "cell_id", prev.alias("from_cell"))
            .where(F.col("from_cell").isNotNull() & (F.col("from_cell") != F.col("cell_id")))
            .select(*entity_keys, "sec", "hour", "from_cell", F.col("cell_id").alias("to_cell")))


def cell_hourly_handovers(handovers: DataFrame) -> DataFrame:
    """Handover events per cell left and hour."""
    return (handovers.groupBy(F.col("from_cell").alias("cell_id"), "hour")
            .agg(F.count("*").alias("handovers")))


def cells_left(first_positions: DataFrame, handovers: DataFrame) -> DataFrame:
    """First-position rows of the cells left at least once by handover."""
    left = handovers.select(F.col("from_cell").alias("cell_id")).distinct()
    return first_positions.join(left, "cell_id", "left_semi")


def handover_pairs(handovers: DataFrame) -> DataFrame:
    """Directed flows: events per (from_cell, to_cell, hour)."""
    return handovers.groupBy("from_cell", "to_cell", "hour").agg(F.count("*").alias("n"))


def ping_pongs(handovers: DataFrame, limit: int = 300,
               entity_keys: tuple[str, ...] = ("entity_id",)) -> DataFrame:
    """Per (from_cell, to_cell, hour): events, and those soon undone by a return.

    An event is a ping-pong if the user's next event leads back to the cell
    just left at most ``limit`` seconds later. Rows without any are left out.
    """
    w = Window.partitionBy(*entity_keys).orderBy("sec")
    back = ((F.lead("to_cell").over(w) == F.col("from_cell"))
            & (F.lead("sec").over(w) - F.col("sec") <= limit))
    return (handovers.select("from_cell", "to_cell", "hour", back.alias("back"))
            .groupBy("from_cell", "to_cell", "hour")
            .agg(F.count("*").alias("handovers"), F.count_if("back").alias("ping_pongs"))
            .where("ping_pongs > 0"))


def dwell_times(serving: DataFrame, entity_keys: tuple[str, ...] = ("entity_id",)) -> DataFrame:
    """Per (cell_id, hour): how long users stay on a serving cell.

    A stay runs from its first sampled time to the handover that ends it and
    counts in the handover's hour. A user's last stay is open: it runs to the
    last sampled time and counts in that hour, apart from the others.
    """
    user = Window.partitionBy(*entity_keys)
    w = user.orderBy("sec")
    begun = (serving.select(*entity_keys, "sec", "hour", "cell_id", F.lag("cell_id").over(w).alias("before"),
                            F.max(F.struct("sec", "hour")).over(user).alias("last"))
             .where("before is null or before <> cell_id"))
    stays = begun.withColumn("next", F.lead(F.struct("sec", "hour")).over(w)).select(
        "cell_id", F.coalesce("next", "last")["hour"].alias("hour"), F.col("next").isNull().alias("open"),
        (F.coalesce("next", "last")["sec"] - F.col("sec")).alias("seconds"))
    ended, still = F.when(~F.col("open"), F.col("seconds")), F.when(F.col("open"), F.col("seconds"))
    return stays.groupBy("cell_id", "hour").agg(
        F.count(ended).alias("stays"), F.avg(ended).alias("mean_sec"), F.median(ended).alias("median_sec"),
        F.count(still).alias("open_stays"), F.avg(still).alias("open_mean_sec"))


def commuter_flows(serving: DataFrame, night: tuple[int, int] = (0, 5),
                   day: tuple[int, int] = (9, 16)) -> DataFrame:
    """Users per (home_cell, work_cell): where they are most often at night and by day.

    Both spans of hours include their ends. Ties go to the smaller cell id;
    users without rows in one of the spans are left out.
    """
    def most(times: str) -> Column:
        return F.min(F.when(F.col(times) > 0, F.struct((-F.col(times)).alias("n"), "cell_id")))

    per_cell = serving.groupBy("entity_id", "cell_id").agg(
        F.count_if(F.col("hour").between(*night)).alias("nights"),
        F.count_if(F.col("hour").between(*day)).alias("days"))
    return (per_cell.groupBy("entity_id").agg(most("nights").alias("home"), most("days").alias("work"))
            .where("home is not null and work is not null")
            .groupBy(F.col("home.cell_id").alias("home_cell"), F.col("work.cell_id").alias("work_cell"))
            .agg(F.count("*").alias("users")))


def user_encounters(serving: DataFrame, gap: int = 60,
                    entity_keys: tuple[str, ...] = ("entity_id",)) -> DataFrame:
    """Per (cell_id, hour of the earlier time): pairs of users served within ``gap`` seconds, and users in them.

    Times are dealt into slots as long as the gap, so that a time only meets
    those of its own and the next slot. A crowded cell is thereby many small
    groups, and a group that is still large is split by adaptive execution.
    ``entity_keys`` beyond the id, such as a day, must agree for two users to meet.
    """
    apart = [k for k in entity_keys if k != "entity_id"]
    slot = F.floor(F.col("sec") / max(gap, 1))
    # Both sides of the join read these rows.
    times = stored(serving.select("cell_id", "sec", "hour", "entity_id", *apart))
    first = times.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    later = times.select("cell_id", *apart, slot.alias("slot"), F.col("sec").alias("then"), F.col("entity_id").alias("other"))
    met = (first.join(later, ["cell_id", *apart, "slot"])
           .where(F.col("then").between(F.col("sec"), F.col("sec") + gap) & (F.col("other") != F.col("entity_id"))))
    pairs = met.select("cell_id", "hour", *apart, F.least("entity_id", "other").alias("a"),
                       F.greatest("entity_id", "other").alias("b")).distinct()
    users = pairs.select("cell_id", "hour", F.explode(F.array(F.struct(*apart, F.col("a").alias("id")),
                                                              F.struct(*apart, F.col("b").alias("id")))).alias("user"))
    # Every pair stands for two rows here.
    return users.groupBy("cell_id", "hour").agg(F.floor(F.count("*") / 2).alias("pairs"),
                                                F.count_distinct("user").alias("users"))


def taxi_trips(raw: DataFrame, serving: DataFrame) -> DataFrame:
    """Trips with a passenger between two free times, and the cells that serve their ends.

    ``raw`` is the checked taxi trace with ``entity_id, sec, occupied``. Rows
    of one second are one time, occupied if any of them is. Trips that the
    start or end of a taxi's data cuts off are left out.
    """
    times = (raw.where("occupied is not null").groupBy("entity_id", "sec")
             .agg(F.max(F.col("occupied") == 1).alias("busy")))
    w = Window.partitionBy("entity_id").orderBy("sec")
    # A trip is named by the free times before it.
    runs = times.select("entity_id", "sec", "busy", F.count_if(~F.col("busy")).over(w).alias("run"),
                        F.lead("busy").over(w).alias("next"))
    trips = (runs.where("busy and run > 0").groupBy("entity_id", "run")
             .agg(F.min("sec").alias("start_sec"), F.max("sec").alias("end_sec"), F.count("*").alias("times"),
                  F.bool_or(~F.col("next")).alias("ended")).where("ended"))
    cells = serving.select("entity_id", "sec", "cell_id")
    for end, cell in (("start_sec", "from_cell"), ("end_sec", "to_cell")):
        trips = trips.join(cells.withColumnsRenamed({"sec": end, "cell_id": cell}), ["entity_id", end], "left")
    return trips.select("entity_id", "start_sec", "end_sec", "times", "from_cell", "to_cell")


def speed_check(samples: DataFrame, limit: float = 200.0, day_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per entity: times, clashing positions, and moves faster than ``limit`` km/h.

    A time with several positions is a clash, and moves lead over it. With
    ``day_keys`` no move joins two days.
    """
    times = samples.groupBy("entity_id", *day_keys, "sec").agg(
        F.min(F.struct("lat", "lon")).alias("low"), F.max(F.struct("lat", "lon")).alias("high"))
    clash = F.col("low") != F.col("high")
    # A whole day has at most 86,400 times. Clashes form a sequence of their own.
    before = F.lag(F.struct("sec", "low")).over(Window.partitionBy("entity_id", *day_keys, "clash").orderBy("sec"))
    steps = times.withColumn("clash", clash).withColumn("before", before)
    metres = haversine_m(F.col("before.low.lat"), F.col("before.low.lon"), F.col("low.lat"), F.col("low.lon"))
    kmh = F.when(~F.col("clash"), metres / (F.col("sec") - F.col("before.sec")) * 3.6)
    return steps.select("entity_id", "clash", kmh.alias("kmh")).groupBy("entity_id").agg(
        F.count("*").alias("times"), F.count_if("clash").alias("clashes"), F.count("kmh").alias("moves"),
        F.count_if(F.col("kmh") > limit).alias("fast_moves"), F.max("kmh").alias("max_kmh"))


def entity_hourly_handovers(handovers: DataFrame) -> DataFrame:
    """Events and distinct cells left per (entity_id, hour)."""
    return (handovers.groupBy("entity_id", "hour")
            .agg(F.count("*").alias("handovers"),
                 F.count_distinct("from_cell").alias("cells_left")))


def cell_handover_balance(handovers: DataFrame) -> DataFrame:
    """Per cell: events into it, events out of it, and their difference."""
    out_n = handovers.groupBy(F.col("from_cell").alias("cell_id")).agg(F.count("*").alias("out_n"))
    in_n = handovers.groupBy(F.col("to_cell").alias("cell_id")).agg(F.count("*").alias("in_n"))
    both = in_n.join(out_n, "cell_id", "full")
    return both.select("cell_id",
                       F.coalesce("in_n", F.lit(0)).alias("in_n"),
                       F.coalesce("out_n", F.lit(0)).alias("out_n")
                       ).withColumn("net", F.col("in_n") - F.col("out_n"))


STEP_TYPE = "array<struct<sec:int,cells:array<struct<cell_id:string,dist_m:double>>>>"


def trajectories(attachments: DataFrame) -> DataFrame:
    """Each user's attachment lists in time order, one nested row per user.

    Steps are built per (entity, second) first, then gathered per entity; a
    user has at most one step per second of the day.
    """
    steps = (attachments.groupBy("entity_id", "sec")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "cell_id", "dist_m"))).alias("c"))
             .select("entity_id", F.struct(
                 "sec", F.transform("c", lambda x: F.struct(
                     x["cell_id"].alias("cell_id"), x["dist_m"].alias("dist_m"))).alias("cells")
             ).alias("step")))
    return (steps.groupBy("entity_id")
            .agg(F.sort_array(F.collect_list("step")).cast(STEP_TYPE).alias("steps")))


def flatten_trajectories(trajs: DataFrame) -> DataFrame:
    """One row per attachment of nested trajectories, with its 1-based rank."""
    steps = trajs.select("entity_id", F.explode("steps").alias("s"))
    cells = steps.select("entity_id", F.col("s.sec").alias("sec"),
                         F.posexplode("s.cells").alias("pos", "c"))
    return cells.select("entity_id", "sec", (F.col("pos") + 1).cast("int").alias("rank"),
                        F.col("c.cell_id").alias("cell_id"), F.col("c.dist_m").alias("dist_m"))


def handover_components(handovers: DataFrame) -> DataFrame:
    """Connected components of the undirected handover graph between cells.

    Returns ``cell_id, component, size`` where the component is its smallest
    cell id.
    """
    labels = (connected_components(handovers.select(F.col("from_cell").alias("src"),
                                                    F.col("to_cell").alias("dst")))
              .withColumnRenamed("vertex", "cell_id"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("cell_id", "component", "size")
