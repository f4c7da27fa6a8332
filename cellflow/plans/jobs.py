"""End-to-end jobs over a folder of input tables.

Each job takes the session, the folder and its parameters and returns a lazy
DataFrame; nothing is collected into Python. Parameters default to the usual
view: the phone trace at 08h, all radios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import params
from cellflow.operators import areas as ar
from cellflow.operators import coverage as cov
from cellflow.operators import layers as lay
from cellflow.operators import load
from cellflow.operators import mobility as mob
from cellflow.operators import routes
from cellflow.operators.importance import importance
from cellflow.operators.overlap import coverage_overlap
from cellflow.operators.profiles import profile_clusters
from cellflow.plans import inputs as io
from cellflow.sources import catalog as cat
from cellflow.sources import traces as tr

# ---------------------------------------------------------------- catalog


def catalog_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cells of every catalog line with valid numbers, input order kept."""
    return cat.catalog_cells(io.catalog(spark, tables_dir))


def catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines quarantined for an invalid position or range, with the reason."""
    return cat.catalog_rejects(io.catalog(spark, tables_dir))


def region_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells strictly inside the city region."""
    return io.region_cells(spark, tables_dir)


def cell_first_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical row per region cell id: its first catalog line."""
    return io.first_positions(spark, tables_dir)


def catalog_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region cell ids carried by several catalog lines."""
    return cat.duplicate_ids(io.region_cells(spark, tables_dir))


def catalog_geofence_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines whose text position parses to a point inside the region."""
    return cat.geofence_text(io.catalog(spark, tables_dir))


def cell_map_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map distance, bearing and pixels of every region cell row."""
    return lay.cell_map_coordinates(io.region_cells(spark, tables_dir))


# ---------------------------------------------------------------- traces


def read_trace(spark: SparkSession, tables_dir: str, dataset: str = "phone",
               hour: int | None = 8) -> DataFrame:
    """Valid samples of one trace for one hour (or all with ``hour=None``)."""
    return io.samples(spark, tables_dir, dataset, hour)


def read_truck_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid truck samples with their date token."""
    return tr.truck_samples(io.raw_trace(spark, tables_dir, "truck"))


def trace_rejects(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """Trace rows quarantined as unreadable, with the first failed check."""
    return tr.rejects(io.raw_trace(spark, tables_dir, dataset), dataset)


def samples_in_region(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                      hour: int | None = 8) -> DataFrame:
    """Samples strictly inside the city region."""
    return cat.geofence(io.samples(spark, tables_dir, dataset, hour))


def input_counts(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                 hour: int | None = 8) -> DataFrame:
    """One row: cells in the region and samples of the dataset in the hour."""
    n_cells = io.region_cells(spark, tables_dir).agg(F.count("*").alias("n_cells"))
    n_samples = io.samples(spark, tables_dir, dataset, hour).agg(F.count("*").alias("n_samples"))
    return n_cells.select("n_cells", n_samples.select("n_samples").scalar().alias("n_samples"))


def trace_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows read, kept, rejected by reason, exact repeats, conflicts."""
    parts = [tr.quality_summary(io.raw_trace(spark, tables_dir, d), d) for d in params.DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- coverage


def sample_coverage(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                    hour: int | None = 8) -> DataFrame:
    """Every (sample, region cell) pair within the cell's range, with the distance."""
    return io.coverage(spark, tables_dir, dataset, hour)


def nearest_cells(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                  hour: int | None = 8) -> DataFrame:
    """The three nearest covering cells per user and time."""
    return io.attachments(spark, tables_dir, dataset, hour)


def serving_cell(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                 hour: int | None = 8) -> DataFrame:
    """The nearest covering cell per user and time."""
    return io.serving(spark, tables_dir, dataset, hour)


def coverage_gaps(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                  hour: int | None = 8) -> DataFrame:
    """Samples that no region cell covers."""
    return io.grid(spark, tables_dir).uncovered(io.samples(spark, tables_dir, dataset, hour))


def coverage_ratio_by_hour(spark: SparkSession, tables_dir: str,
                           dataset: str = "phone") -> DataFrame:
    """Per hour, the share of samples that at least one region cell covers."""
    return cov.coverage_ratio_by_hour(io.samples(spark, tables_dir, dataset, None),
                                      io.grid(spark, tables_dir))


def sample_coverage_depth(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                          hour: int | None = 8) -> DataFrame:
    """Distinct covering cells per user and time, zero when uncovered."""
    s = io.samples(spark, tables_dir, dataset, hour)
    return cov.coverage_depth(s, io.grid(spark, tables_dir).pairs(s))


# ---------------------------------------------------------------- load


def cell_hourly_users(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                      hour: int | None = None) -> DataFrame:
    """Distinct users per cell and hour over all three attachments."""
    return load.cell_hourly_users(io.attachments(spark, tables_dir, dataset, hour))


def cell_hourly_user_ids(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                         hour: int | None = None) -> DataFrame:
    """The sorted ids behind each cell's hourly user count."""
    return load.cell_hourly_user_ids(io.attachments(spark, tables_dir, dataset, hour))


def cell_hourly_attachments(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                            hour: int | None = None) -> DataFrame:
    """Attachment records per cell and hour."""
    return load.cell_hourly_attachments(io.attachments(spark, tables_dir, dataset, hour))


def cell_hourly_visits(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                       hour: int | None = None) -> DataFrame:
    """Runs of the same user in each cell's time-ordered log, per hour."""
    return load.cell_hourly_visits(io.attachments(spark, tables_dir, dataset, hour))


def cell_access_log(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                    hour: int | None = 8) -> DataFrame:
    """Each cell's attachments as one sorted nested list."""
    return load.cell_access_log(io.attachments(spark, tables_dir, dataset, hour))


def cell_user_totals(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                     hour: int | None = 8) -> DataFrame:
    """Users per cell summed over the hours in scope."""
    return load.cell_totals(cell_hourly_users(spark, tables_dir, dataset, hour), "users")


def cell_handover_totals(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                         hour: int | None = 8) -> DataFrame:
    """Handovers per cell left summed over the hours in scope."""
    return load.cell_totals(cell_hourly_handovers(spark, tables_dir, dataset, hour), "handovers")


def busiest_cell_by_users(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                          hour: int | None = 8) -> DataFrame:
    """The cell with the most users in scope."""
    return load.busiest_cell(cell_user_totals(spark, tables_dir, dataset, hour))


def busiest_cell_by_handovers(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                              hour: int | None = 8) -> DataFrame:
    """The cell left most often by handover in scope."""
    return load.busiest_cell(cell_handover_totals(spark, tables_dir, dataset, hour))


def cell_user_profiles(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """Users of each cell in each of the 24 hours, as a dense array."""
    return load.hour_profile(cell_hourly_users(spark, tables_dir, dataset, None), "users",
                             F.lit(0).cast("long"))


def cell_user_id_profiles(spark: SparkSession, tables_dir: str,
                          dataset: str = "phone") -> DataFrame:
    """Ids of each cell's users in each of the 24 hours."""
    return load.hour_profile(cell_hourly_user_ids(spark, tables_dir, dataset, None), "ids",
                             F.array().cast("array<string>"))


def cell_handover_profiles(spark: SparkSession, tables_dir: str,
                           dataset: str = "phone") -> DataFrame:
    """Handovers leaving each cell in each of the 24 hours."""
    return load.hour_profile(cell_hourly_handovers(spark, tables_dir, dataset, None),
                             "handovers", F.lit(0).cast("long"))


def top_cells_per_hour(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                       k: int = 10) -> DataFrame:
    """The k most loaded cells by users in every hour."""
    return load.top_cells_per_hour(cell_hourly_users(spark, tables_dir, dataset, None), k)


def radio_hourly_users(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """Distinct users per radio standard and hour."""
    return load.radio_hourly_users(io.attachments(spark, tables_dir, dataset, None),
                                   io.first_positions(spark, tables_dir))


def cell_hourly_load(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """Attachments, visits, users and handovers per cell and hour."""
    # All four measures come from one table of attachments, worked out once.
    # The serving cell is the first attachment.
    att = io.attachments(spark, tables_dir, dataset, None).checkpoint()
    serving = att.where(F.col("rank") == 1)
    hand = mob.cell_hourly_handovers(mob.detect_handovers(serving))
    return load.cell_hourly_load(load.cell_hourly_attachments(att), load.cell_hourly_visits(att),
                                 load.cell_hourly_users(att), hand)


def dataset_cell_hourly_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per cell and hour for all four traces, tagged by dataset."""
    g = io.grid(spark, tables_dir)
    parts = []
    for d in params.DATASETS:
        att = cov.nearest_cells(g.nearest_pairs(io.lookup_samples(spark, tables_dir, d, None), params.DEFAULT_K))
        parts.append(load.cell_hourly_users(att).select(F.lit(d).alias("dataset"), "*"))
    return _union(parts)


def hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and hour: entities reporting, and those attached to a cell."""
    g = io.grid(spark, tables_dir)
    parts = []
    for d in params.DATASETS:
        s = io.samples(spark, tables_dir, d, None)
        entities = s.groupBy("hour").agg(F.count_distinct("entity_id").alias("entities"))
        # Any covering cell will do, so the pairs need no ranking.
        attached = (g.nearest_pairs(s).groupBy("hour")
                    .agg(F.count_distinct("entity_id").alias("attached")))
        parts.append(entities.join(attached, "hour", "left").select(
            F.lit(d).alias("dataset"), "hour", "entities",
            F.coalesce("attached", F.lit(0)).alias("attached")))
    return _union(parts)


def approx_cell_hourly_users(spark: SparkSession, tables_dir: str,
                             dataset: str = "phone") -> DataFrame:
    """Estimated distinct users per cell and hour."""
    return load.approx_cell_hourly_users(io.attachments(spark, tables_dir, dataset, None))


def approx_hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct entities per dataset and hour."""
    parts = [io.samples(spark, tables_dir, d, None).groupBy("hour")
             .agg(load.approx_distinct("entity_id").alias("entities_est"))
             .select(F.lit(d).alias("dataset"), "hour", "entities_est")
             for d in params.DATASETS]
    return _union(parts)


def approx_cell_distance_quantiles(spark: SparkSession, tables_dir: str,
                                   dataset: str = "phone") -> DataFrame:
    """Approximate median and 90th percentile attachment distance per cell."""
    return load.approx_cell_distance_quantiles(io.attachments(spark, tables_dir, dataset, None))


# ---------------------------------------------------------------- mobility


def detect_handovers(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                     hour: int | None = 8) -> DataFrame:
    """Changes of serving cell between consecutive samples within one hour."""
    return mob.detect_handovers(io.serving(spark, tables_dir, dataset, hour))


def handovers_cross_hour(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """Changes of serving cell over each user's whole day."""
    return mob.detect_handovers(io.serving(spark, tables_dir, dataset, None), cross_hour=True)


def cell_hourly_handovers(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                          hour: int | None = None) -> DataFrame:
    """Handover events per cell left and hour."""
    return mob.cell_hourly_handovers(detect_handovers(spark, tables_dir, dataset, hour))


def cells_left_by_handover(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                           hour: int | None = 8) -> DataFrame:
    """First-position rows of the cells left at least once by handover."""
    return mob.cells_left(io.first_positions(spark, tables_dir),
                          detect_handovers(spark, tables_dir, dataset, hour))


def trajectories(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                 hour: int | None = 8) -> DataFrame:
    """Each user's attachment lists in time order."""
    return mob.trajectories(io.attachments(spark, tables_dir, dataset, hour))


def flatten_trajectories(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                         hour: int | None = 8) -> DataFrame:
    """Nested trajectories flattened back to one row per attachment."""
    return mob.flatten_trajectories(trajectories(spark, tables_dir, dataset, hour))


def handover_pairs(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """Directed handover flows per cell pair and hour."""
    return mob.handover_pairs(detect_handovers(spark, tables_dir, dataset, None))


def entity_hourly_handovers(spark: SparkSession, tables_dir: str,
                            dataset: str = "phone") -> DataFrame:
    """Handovers and cells left per user and hour."""
    return mob.entity_hourly_handovers(detect_handovers(spark, tables_dir, dataset, None))


def cell_handover_balance(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """Handovers into and out of each cell over the day."""
    return mob.cell_handover_balance(detect_handovers(spark, tables_dir, dataset, None))


def handover_cell_components(spark: SparkSession, tables_dir: str,
                             dataset: str = "phone") -> DataFrame:
    """Clusters of cells connected by handovers."""
    return mob.handover_components(detect_handovers(spark, tables_dir, dataset, None))


def _whole_day_serving(spark: SparkSession, tables_dir: str,
                       dataset: str) -> tuple[DataFrame, tuple[str, ...]]:
    """All serving cells, and the columns that tell users apart: a truck's days are users of their own."""
    if dataset == "truck":
        return cov.serving_cell(_truck_coverage(spark, tables_dir), keys=_TRUCK_KEYS), ("entity_id", "day")
    return io.serving(spark, tables_dir, dataset, None), ("entity_id",)


def handover_ping_pong(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                       limit: int = 300) -> DataFrame:
    """Handovers soon undone by a return to the cell just left, per cell pair and hour.

    Many of them show two cells whose handover thresholds are set too close.
    """
    serving, users = _whole_day_serving(spark, tables_dir, dataset)
    return mob.ping_pongs(mob.detect_handovers(serving, cross_hour=True, entity_keys=users), limit, users)


def cell_dwell_times(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """How long users stay on a cell before a handover: passing traffic against residents."""
    return mob.dwell_times(*_whole_day_serving(spark, tables_dir, dataset))


def cell_outage_takeover(spark: SparkSession, tables_dir: str, dataset: str = "phone") -> DataFrame:
    """Which cells would take over each cell's users if it failed, and how many would lose coverage."""
    return cov.outage_takeovers(io.lookup_samples(spark, tables_dir, dataset, None), io.grid(spark, tables_dir))


def commuter_flows(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                   night: tuple[int, int] = (0, 5), day: tuple[int, int] = (9, 16)) -> DataFrame:
    """How many users spend the night near one cell and the working day near another."""
    return mob.commuter_flows(io.serving(spark, tables_dir, dataset, None), night, day)


def user_encounters(spark: SparkSession, tables_dir: str, dataset: str = "phone", gap: int = 60) -> DataFrame:
    """How many pairs of users meet on each cell in each hour."""
    serving, users = _whole_day_serving(spark, tables_dir, dataset)
    return mob.user_encounters(serving, gap, users)


def cell_importance(spark: SparkSession, tables_dir: str, dataset: str = "phone", damping: float = 0.85) -> DataFrame:
    """Cells ranked by the handovers that lead to them from cells that matter."""
    pairs = handover_pairs(spark, tables_dir, dataset).withColumnsRenamed({"from_cell": "src", "to_cell": "dst"})
    return importance(pairs, damping).withColumnRenamed("node", "cell_id")


def cell_profile_clusters(spark: SparkSession, tables_dir: str, dataset: str = "phone", k: int = 4) -> DataFrame:
    """Cells grouped by the shape of their daily load: residential, business and transit areas."""
    return profile_clusters(cell_user_profiles(spark, tables_dir, dataset), k)


def frequent_routes(spark: SparkSession, tables_dir: str, dataset: str = "phone", min_users: int = 3) -> DataFrame:
    """Sequences of serving cells that several users pass: the main corridors of movement."""
    serving, users = _whole_day_serving(spark, tables_dir, dataset)
    return routes.frequent_routes(serving, min_users, users)


def cell_coverage_overlap(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                          hour: int | None = None) -> DataFrame:
    """For each pair of cells, the share of their covered samples that both cover, to find redundant cells."""
    return coverage_overlap(io.samples(spark, tables_dir, dataset, hour), io.region_cells(spark, tables_dir))


def area_hourly_users(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                      areas: DataFrame | None = None) -> DataFrame:
    """Users per hour in each of many areas; without ``areas``, in one around each cell."""
    if areas is None:
        areas = ar.surroundings(io.first_positions(spark, tables_dir))
    return ar.area_hourly_users(io.samples(spark, tables_dir, dataset, None), areas)


def taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger trips of taxis, with the cells near which they begin and end."""
    return mob.taxi_trips(tr.taxi_occupancy(io.raw_trace(spark, tables_dir, "taxi")),
                          io.serving(spark, tables_dir, "taxi", None))


def trace_speed_check(spark: SparkSession, tables_dir: str, dataset: str = "phone", limit: float = 200.0) -> DataFrame:
    """Ids whose trace cannot be one device: clashing positions or impossible speeds."""
    if dataset == "truck":
        return mob.speed_check(read_truck_trace(spark, tables_dir), limit, ("day",))
    return mob.speed_check(io.samples(spark, tables_dir, dataset, None), limit)


def dataset_cell_hourly_handovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handovers per cell left and hour for all four traces, tagged by dataset."""
    g = io.grid(spark, tables_dir)
    parts = []
    for d in params.DATASETS:
        srv = cov.serving_cell(g.nearest_pairs(io.lookup_samples(spark, tables_dir, d, None)))
        parts.append(mob.cell_hourly_handovers(mob.detect_handovers(srv))
                     .select(F.lit(d).alias("dataset"), "*"))
    return _union(parts)


_TRUCK_KEYS = ("entity_id", "day", "hour", "sec")


def _truck_coverage(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return io.grid(spark, tables_dir).nearest_pairs(
        tr.truck_samples(io.scanned_trace(spark, tables_dir, "truck")), k)


def truck_daily_handovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck handovers with each day's samples kept apart."""
    srv = cov.serving_cell(_truck_coverage(spark, tables_dir), keys=_TRUCK_KEYS)
    return mob.detect_handovers(srv, entity_keys=("entity_id", "day"))


def truck_daily_cell_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck users per day, cell and hour."""
    att = cov.nearest_cells(_truck_coverage(spark, tables_dir, params.DEFAULT_K), keys=_TRUCK_KEYS)
    return att.groupBy("day", "cell_id", "hour").agg(F.count_distinct("entity_id").alias("users"))


# ---------------------------------------------------------------- layers


def cells_map_layer(spark: SparkSession, tables_dir: str, radio: str | None = None) -> DataFrame:
    """Markers for every region cell, sized by range."""
    return lay.cells_layer(io.region_cells(spark, tables_dir), radio)


def handover_ranges_map_layer(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                              hour: int | None = 8, radio: str | None = None) -> DataFrame:
    """Range markers of only the cells left by handover."""
    return lay.handover_ranges_layer(cells_left_by_handover(spark, tables_dir, dataset, hour),
                                     radio)


def users_map_layer(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                    hour: int | None = 8, radio: str | None = None,
                    size: str = "relative") -> DataFrame:
    """Cells sized by users, relative to the busiest cell or linearly."""
    return lay.totals_layer(cell_user_totals(spark, tables_dir, dataset, hour),
                            io.first_positions(spark, tables_dir), dataset, radio, size)


def users_map_layer_linear(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                           hour: int | None = 8, radio: str | None = None) -> DataFrame:
    return users_map_layer(spark, tables_dir, dataset, hour, radio, "linear")


def handovers_map_layer(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                        hour: int | None = 8, radio: str | None = None,
                        size: str = "relative") -> DataFrame:
    """Cells sized by handovers leaving them."""
    return lay.totals_layer(cell_handover_totals(spark, tables_dir, dataset, hour),
                            io.first_positions(spark, tables_dir), dataset, radio, size)


def handovers_map_layer_linear(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                               hour: int | None = 8, radio: str | None = None) -> DataFrame:
    return handovers_map_layer(spark, tables_dir, dataset, hour, radio, "linear")


def positions_map_layer(spark: SparkSession, tables_dir: str, dataset: str = "phone",
                        hour: int | None = 8) -> DataFrame:
    """Every sample of the hour as a marker, covered or not."""
    return lay.positions_layer(io.samples(spark, tables_dir, dataset, hour), dataset)


def layer(spark: SparkSession, tables_dir: str, dataset: str = "phone", hour: int = 8,
          radio: str | None = None, metric: str = "users") -> DataFrame:
    """The layer of one metric for one dataset, hour and radio."""
    params.check_dataset(dataset)
    params.check_metric(metric)
    params.check_hour(hour)
    if metric == "cells":
        return cells_map_layer(spark, tables_dir, radio)
    if metric == "handover_ranges":
        return handover_ranges_map_layer(spark, tables_dir, dataset, hour, radio)
    if metric == "users":
        return users_map_layer(spark, tables_dir, dataset, hour, radio)
    if metric == "handovers":
        return handovers_map_layer(spark, tables_dir, dataset, hour, radio)
    return positions_map_layer(spark, tables_dir, dataset, hour)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
