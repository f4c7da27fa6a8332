"""Hand-built tables with odd rows: parsing, geofence, attachment and handovers."""

import math

import pytest

from cellflow.operators import mobility as mob
from cellflow.plans import jobs
from tables import write_tables


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("small")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_catalog_lines_split_into_cells_and_rejects(spark, small):
    cells = rows(jobs.catalog_cells(spark, small), "cell_seq")
    rejects = rows(jobs.catalog_rejects(spark, small), "line_id", "reason")
    assert cells == [(i,) for i in (1, 2, 3, 4, 5, 9, 10, 11)]
    assert rejects == [(6, "lat"), (7, "lon"), (8, "range_m"), (12, "lat")]


def test_region_excludes_outside_and_vertex(spark, small):
    region = rows(jobs.region_cells(spark, small), "cell_seq", "cell_id", "lat")
    assert [r[0] for r in region] == [1, 2, 3, 4, 5, 11]
    assert region[4][2] == 22.6


def test_first_position_and_duplicates(spark, small):
    first = {r["cell_id"]: r["cell_seq"] for r in jobs.cell_first_position(spark, small).collect()}
    assert first["101"] == 1
    dup = jobs.catalog_duplicate_ids(spark, small).collect()
    assert [(r["cell_id"], r["n_rows"], list(r["seqs"]), r["n_positions"]) for r in dup] == [
        ("101", 2, [1, 4], 2)]


def test_trace_reading_and_rejects(spark, small):
    samples = rows(jobs.read_trace(spark, small, "phone", None), "entity_id", "sec")
    rejects = rows(jobs.trace_rejects(spark, small, "phone"), "entity_id", "reason")
    assert ("0000000002", 8 * 3600 + 30 * 60) in samples
    assert samples.count(("0000000002", 30600)) == 2
    assert rejects == [("0000000003", "time"), ("0000000004", "lat"), ("0000000005", "lon"),
                       ("0000000008", "time")]
    assert len(samples) + len(rejects) == 13
    with pytest.raises(ValueError):
        jobs.read_trace(spark, small, "ship")


def test_truck_days_stay_apart(spark, small):
    trucks = rows(jobs.read_truck_trace(spark, small), "day", "sec")
    assert trucks == [("2026-03-02", 28800), ("2026-03-02", 28860), ("2026-03-03", 28830)]
    events = rows(jobs.truck_daily_handovers(spark, small), "day", "sec", "from_cell", "to_cell")
    assert events == [("2026-03-02", 28860, "101", "102")]


def test_nearest_cells_ties_and_pooling(spark, small):
    att = jobs.nearest_cells(spark, small, "phone", 8)
    at = {(r["entity_id"], r["sec"], r["rank"]): (r["cell_seq"], r["dist_m"]) for r in att.collect()}
    # Lines 2 and 3 share a site: the lower line ranks first.
    assert at[("0000000001", 28810, 1)][0] == 2
    assert at[("0000000001", 28810, 2)][0] == 3
    # Repeated samples pool into one key: the same cell may appear twice.
    assert at[("0000000002", 30600, 1)][0] == 1 and at[("0000000002", 30600, 2)][0] == 1
    # A sample at 0/0 is covered by no region cell.
    assert not any(k[0] == "0000000006" for k in at)
    gaps = rows(jobs.coverage_gaps(spark, small, "phone", 8), "entity_id")
    assert gaps == [("0000000006",)]


def test_handovers_within_and_across_hours(spark, small):
    within = rows(jobs.detect_handovers(spark, small, "phone", None),
                  "entity_id", "sec", "from_cell", "to_cell")
    assert within == [("0000000001", 28810, "101", "102"), ("0000000001", 32399, "102", "101")]
    across = rows(jobs.handovers_cross_hour(spark, small), "entity_id", "sec", "from_cell")
    assert across == [("0000000001", 28810, "101"), ("0000000001", 32399, "102"),
                      ("0000000001", 32405, "101")]


def test_ping_pongs_and_stays_of_known_users(spark):
    serving = spark.createDataFrame(
        [("u", sec, sec // 3600, cell) for sec, cell in
         [(3000, "a"), (3100, "a"), (3500, "b"), (3700, "a"), (3800, "b"), (4200, "a"), (4300, "a")]]
        + [("v", 50, 0, "a")], "entity_id string, sec int, hour int, cell_id string")
    hand = mob.detect_handovers(serving, cross_hour=True)
    # The return at 3700 undoes 3500, the one at 3800 undoes 3700; 4200 comes too late for 3800.
    assert rows(mob.ping_pongs(hand), "from_cell", "to_cell", "hour", "handovers", "ping_pongs") == [
        ("a", "b", 0, 1, 1), ("b", "a", 1, 2, 1)]
    assert rows(mob.dwell_times(serving), "cell_id", "hour", "stays", "mean_sec", "open_stays",
                "open_mean_sec") == [("a", 0, 1, 500.0, 1, 0.0), ("a", 1, 1, 100.0, 1, 100.0),
                                     ("b", 1, 2, 300.0, 0, None)]


def test_users_visits_and_attachments(spark, small):
    load = {(r["cell_id"], r["hour"]): r for r in jobs.cell_hourly_load(spark, small).collect()}
    for r in load.values():
        assert r["users"] <= r["visits"] <= r["attachments"]
    assert load[("101", 8)]["handovers"] == 1


def _haversine(lat1, lon1, lat2, lon2, r=6373000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    h = min(h, 1.0)
    return 2 * r * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_map_coordinates_of_known_points(spark):
    from pyspark.sql import functions as F

    from cellflow.functions.geo import map_xy
    df = spark.createDataFrame([(22.6, 114.0), (22.423773, 114.650691)], "lat double, lon double")
    xy = map_xy(F.col("lat"), F.col("lon"))
    got = df.select(*[v.alias(k) for k, v in xy.items()]).collect()
    assert got[0]["dist_m"] == pytest.approx(34152.640, abs=1e-3)
    assert got[0]["bearing"] == pytest.approx(0.975714, abs=1e-6)
    assert (got[0]["x_px"], got[0]["y_px"]) == pytest.approx((212.660, 134.911), abs=1e-3)
    assert (got[0]["x_fit"], got[0]["y_fit"]) == pytest.approx((199.295, 140.078), abs=1e-3)
    assert got[1]["x_fit"] == pytest.approx(670.999, abs=1e-3)
