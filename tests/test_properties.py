"""Laws that hold on any input: the grid join, components, estimates and counts."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cellflow.operators import coverage as cov
from cellflow.operators import mobility as mob
from cellflow.plans import jobs


def _haversine(lat1, lon1, lat2, lon2, r=6373000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    h = min(h, 1.0)
    return 2 * r * math.atan2(math.sqrt(h), math.sqrt(1 - h))


@pytest.mark.parametrize("tile_deg", [0.001, 0.02, 0.5])
def test_grid_join_equals_brute_force(spark, tile_deg):
    rnd = random.Random(7)
    cells = [(i, f"c{i}", 22.6 + rnd.uniform(-0.3, 0.3), 114.0 + rnd.uniform(-0.3, 0.3),
              rnd.choice([0.0, 300.0, 1500.0, 8000.0, 60000.0, 900000.0, 3e7]), "GSM")
             for i in range(60)]
    # Points near the antimeridian and a pole exercise wrapped tiles.
    cells += [(100, "wrap", 10.0, 179.99, 5000.0, "GSM"), (101, "pole", 89.99, 0.0, 5000.0, "GSM")]
    samples = [(f"u{j}", j, 0, 22.6 + rnd.uniform(-0.5, 0.5), 114.0 + rnd.uniform(-0.5, 0.5))
               for j in range(300)]
    samples += [("w", 1000, 0, 10.0, -179.99), ("p", 1001, 0, 89.995, 120.0),
                ("swap", 1002, 0, 114.0, 22.6)]
    cdf = spark.createDataFrame(cells, "cell_seq long, cell_id string, lat double, lon double, "
                                       "range_m double, radio string")
    sdf = spark.createDataFrame(samples, "entity_id string, sec int, hour int, lat double, "
                                         "lon double")
    got = {(r["entity_id"], r["cell_seq"]): r["dist_m"]
           for r in cov.CellGrid(cdf, tile_deg=tile_deg).pairs(sdf).collect()}
    want = {}
    for e, _, _, lat, lon in samples:
        for seq, _, clat, clon, rng, _ in cells:
            d = _haversine(lat, lon, clat, clon)
            if d < rng and abs(d - rng) > 1e-3:
                want[(e, seq)] = d
    near_edge = {(e, seq) for e, _, _, lat, lon in samples for seq, _, clat, clon, rng, _ in cells
                 if abs(_haversine(lat, lon, clat, clon) - rng) <= 1e-3}
    assert set(got) - near_edge == set(want)
    for k, d in want.items():
        assert got[k] == pytest.approx(d, abs=1e-6)


def test_uncovered_is_the_complement_of_pairs(spark):
    cells = spark.createDataFrame([(1, "a", 22.6, 114.0, 1000.0, "GSM")],
                                  "cell_seq long, cell_id string, lat double, lon double, "
                                  "range_m double, radio string")
    samples = spark.createDataFrame(
        [("x", 1, 0, 22.6, 114.0), ("x", 1, 0, 22.6, 114.0), ("y", 2, 0, 22.7, 114.0)],
        "entity_id string, sec int, hour int, lat double, lon double")
    grid = cov.CellGrid(cells)
    assert grid.pairs(samples).count() == 2
    assert [r["entity_id"] for r in grid.uncovered(samples).collect()] == ["y"]


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f2"), ("c", "a"), ("g", "h"), ("h", "d")]
    hand = spark.createDataFrame([(f, t) for f, t in edges], "from_cell string, to_cell string")
    got = {r["cell_id"]: (r["component"], r["size"])
           for r in mob.handover_components(hand).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for f, t in edges:
        a, b = find(f), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    assert got == want


def test_estimates_within_bounds(spark, data_root):
    sf = f"{data_root}/sf0.01"
    exact = {(r["cell_id"], r["hour"]): r["users"]
             for r in jobs.cell_hourly_users(spark, sf).collect()}
    est = {(r["cell_id"], r["hour"]): r["users_est"]
           for r in jobs.approx_cell_hourly_users(spark, sf).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    att = jobs.nearest_cells(spark, sf, "phone", None)
    dists = {}
    for r in att.select("cell_id", "dist_m").collect():
        dists.setdefault(r["cell_id"], []).append(r["dist_m"])
    for r in jobs.approx_cell_distance_quantiles(spark, sf).collect():
        values = sorted(dists[r["cell_id"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50_m"]), (0.9, r["p90_m"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= 0.01 * n + 1 for k in ranks)


def test_counts_laws_and_hour_additivity(spark, data_root):
    sf = f"{data_root}/sf0.001"
    load = jobs.cell_hourly_load(spark, sf).collect()
    assert all(r["users"] <= r["visits"] <= r["attachments"] for r in load)
    all_hours = {(r["cell_id"], r["hour"]): r["users"]
                 for r in jobs.cell_hourly_users(spark, sf).collect()}
    one_hour = {(r["cell_id"], r["hour"]): r["users"]
                for r in jobs.cell_hourly_users(spark, sf, "phone", 8).collect()}
    assert one_hour == {k: v for k, v in all_hours.items() if k[1] == 8}
    within = jobs.detect_handovers(spark, sf, "phone", None).select("entity_id", "sec")
    across = jobs.handovers_cross_hour(spark, sf).select("entity_id", "sec")
    assert within.subtract(across).count() == 0


def test_plans_avoid_cartesian_products_and_python(spark, data_root):
    sf = f"{data_root}/sf0.001"
    for df in (jobs.nearest_cells(spark, sf), jobs.cell_hourly_visits(spark, sf),
               jobs.detect_handovers(spark, sf)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
    plan = jobs.nearest_cells(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_active_users_match_ranked_attachments(spark, data_root):
    sf = f"{data_root}/sf0.001"
    got = {r["hour"]: r["attached"] for r in jobs.hourly_active_users(spark, sf)
           .where("dataset = 'phone' and attached > 0").collect()}
    want = {r["hour"]: r["n"] for r in jobs.nearest_cells(spark, sf, "phone", None)
            .selectExpr("floor(sec / 3600) as hour", "entity_id").groupBy("hour")
            .agg(F.count_distinct("entity_id").alias("n")).collect()}
    assert got == want


def test_grids_see_a_changed_catalog(spark, tmp_path):
    path, tiles = str(tmp_path / "cells"), []
    for n in (1, 2):
        spark.createDataFrame([(i, str(i), 22.6, 114.0, 500.0, "GSM") for i in range(n)],
                              "cell_seq long, cell_id string, lat double, lon double, "
                              "range_m double, radio string").write.mode("overwrite").parquet(path)
        tiles.append(cov.CellGrid(spark.read.parquet(path)).n_tiles)
    assert tiles[1] == 2 * tiles[0]
