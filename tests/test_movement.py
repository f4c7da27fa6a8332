"""Flows, encounters, outages, trips, speeds and groups of cells against plain Python versions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellflow.operators import coverage as cov
from cellflow.operators import mobility as mob
from cellflow.operators.importance import importance
from cellflow.operators.profiles import profile_clusters
from cellflow.operators.routes import frequent_routes
from cellflow.plans import inputs as io
from cellflow.plans import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def serving(spark, folder):
    return [r.asDict() for r in jobs.serving_cell(spark, folder, "phone", None).collect()]


def test_outage_takeover(spark, folder, serving):
    own = {(r["entity_id"], r["sec"]): r["cell_id"] for r in serving}
    best = {}
    for r in jobs.sample_coverage(spark, folder, "phone", None).collect():
        key = r["entity_id"], r["sec"]
        if r["cell_id"] != own[key]:
            best[key] = min(best.get(key, (math.inf,)), (r["dist_m"], r["cell_seq"], r["cell_id"]))
    times, users = Counter(), defaultdict(set)
    for (entity, sec), cell in own.items():
        row = cell, sec // 3600, best.get((entity, sec), (0, 0, None))[2]
        times[row] += 1
        users[row].add(entity)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.cell_outage_takeover(spark, folder).collect()}
    assert got == {k: (n, len(users[k])) for k, n in times.items()} and len(got) > 5


def test_coverage_by_shuffle_equals_broadcast(spark, folder):
    samples, cells = io.samples(spark, folder, "taxi", None), io.region_cells(spark, folder)
    few = cov.CellGrid(cells, broadcast_max_bytes=0)
    assert not few.broadcast
    assert (sorted(map(tuple, few.pairs(samples).collect()))
            == sorted(map(tuple, cov.CellGrid(cells).pairs(samples).collect())))


def test_commuter_flows(spark, folder, serving):
    places = defaultdict(lambda: (Counter(), Counter()))
    for r in serving:
        for span, hours in enumerate((range(0, 6), range(9, 17))):
            places[r["entity_id"]][span][r["cell_id"]] += r["hour"] in hours
    want = Counter()
    for spans in places.values():
        tops = [min(((-n, c) for c, n in span.items() if n), default=None) for span in spans]
        if all(tops):
            want[tops[0][1], tops[1][1]] += 1
    assert {tuple(r)[:2]: r["users"] for r in jobs.commuter_flows(spark, folder).collect()} == want


@pytest.mark.parametrize("gap", [0, 60, 700])
def test_encounters(spark, folder, serving, gap):
    by_cell, pairs = defaultdict(list), defaultdict(set)
    for r in serving:
        by_cell[r["cell_id"]].append((r["sec"], r["entity_id"]))
    for cell, times in by_cell.items():
        times.sort()
        for i, (sec, a) in enumerate(times):
            for then, b in times[i + 1:]:
                if then - sec > gap:
                    break
                if a != b:
                    pairs[cell, sec // 3600].add((min(a, b), max(a, b)))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.user_encounters(spark, folder, gap=gap).collect()}
    assert got == {k: (len(p), len({u for x in p for u in x})) for k, p in pairs.items()}


def test_encounters_of_one_day(spark):
    rows = [("a", "x", 5, 0, "c"), ("b", "y", 5, 0, "c"), ("b", "x", 6, 0, "c"), ("a", "y", 9, 0, "c")]
    serving = spark.createDataFrame(rows, "entity_id string, day string, sec int, hour int, cell_id string")
    got = mob.user_encounters(serving, 60, ("entity_id", "day")).collect()
    assert [tuple(r) for r in got] == [("c", 0, 2, 4)]


def test_importance_solves_the_equations(spark):
    rng = np.random.default_rng(5)
    edges = [(f"c{a}", f"c{b}", int(n)) for a, b, n in zip(rng.integers(0, 40, 150), rng.zipf(1.5, 150) % 40, rng.integers(1, 9, 150))
             if a % 7]
    names = sorted({x for e in edges for x in e[:2]})
    n, at = len(names), {x: i for i, x in enumerate(names)}
    flow = np.zeros((n, n))
    for a, b, w in edges:
        flow[at[b], at[a]] += w
    total = flow.sum(0)
    shares = np.where(total > 0, flow / np.maximum(total, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))
    got = {r["node"]: r["importance"] for r in importance(spark.createDataFrame(edges, "src string, dst string, n long")).collect()}
    assert set(got) == set(names) and all(abs(got[x] / want[i] - 1) < 1e-3 for x, i in at.items())
    assert importance(spark.createDataFrame([], "src string, dst string, n long")).count() == 0


def spread(shapes, users, groups):
    total = 0
    for g in set(groups):
        own = groups == g
        centre = np.average(shapes[own], 0, users[own])
        total += (users[own] * ((shapes[own] - centre) ** 2).sum(1)).sum()
    return total


def test_profile_clusters(spark):
    rng = np.random.default_rng(6)
    kinds = rng.dirichlet(np.full(24, 0.3), 4)
    profiles = [(f"c{i}", rng.multinomial(rng.integers(1, 3000), kinds[i % 4]).tolist()) for i in range(120)]
    counts = np.array([p for _, p in profiles])
    users = counts.sum(1)
    got = {r["cell_id"]: (r["users"], r["cluster"]) for r in profile_clusters(
        spark.createDataFrame(profiles, "cell_id string, profile array<long>")).collect()}
    assert {c: n for c, (n, _) in got.items()} == {c: sum(p) for c, p in profiles}
    groups = np.array([got[c][1] for c, _ in profiles])
    assert set(groups) == {1, 2, 3, 4}
    assert spread(counts / users[:, None], users, groups) <= 1.05 * spread(counts / users[:, None], users, np.arange(120) % 4)
    few = spark.createDataFrame([("a", [1, 2]), ("b", [2, 4]), ("c", [1, 0])], "cell_id string, profile array<long>")
    got = {r["cell_id"]: r["cluster"] for r in profile_clusters(few).collect()}
    assert got["a"] == got["b"] != got["c"] and set(got.values()) == {1, 2}


def test_taxi_trips(spark, folder):
    served = {(r["entity_id"], r["sec"]): r["cell_id"] for r in jobs.serving_cell(spark, folder, "taxi", None).collect()}
    raw = spark.read.parquet(f"{folder}/taxi_trace.parquet")
    from cellflow.sources.traces import taxi_occupancy
    times = defaultdict(dict)
    for r in taxi_occupancy(raw).where("occupied is not null").collect():
        times[r["entity_id"]][r["sec"]] = times[r["entity_id"]].get(r["sec"], False) or r["occupied"] == 1
    want = set()
    for entity, states in times.items():
        run, begun = [], False
        for sec in sorted(states):
            if states[sec]:
                run.append(sec)
                continue
            if run and begun:
                want.add((entity, run[0], run[-1], len(run), served.get((entity, run[0])), served.get((entity, run[-1]))))
            run, begun = [], True
    got = [tuple(r) for r in jobs.taxi_trips(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_speed_check(spark, folder):
    positions = defaultdict(lambda: defaultdict(set))
    for r in jobs.read_trace(spark, folder, "phone", None).collect():
        positions[r["entity_id"]][r["sec"]].add((r["lat"], r["lon"]))
    got = {r["entity_id"]: r for r in jobs.trace_speed_check(spark, folder).collect()}
    assert set(got) == set(positions)
    for entity, times in positions.items():
        single = sorted((sec, *p) for sec, (p, *more) in ((s, tuple(x)) for s, x in times.items()) if not more)
        r = got[entity]
        assert (r["times"], r["clashes"], r["moves"]) == (len(times), len(times) - len(single), max(len(single) - 1, 0))
        speeds = []
        for (s1, a1, o1), (s2, a2, o2) in zip(single, single[1:]):
            h = (math.sin(math.radians(a2 - a1) / 2) ** 2 + math.cos(math.radians(a1)) * math.cos(math.radians(a2))
                 * math.sin(math.radians(o2 - o1) / 2) ** 2)
            speeds.append(2 * 6373 * math.asin(math.sqrt(min(h, 1))) / (s2 - s1) * 3600)
        assert r["max_kmh"] == (pytest.approx(max(speeds), rel=1e-6, abs=1e-3) if speeds else None)
        assert abs(r["fast_moves"] - sum(v > 200 for v in speeds)) <= sum(abs(v - 200) < 0.001 for v in speeds)


def test_frequent_routes(spark, folder, serving):
    paths = defaultdict(list)
    for r in sorted(serving, key=lambda r: r["sec"]):
        if paths[r["entity_id"]][-1:] != [r["cell_id"]]:
            paths[r["entity_id"]].append(r["cell_id"])
    for least in (2, 3):
        want, length = {}, 3
        while True:
            users = defaultdict(set)
            for user, path in paths.items():
                for i in range(len(path) - length + 1):
                    users[tuple(path[i:i + length])].add(user)
            frequent = {r: len(u) for r, u in users.items() if len(u) >= least}
            if not frequent:
                break
            want |= frequent
            length += 1
        got = {tuple(r["cells"]): r["users"] for r in jobs.frequent_routes(spark, folder, min_users=least).collect()}
        assert got == want


def test_shared_routes_end_with_the_longest(spark):
    paths = {"a": "123454321", "b": "912345", "c": "2345", "d": "24"}
    rows = [(u, 2 * i + j, 0, c) for u, path in paths.items() for i, c in enumerate(path) for j in (0, 1)]
    served = spark.createDataFrame(rows, "entity_id string, sec int, hour int, cell_id string")
    got = {"".join(r["cells"]): r["users"] for r in frequent_routes(served, 2).collect()}
    assert got == {"123": 2, "234": 3, "345": 3, "1234": 2, "2345": 3, "12345": 2}


def _inside(x, y, ring):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


@pytest.mark.parametrize("broadcast", [True, False])
def test_samples_in_areas(spark, monkeypatch, broadcast):
    from cellflow.operators import areas as ar

    if not broadcast:
        monkeypatch.setattr(ar, "BROADCAST_MAX_BYTES", -1)
    rng = np.random.default_rng(9)
    rings = {"square": [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0)], "flat": [(1.0, 1.0), (1.0, 2.0)],
             "closed": [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (1.0, 1.0)]}
    for i in range(25):
        angles = np.sort(rng.uniform(0, 2 * np.pi, 9))
        far = rng.uniform(0.1, 1, 9) * 10 ** rng.uniform(-2.5, 1)
        middle = rng.uniform(-2, 5, 2)
        rings[f"star{i}"] = [(float(middle[0] + r * np.cos(a)), float(middle[1] + r * np.sin(a))) for a, r in zip(angles, far)]
    points = [(f"u{i % 50}", i % 24, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-3, 6, (3000, 2)))]
    corners = [("edge", 0, 0.0, 0.0), ("edge", 0, 0.0, 2.0), ("edge", 0, 4.0, 4.0), ("far", 0, 1e300, -1e300)]
    samples = spark.createDataFrame([*points, *corners], "entity_id string, hour int, lat double, lon double")
    areas = spark.createDataFrame([(k, v) for k, v in rings.items()] + [("none", None), ("empty", [])],
                                  "area_id string, outline array<struct<lat:double,lon:double>>")
    got = Counter((r["area_id"], r["lat"], r["lon"]) for r in ar.samples_in_areas(samples, areas).collect())
    want = Counter((k, x, y) for k, ring in rings.items() if len(ring) > 2 for _, _, x, y in points if _inside(x, y, ring))
    assert Counter({k: n for k, n in got.items() if (k[1], k[2]) not in {c[2:] for c in corners}}) == want
    assert not [k for k in got if k[0] == "square" and (k[1], k[2]) in {c[2:] for c in corners}]
    hourly = ar.area_hourly_users(samples, areas).where("area_id = 'square'").collect()
    assert sum(r["samples"] for r in hourly) == sum(k[0] == "square" for k in want.elements())
    assert ar.area_hourly_users(samples, areas.where("false")).count() == 0


def test_surroundings_hold_users(spark, folder):
    from cellflow import params

    hourly = defaultdict(lambda: [0, set()])
    samples = jobs.read_trace(spark, folder, "phone", None).collect()
    for c in jobs.cell_first_position(spark, folder).collect()[:40]:
        ring = [(c["lat"] + (a - params.REGION[0][0]) / 100, c["lon"] + (b - params.REGION[0][1]) / 100) for a, b in params.REGION]
        for r in samples:
            if _inside(r["lat"], r["lon"], ring):
                hourly[c["cell_id"], r["hour"]][0] += 1
                hourly[c["cell_id"], r["hour"]][1].add(r["entity_id"])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.area_hourly_users(spark, folder).collect()}
    assert all(got[k] == (n, len(users)) for k, (n, users) in hourly.items()) and got
