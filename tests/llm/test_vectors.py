"""Vector codes and nearest neighbours against brute force. All vectors are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellflow.llm import neighbours, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, id string, codes string, block int"


def made_vectors():
    rng = np.random.default_rng(3)
    spread = rng.standard_normal((700, 8)).round(3).astype(np.float32)
    spread[100:400] = spread[rng.integers(0, 5, 300)]
    return [(i, v.tolist(), ["a", "b", None][i % 3], "x", "y", 1) for i, v in enumerate(spread)]


ODD = [(900, None, "a", None, None, None), (901, [0.0] * 8, "a", None, None, None),
       (902, [1.0, None, *[0.0] * 6], "b", None, None, None), (903, [float("nan")] * 8, "b", None, None, None),
       (904, [float("inf")] * 8, None, None, None, None), (905, [1.0], None, None, None, None)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([*made_vectors()[::-1], *ODD], SCHEMA).repartition(3).cache()


def brute_codes(values, entries=256, rounds=4):
    parts = np.floor(1024 * values).astype(np.int64).reshape(len(values), 4, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        codes = distance.argmin(-1)
        for p in range(4 if step < rounds else 0):
            for k in set(codes[:, p]):
                mine = parts[codes[:, p] == k, p]
                books[p, k] = mine.sum(0) // len(mine)
    return codes, distance.min(-1).sum(-1), books


def test_codes_match_plain_assignment(vectors):
    rows = [*made_vectors(), ODD[1]]
    codes, errors, books = brute_codes(np.array([r[1] for r in rows], np.float64))
    found, fitted = vector_codes.compress(vectors)
    got = {r["vec_id"]: (list(r["codes"]), r["error"]) for r in found.collect()}
    assert got == {r[0]: (c.tolist(), e) for r, c, e in zip(rows, codes, errors)}
    assert (fitted == books).all()
    report = vector_codes.compression_report(vectors).collect()
    for label in ("a", "b", None):
        own = {r["label_error"] for r in report if got[r["vec_id"]] and r["vec_id"] % 3 == ["a", "b", None].index(label)
               and r["vec_id"] < 900}
        assert own == {sum(e for r, e in zip(rows, errors) if r[2] == label)}


def test_bounds_skip_distances_without_changing_codes():
    rng = np.random.default_rng(4)
    ints = (rng.integers(0, 40, (2000, 1)) * 500 + rng.integers(0, 9, (2000, 4))).astype("<i4")
    books = np.sort(ints[:64], 0).T[:, :, None].astype(np.int64)
    state = np.zeros(len(ints), vector_codes._state_type(4))
    vector_codes.Quantizer(books[None]).assign(ints, state, True)
    second = vector_codes.Quantizer(np.stack([books, books + 3]))
    stamps = state["stamp"].copy()
    second.assign(ints, state, False)
    plain = ((ints[:, :, None] - (books + 3)[None, :, :, 0]) ** 2).argmin(-1)
    assert (state["code"] == plain).all()
    assert (state["stamp"] == stamps).mean() > 0.5


def test_neighbours_match_brute_force(vectors):
    rows = [*made_vectors()]
    values = np.array([r[1] for r in rows], np.float64)
    lengths = np.sqrt((values ** 2).sum(-1))
    found = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 7 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 700, 7))
    hits = 0
    for q, near in found.items():
        scores = values @ values[q] / lengths / lengths[q]
        scores = np.round(scores, 12)
        scores[q] = -2
        best = np.lexsort((np.arange(len(rows)), -scores))[:5]
        hits += len({v for v, _ in near.values()} & set(best))
        assert sorted(near) == [1, 2, 3, 4, 5] and near[1][1] >= near[5][1]
        assert all(abs(scores[v] - s) < 1e-9 for v, s in near.values())
    assert hits >= 0.9 * 5 * len(found)
    # Query 0's vector has dozens of exact copies; the lowest ids among them are nearest.
    copies = [i for i in range(1, 700) if rows[i][1] == rows[0][1]]
    assert [found[0][k][0] for k in range(1, 6)] == copies[:5]


def test_small_and_empty_tables(spark):
    some = spark.createDataFrame([(1, [1.0] * 8), (1, [1.0] * 8), (50, [-1.0] * 8), (None, [1.0] * 8)],
                                 "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(some, F.col("vec_id") % 50 == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(50, 1, 1)]
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") % 50 == 0).count() == 0
    assert vector_codes.compression_report(empty).count() == 0
    assert vector_codes.compression_report(some.withColumn("label", F.lit(None).cast("string"))).count() == 4
