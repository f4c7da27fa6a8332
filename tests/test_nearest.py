"""The nearest cells of a sample, found without listing all that cover it."""

import random

import pytest
from pyspark.sql import functions as F

from cellflow.operators import coverage as cov

CELLS = "cell_seq long, cell_id string, lat double, lon double, range_m double"
SAMPLES = "entity_id string, sec int, hour int, lat double, lon double"


def _crowded(spark, n_cells, ranges, sites=None):
    """Made-up cells, many at shared sites and some with repeated ids, and samples among them."""
    rnd = random.Random(3)
    places = [(22.6 + rnd.uniform(-0.1, 0.1), 114 + rnd.uniform(-0.1, 0.1)) for _ in range(sites or n_cells)]
    cells = [(i, f"c{rnd.randrange(n_cells // 2)}", *rnd.choice(places), rnd.choice(ranges)) for i in range(n_cells)]
    cells += [(n_cells, None, *places[0], 9000.0), (n_cells + 1, "pole", 89.99, 0.0, 5000.0),
              (n_cells + 2, "wrap", 10.0, 179.99, 5000.0)]
    at = [rnd.choice(places) if rnd.random() < 0.3 else (22.6 + rnd.uniform(-0.3, 0.3), 114 + rnd.uniform(-0.3, 0.3))
          for _ in range(400)]
    at += [(89.995, 120.0), (10.0, -179.99), (114.0, 22.6)]
    samples = [(f"u{i % 7}", i // 9, 0, *place) for i, place in enumerate(at)]
    return spark.createDataFrame(cells, CELLS), spark.createDataFrame(samples, SAMPLES)


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("broadcast_max_bytes", [256 << 20, 0])
@pytest.mark.parametrize("ranges, sites", [([0.0, 300.0, 4000.0, 9000.0], None), ([4000.0, 90000.0, 9e5, 3e7], 40)])
def test_nearest_pairs_find_what_all_pairs_hold(spark, ranges, sites, broadcast_max_bytes):
    cells, samples = _crowded(spark, 600, ranges, sites)
    grid = cov.CellGrid(cells, broadcast_max_bytes=broadcast_max_bytes)
    every = grid.pairs(samples)
    assert _rows(cov.nearest_cells(grid.nearest_pairs(samples, 3))) == _rows(cov.nearest_cells(every))
    own = cov.serving_cell(every)
    assert _rows(cov.serving_cell(grid.nearest_pairs(samples))) == _rows(own)
    keys = ["entity_id", "sec", "hour"]
    barred = samples.join(own.select(*keys, F.col("cell_id").alias("own")), keys)
    assert (_rows(cov.serving_cell(grid.nearest_pairs(barred, other_than="own")))
            == _rows(cov.serving_cell(grid.pairs(barred).where("cell_id <> own"))))


def test_lists_do_not_grow_with_the_catalog(spark):
    sizes = []
    for n in (500, 5000):
        lists = cov.CellGrid(_crowded(spark, n, [4000.0, 9000.0])[0]).short_lists(3, False)[0]
        sizes.append(lists.select(F.avg(F.size("cells"))).first()[0])
    assert sizes[1] < 2 * sizes[0]


def test_far_reaching_cells_add_no_candidates(spark):
    cells, samples = _crowded(spark, 2000, [4000.0, 9000.0])
    wide = cells.where("cell_seq < 40").selectExpr(
        "cell_seq + 10000 as cell_seq", "cell_id", "lat + 1 as lat", "lon", "9e5D as range_m")
    near = samples.where("lat between 22.5 and 22.7 and lon between 113.9 and 114.1")
    found = cov.CellGrid(cells.unionByName(wide)).nearest_pairs(near, 3)
    assert found.count() < 5 * near.count()
