"""Tiles of drawn areas."""

from pyspark.sql import functions as F

from cellflow.operators import areas as ar


def test_border_tiles_keep_only_the_edges_that_matter(spark):
    cells = spark.createDataFrame([("a", 22.6, 114.0), ("b", -33.1, -70.2)], "cell_id string, lat double, lon double")
    tiles = ar.area_tiles(ar.surroundings(cells))
    kept = tiles.where("edges is not null").select(F.avg(F.size("edges")), F.min(F.size("edges"))).first()
    assert kept[0] < 6 and kept[1] > 0
