"""Which drawn areas hold which samples.

An area is a polygon, concave or not, given by its corners. It is cut into
tiles about a sixteenth of its size. Tiles that no edge touches lie wholly
inside or outside, so only samples in tiles on the border are tested against
the outline. Samples meet tiles in an equi-join, once per tile size in use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow import params
from cellflow.session import work_dir

TILES_ACROSS = 16
EDGE_TOLERANCE = 1e-9
BROADCAST_MAX_BYTES = 128 << 20
_TILE_BYTES, _EDGE_BYTES = 150, 60

# SQL over the column ``edges``, an array of (x1, y1, x2, y2).
_INSIDE = """
    aggregate(edges, false, (odd, e) -> odd <> ((e.y1 > {y}) <> (e.y2 > {y})
      and {x} < e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / nullif(e.y2 - e.y1, 0D)))"""
_ON_EDGE = f"""
    exists(edges, e -> {{x}} between least(e.x1, e.x2) - {EDGE_TOLERANCE} and greatest(e.x1, e.x2) + {EDGE_TOLERANCE}
      and {{y}} between least(e.y1, e.y2) - {EDGE_TOLERANCE} and greatest(e.y1, e.y2) + {EDGE_TOLERANCE}
      and abs((e.x2 - e.x1) * ({{y}} - e.y1) - (e.y2 - e.y1) * ({{x}} - e.x1))
          <= {EDGE_TOLERANCE} * sqrt(pow(e.x2 - e.x1, 2) + pow(e.y2 - e.y1, 2)))"""
# An edge touches a tile if their boxes overlap and the tile is not on one side of the edge's line.
_TOUCHED = f"""
    exists(edges, e -> abs(e.x1 + e.x2 - 2 * x) <= abs(e.x2 - e.x1) + size + {EDGE_TOLERANCE}
      and abs(e.y1 + e.y2 - 2 * y) <= abs(e.y2 - e.y1) + size + {EDGE_TOLERANCE}
      and abs((e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1))
          <= (abs(e.x2 - e.x1) + abs(e.y2 - e.y1)) * (size / 2 + {EDGE_TOLERANCE}))"""
# Other edges of the outline change nothing for the points of a tile: the ray of the inside test goes up in x.
_NEEDED = f"""
    filter(edges, e -> greatest(e.y1, e.y2) >= y - size / 2 - 2 * {EDGE_TOLERANCE}
      and least(e.y1, e.y2) <= y + size / 2 + 2 * {EDGE_TOLERANCE}
      and greatest(e.x1, e.x2) >= x - size / 2 - 2 * {EDGE_TOLERANCE})"""


def area_tiles(areas: DataFrame) -> DataFrame:
    """(area_id, level, tx, ty, edges) of the tiles that hold a part of each area (area_id, outline).

    ``outline`` lists the corners as (lat, lon) structs; the ring closes by
    itself. Tiles of level n are 2**n degrees wide. ``edges`` has
    those that matter in the tile, or null where the whole tile is inside.
    """
    corner = "outline[{0}].{1}"
    nxt = "(i + 1) % size(outline)"
    edges = F.expr(f"""transform(sequence(0, size(outline) - 1), i -> named_struct(
        'x1', {corner.format('i', 'lat')}, 'y1', {corner.format('i', 'lon')},
        'x2', {corner.format(nxt, 'lat')}, 'y2', {corner.format(nxt, 'lon')}))""")
    boxes = areas.where("size(outline) > 2").select("area_id", edges.alias("edges"), *[
        F.expr(f"array_{end}(outline.{c})").alias(f"{c}_{end}") for c in ("lat", "lon") for end in ("min", "max")])
    extent = "greatest(lat_max - lat_min, lon_max - lon_min, 1e-6D)"
    sized = boxes.withColumn("level", F.expr(f"cast(ceil(log2({extent} / {TILES_ACROSS})) as int)"))
    sized = sized.withColumn("size", F.expr("pow(2D, level)"))

    def tiles(c: str) -> Column:
        return F.explode(F.expr(f"sequence(floor({c}_min / size), floor({c}_max / size))"))

    placed = sized.select("*", tiles("lat").alias("tx")).select("*", tiles("lon").alias("ty"))
    placed = placed.select("*", F.expr("(tx + 0.5D) * size").alias("x"), F.expr("(ty + 0.5D) * size").alias("y"))
    border = placed.withColumn("border", F.expr(_TOUCHED))
    return (border.where(F.col("border") | F.expr(_INSIDE.format(x="x", y="y")))
            .select("area_id", "level", "tx", "ty", F.when(F.col("border"), F.expr(_NEEDED)).alias("edges")))


def samples_in_areas(samples: DataFrame, areas: DataFrame) -> DataFrame:
    """Every (sample, area) with the sample strictly inside the area: all sample columns and ``area_id``.

    Areas may overlap. A point on an outline is outside. Tiles are sent to all
    workers if they are small enough, and joined by a shuffle otherwise.
    """
    work_dir(samples.sparkSession)
    # Few rows of areas become many tiles, so all task slots share them.
    tiles = area_tiles(areas.repartition(areas.sparkSession.sparkContext.defaultParallelism)).checkpoint()
    used = tiles.groupBy("level").agg(F.count("*").alias("n"), F.sum(F.greatest(F.size("edges"), F.lit(0))).alias("edges")).collect()
    if sum(r["n"] * _TILE_BYTES + r["edges"] * _EDGE_BYTES for r in used) <= BROADCAST_MAX_BYTES:
        tiles = F.broadcast(tiles)
    levels = F.array(*[F.struct(F.lit(r["level"]).alias("level"), F.floor(F.col("lat") / 2.0 ** r["level"]).alias("tx"),
                                F.floor(F.col("lon") / 2.0 ** r["level"]).alias("ty")) for r in used])
    if not used:
        return samples.select("*", F.lit(None).cast("string").alias("area_id")).where("false")
    point = {"x": "lat", "y": "lon"}
    exact = F.expr(f"edges is null or ({_INSIDE.format(**point)} and not {_ON_EDGE.format(**point)})")
    return (samples.select("*", F.inline(levels)).join(tiles, ["level", "tx", "ty"]).where(exact)
            .select(*samples.columns, "area_id"))


def area_hourly_users(samples: DataFrame, areas: DataFrame) -> DataFrame:
    """Samples and distinct users per (area_id, hour)."""
    return (samples_in_areas(samples, areas).groupBy("area_id", "hour")
            .agg(F.count("*").alias("samples"), F.count_distinct("entity_id").alias("users")))


def surroundings(positions: DataFrame, region: Sequence[tuple[float, float]] = params.REGION,
                 scale: float = 0.01) -> DataFrame:
    """An area around each cell: the region's outline at ``scale``, with its first corner on the cell."""
    corners = [F.struct((F.col("lat") + F.lit(lat - region[0][0]) * scale).alias("lat"),
                        (F.col("lon") + F.lit(lon - region[0][1]) * scale).alias("lon")) for lat, lon in region]
    return positions.select(F.col("cell_id").alias("area_id"), F.array(*corners).alias("outline"))
