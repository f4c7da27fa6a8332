"""Which cells cover which samples, and which of them a sample attaches to.

The coverage join pairs every sample with every cell whose radius strictly
contains it. A bare distance condition would make Spark plan a nested loop
over all pairs, so cells are tiled instead:

1. Each cell's disc is bounded by a latitude/longitude box. The cell is
   exploded into every grid tile its box touches, at the finest of a few
   grid levels that keeps the number of tiles small, so that cells with
   ranges of hundreds of kilometres do not explode into thousands of tiles.
2. Each sample computes its one tile per level in use; the join is an
   equi-join on the tile key, followed by the exact distance test.

A (sample, cell) pair meets in exactly one tile, so no deduplication is
needed. Tiles are broadcast when their counted size is within a bound, and
joined by a shuffle on the tile key otherwise (AQE splits dense tiles).

Where only the nearest cells count, tiles are cut further, until each lists
the few cells that can be nearest in it. A sample then meets one short list,
however many cells cover it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow import params
from cellflow.functions.geo import unit_lat_lon
from cellflow.operators import quarters
from cellflow.session import stored, work_dir

# Grid levels: tile edge as a multiple of the finest tile; the last level is
# one tile for the whole sphere.
LEVEL_FACTORS = (1, 16, 256)
GLOBAL_LEVEL = len(LEVEL_FACTORS)
_TY_SHIFT = 1 << 21
_LEVEL_SHIFT = 1 << 42
# Slack added to every cell box, in degrees (about 1 cm), so that rounding
# in the tile arithmetic can never drop a covered sample.
_MARGIN_DEG = 1e-7
# Bytes per broadcast tile row, a generous estimate for the hashed relation.
_TILE_ROW_BYTES = 120
# Tiles that are cut into quarters begin so many times larger, and a cell may touch more of them.
_WHOLE_TILES, _MAX_WHOLE_TILES = 4, 256

COVERAGE_COLUMNS = ["entity_id", "sec", "hour", "cell_id", "cell_seq", "dist_m"]


def _level_size(level: Column, tile_deg: float) -> Column:
    size = F.lit(360.0)
    for lv in reversed(range(len(LEVEL_FACTORS))):
        size = F.when(level == lv, F.lit(tile_deg * LEVEL_FACTORS[lv])).otherwise(size)
    return size


def cell_tiles(cells: DataFrame, tile_deg: float = 0.02, max_tiles_per_cell: int = 64,
               radius_m: float = params.EARTH_RADIUS_M) -> DataFrame:
    """Explode cells into the grid tiles their coverage discs touch.

    Returns ``tile_key, level, cell_seq, cell_id, c_lat, c_lon, range_m``.
    Cells with a range of zero or less cover nothing and get no tile.
    """
    if not (0.001 <= tile_deg <= 1.0):
        raise ValueError("tile_deg must lie between 0.001 and 1 degree")
    lat_n, lon_n = unit_lat_lon(F.col("lat"), F.col("lon"))
    c = (cells.where(F.col("range_m") > 0)
         .select("cell_seq", "cell_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                 "range_m", lat_n.alias("_lat"), lon_n.alias("_lon")))
    delta = F.col("range_m") / F.lit(radius_m) * F.lit(1 + 1e-9) + F.lit(1e-12)
    dlat = F.degrees(delta) + F.lit(_MARGIN_DEG)
    c = c.select("*", delta.alias("_delta"),
                 (F.col("_lat") - dlat).alias("_lat_lo"), (F.col("_lat") + dlat).alias("_lat_hi"))
    ratio = F.sin(F.col("_delta")) / F.cos(F.radians(F.col("_lat")))
    wide = ((F.col("_lat_hi") >= 90) | (F.col("_lat_lo") <= -90)
            | (F.col("_delta") >= math.pi / 2) | (ratio >= 1))
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + F.lit(_MARGIN_DEG)
    c = c.select("*", wide.alias("_wide"),
                 (F.col("_lon") - dlon).alias("_lon_lo"), (F.col("_lon") + dlon).alias("_lon_hi"))
    c = c.withColumn("_wide", F.col("_wide") | (F.col("_lon_hi") - F.col("_lon_lo") >= 360))

    lat_lo = F.greatest(F.col("_lat_lo"), F.lit(-90.0))
    lat_hi = F.least(F.col("_lat_hi"), F.lit(90.0))

    def n_tiles(size: float) -> Column:
        nty = F.floor((lat_hi + 90) / size) - F.floor((lat_lo + 90) / size) + 1
        full = math.floor(360.0 / size) + 1
        ntx = F.when(F.col("_wide"), F.lit(full)).otherwise(
            F.least(F.floor((F.col("_lon_hi") + 180) / size)
                    - F.floor((F.col("_lon_lo") + 180) / size) + 1, F.lit(full)))
        return nty * ntx

    level = F.lit(GLOBAL_LEVEL)
    for lv in reversed(range(len(LEVEL_FACTORS))):
        level = F.when(n_tiles(tile_deg * LEVEL_FACTORS[lv]) <= max_tiles_per_cell,
                       F.lit(lv)).otherwise(level)
    c = c.withColumn("level", level)
    s = _level_size(F.col("level"), tile_deg)
    last_tx = F.floor(F.lit(360.0) / s)
    ty = F.sequence(F.floor((lat_lo + 90) / s), F.floor((lat_hi + 90) / s))
    lo, hi = F.col("_lon_lo"), F.col("_lon_hi")
    tx = (F.when(F.col("_wide"), F.sequence(F.lit(0).cast("long"), last_tx))
          .when(lo < -180, F.concat(F.sequence(F.floor((lo + 540) / s), last_tx),
                                    F.sequence(F.lit(0).cast("long"), F.floor((hi + 180) / s))))
          .when(hi > 180, F.concat(F.sequence(F.floor((lo + 180) / s), last_tx),
                                   F.sequence(F.lit(0).cast("long"), F.floor((hi - 180) / s))))
          .otherwise(F.sequence(F.floor((lo + 180) / s), F.floor((hi + 180) / s))))
    tx = F.array_distinct(tx)
    base = F.col("level").cast("long") * _LEVEL_SHIFT
    keys = F.flatten(F.transform(ty, lambda y: F.transform(
        tx, lambda x: base + y * _TY_SHIFT + x)))
    phi = F.radians(F.col("c_lat"))
    # Haversine test without the arc sine: d < range exactly when
    # h < sin^2(range / 2R), and every point is within pi R.
    half = F.col("range_m") / F.lit(2 * radius_m)
    h_max = F.when(half < F.lit(math.pi / 2), F.sin(half) * F.sin(half)).otherwise(F.lit(2.0))
    return c.select(F.explode(keys).alias("tile_key"), "level", "cell_seq", "cell_id",
                    "c_lat", "c_lon", "range_m", phi.alias("c_phi"),
                    F.radians(F.col("c_lon")).alias("c_lam"), F.cos(phi).alias("c_cos"),
                    h_max.alias("h_max"))


def sample_tile_key(lat: Column, lon: Column, level: int, tile_deg: float) -> Column:
    """Tile key of a point at one grid level, consistent with ``cell_tiles``."""
    size = 360.0 if level == GLOBAL_LEVEL else tile_deg * LEVEL_FACTORS[level]
    lat_n, lon_n = unit_lat_lon(lat, lon)
    return (F.lit(level * _LEVEL_SHIFT) + F.floor((lat_n + 90) / size) * _TY_SHIFT
            + F.floor((lon_n + 180) / size))


def _part_key(level: Column, depth: Column, ty: Column, tx: Column) -> Column:
    """Key of a tile of a level after it was cut into quarters ``depth`` times."""
    return (level * (quarters.MAX_DEPTH + 1) + depth).cast("long") * _LEVEL_SHIFT + ty * _TY_SHIFT + tx


class CellGrid:
    """Tiled cells ready to be joined with samples.

    The first use runs one small job over the cells: it counts tiles per level
    so that samples compute keys only for the levels in use and so that the
    broadcast decision rests on a measured size, not an estimate.
    """

    def __init__(self, cells: DataFrame, tile_deg: float = 0.02, max_tiles_per_cell: int = 64,
                 broadcast_max_bytes: int = 256 << 20,
                 radius_m: float = params.EARTH_RADIUS_M):
        self.cells = cells
        self.tile_deg = tile_deg
        self.max_tiles_per_cell = max_tiles_per_cell
        self.broadcast_max_bytes = broadcast_max_bytes
        self.radius_m = radius_m
        self.short_lists = cache(self._short_lists)
        work_dir(cells.sparkSession)

    @cached_property
    def tiles(self) -> DataFrame:
        """The tiles of all cells.

        They are bounded by the catalog, not by the traces. Checkpointed, they
        are worked out once for all joins of this grid, and a later grid sees
        the catalog as it is by then.
        """
        return cell_tiles(self.cells, self.tile_deg, self.max_tiles_per_cell, self.radius_m).checkpoint()

    @cached_property
    def _counts(self) -> dict[int, int]:
        return {r["level"]: r["n"] for r in
                self.tiles.groupBy("level").agg(F.count("*").alias("n")).collect()}

    @property
    def levels(self) -> list[int]:
        return sorted(self._counts)

    @property
    def n_tiles(self) -> int:
        return sum(self._counts.values())

    @property
    def broadcast(self) -> bool:
        return self.n_tiles * _TILE_ROW_BYTES <= self.broadcast_max_bytes

    def _hinted(self, tiles: DataFrame) -> DataFrame:
        return F.broadcast(tiles) if self.broadcast else tiles

    @staticmethod
    def _sample_terms(lat: Column, lon: Column) -> list[Column]:
        phi = F.radians(lat)
        return [phi.alias("s_phi"), F.radians(lon).alias("s_lam"), F.cos(phi).alias("s_cos")]

    @staticmethod
    def _h(s_phi: Column, s_lam: Column, s_cos: Column, c_phi: Column, c_lam: Column,
           c_cos: Column) -> Column:
        """The haversine term h from precomputed radians and cosines."""
        a = F.sin((c_phi - s_phi) / 2)
        b = F.sin((c_lam - s_lam) / 2)
        return a * a + s_cos * c_cos * b * b

    def _dist_from_h(self, h: Column) -> Column:
        h = F.least(h, F.lit(1.0))
        return F.lit(2.0 * self.radius_m) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))

    def pairs(self, samples: DataFrame, carry: list[str] | None = None) -> DataFrame:
        """Every (sample row, cell row) with distance strictly below the range.

        ``carry`` lists the sample columns to keep (default: all but lat, lon).
        Returns those columns plus ``cell_id, cell_seq, dist_m``.
        """
        carry = carry or [c for c in samples.columns if c not in ("lat", "lon")]
        if not self.levels:
            return samples.where(F.lit(False)).select(
                *carry, F.lit(None).cast("string").alias("cell_id"),
                F.lit(None).cast("long").alias("cell_seq"),
                F.lit(None).cast("double").alias("dist_m"))
        keys = F.array(*[sample_tile_key(F.col("lat"), F.col("lon"), lv, self.tile_deg)
                         for lv in self.levels])
        keyed = samples.select(*carry, *self._sample_terms(F.col("lat"), F.col("lon")),
                               F.explode(keys).alias("tile_key"))
        h = self._h(*[F.col(c) for c in ("s_phi", "s_lam", "s_cos", "c_phi", "c_lam", "c_cos")])
        joined = keyed.join(self._hinted(self.tiles), "tile_key").where(h < F.col("h_max"))
        return joined.select(*carry, "cell_id", "cell_seq", self._dist_from_h(h).alias("dist_m"))

    def _whole_tiles(self, tile_deg: float) -> tuple[DataFrame, DataFrame, list[int]]:
        """Rows of ``cell_tiles`` by ``level, ty, tx``, the tiles of their own, and the levels in use.

        Each tile also gets the cells of the coarser tiles around it, so that
        the finest tile of a point has all cells that cover it.
        """
        place = F.col("tile_key") % _LEVEL_SHIFT
        own = stored(cell_tiles(self.cells, tile_deg, _MAX_WHOLE_TILES, self.radius_m).select(
            "level", F.floor(place / _TY_SHIFT).alias("ty"), (place % _TY_SHIFT).alias("tx"),
            "range_m", *quarters.CELL_FIELDS))
        tiles = own.select("level", "ty", "tx").distinct()
        levels = sorted(r["level"] for r in own.select("level").distinct().collect())
        every = own
        for fine in levels:
            for coarse in levels[levels.index(fine) + 1:]:
                times = 1 << 60 if coarse == GLOBAL_LEVEL else LEVEL_FACTORS[coarse] // LEVEL_FACTORS[fine]
                inner = tiles.where(F.col("level") == fine).select(
                    F.col("ty").alias("fine_ty"), F.col("tx").alias("fine_tx"),
                    F.floor(F.col("ty") / times).alias("ty"), F.floor(F.col("tx") / times).alias("tx"))
                around = own.where(F.col("level") == coarse).join(inner, ["ty", "tx"])
                every = every.unionByName(around.select(
                    F.lit(fine).alias("level"), F.col("fine_ty").alias("ty"), F.col("fine_tx").alias("tx"),
                    "range_m", *quarters.CELL_FIELDS))
        return every, tiles, levels

    def _short_lists(self, k: int, by_id: bool) -> tuple[DataFrame, DataFrame, dict[int, list[int]], bool]:
        """Tiles with the cells that can be nearest in them, whole tiles, the depths in use by level, and if they are small."""
        tile_deg = min(self.tile_deg * _WHOLE_TILES, 1.0)
        sizes = {lv: tile_deg * f for lv, f in enumerate(LEVEL_FACTORS)} | {GLOBAL_LEVEL: 360.0}
        every, tiles, levels = self._whole_tiles(tile_deg)
        lists = stored(every.groupBy("level", "ty", "tx")
                       .applyInArrow(quarters.cut_tiles(sizes, self.radius_m, k, by_id), quarters.TYPE)
                       .select(_part_key(F.col("level"), F.col("depth"), F.col("ty"), F.col("tx")).alias("tile_key"),
                               "level", "depth", "near", "cells"))
        used = lists.groupBy("level", "depth").agg(F.count("*").alias("n"), F.sum(F.size("cells")).alias("cells")).collect()
        size = sum(r["n"] + r["cells"] for r in used) * _TILE_ROW_BYTES
        whole = tiles.select("level", _part_key(F.col("level"), F.lit(0), F.col("ty"), F.col("tx")).alias("whole_key"))
        return (lists.select("tile_key", "near", "cells"), whole,
                {lv: sorted(r["depth"] for r in used if r["level"] == lv) for lv in levels},
                size <= self.broadcast_max_bytes)

    def nearest_pairs(self, samples: DataFrame, k: int = 1, other_than: str | None = None,
                      by_id: bool = False) -> DataFrame:
        """Those of ``pairs`` that can be among each sample row's k nearest cell rows, all of these included.

        ``other_than`` names a column with a cell id that does not count for
        its sample; k is then 1. With ``by_id`` the nearest rows of the k nearest
        cell ids are found, and rows without an id left out. Samples of one user and hour are brought
        together first, so that steps per user and time need no further
        shuffle, and only samples are shuffled, not their pairs.
        """
        if other_than and k != 1:
            raise ValueError("other_than finds one cell per sample")
        if other_than:
            k, by_id = 2, True
        carry = [c for c in samples.columns if c not in ("lat", "lon")]
        lists, whole, used, small = self.short_lists(k, by_id)
        if not any(used.values()):
            return samples.where(F.lit(False)).select(
                *carry, F.lit(None).cast("string").alias("cell_id"), F.lit(None).cast("long").alias("cell_seq"),
                F.lit(None).cast("double").alias("dist_m"))
        tile_deg = min(self.tile_deg * _WHOLE_TILES, 1.0)

        def key(lv: int, depth: int) -> Column:
            edge = (360.0 if lv == GLOBAL_LEVEL else tile_deg * LEVEL_FACTORS[lv]) / 2 ** depth
            return _part_key(F.lit(lv), F.lit(depth), F.floor((F.col("at.lat") + 90) / edge),
                             F.floor((F.col("at.lon") + 180) / edge))

        together = [c for c in ("entity_id", "day", "hour") if c in carry]
        if small and together:
            samples = samples.repartition(*together)
        lat_n, lon_n = unit_lat_lon(F.col("lat"), F.col("lon"))
        # Out of a generator, the position is worked out once and not for every key.
        met = samples.select(*carry, *self._sample_terms(F.col("lat"), F.col("lon")), F.explode(F.array(
            F.struct(lat_n.alias("lat"), lon_n.alias("lon")))).alias("at"))
        # Only the finest tile of a sample counts.
        *finer, last = used
        keys = F.array(*[key(last, depth) for depth in used[last]])
        for lv in reversed(finer):
            inside = whole.where(F.col("level") == lv).select(F.col("whole_key").alias(f"in_{lv}"))
            met = met.join(F.broadcast(inside), key(lv, 0) == F.col(f"in_{lv}"), "left")
            keys = F.when(F.col(f"in_{lv}").isNotNull(), F.array(*[key(lv, depth) for depth in used[lv]])).otherwise(keys)
        terms = ["s_phi", "s_lam", "s_cos"]
        met = met.select(*carry, *terms, F.explode(keys).alias("tile_key"))
        if small:
            met = met.join(F.broadcast(lists), "tile_key")
        else:
            # Of a sample's keys only those of existing tiles are shuffled.
            met = met.join(F.broadcast(lists.select("tile_key")), "tile_key").join(lists, "tile_key")

        def h(place: Callable[[str], Column]) -> Column:
            return self._h(*[F.col(c) for c in terms], *[place(c) for c in quarters.PLACE_FIELDS])

        # Cells beyond all of ``near`` are out; the slack keeps those as far as the last of them.
        # Generators again keep each distance from being worked out several times.
        far = [h(F.get("near", F.lit(i)).getField) * (1 + 1e-12) + 1e-30 for i in range(k)]
        far = F.greatest(*far) if len(far) > 1 else far[0]
        listed = met.select(*carry, *terms, "cells", F.explode(F.array(far)).alias("far")).select(
            *carry, *terms, "far", F.inline("cells"))
        found = listed.select(*carry, "cell_id", "cell_seq", "h_max", "far", F.explode(F.array(h(F.col))).alias("h"))
        found = found.where(F.col("h") < F.least("h_max", "far"))
        if other_than:
            found = found.where(F.col("cell_id") != F.col(other_than))
        return found.select(*carry, "cell_id", "cell_seq", self._dist_from_h(F.col("h")).alias("dist_m"))

    def _anti_chain(self, samples: DataFrame) -> DataFrame:
        cols = samples.columns
        out = samples.select("*", *self._sample_terms(F.col("lat"), F.col("lon")))
        for lv in self.levels:
            side = self._hinted(self.tiles.where(F.col("level") == lv))
            key = sample_tile_key(out["lat"], out["lon"], lv, self.tile_deg)
            h = self._h(out["s_phi"], out["s_lam"], out["s_cos"],
                        side["c_phi"], side["c_lam"], side["c_cos"])
            out = out.join(side, (key == side["tile_key"]) & (h < side["h_max"]), "left_anti")
        return out.select(*cols)

    def uncovered(self, samples: DataFrame) -> DataFrame:
        """Sample rows that no cell covers, all columns kept, repeats kept."""
        return self._anti_chain(samples)


def coverage_join(samples: DataFrame, cells: DataFrame, **grid_options) -> DataFrame:
    """Pairs (sample, cell) with haversine distance strictly below the cell's range.

    Repeated sample rows or cell rows each give their own pair; uncovered
    samples give no row. Columns: entity_id, sec, hour, cell_id, cell_seq, dist_m.
    """
    return CellGrid(cells, **grid_options).pairs(samples)


def nearest_cells(coverage: DataFrame, k: int = params.DEFAULT_K,
                  keys: tuple[str, ...] = ("entity_id", "sec", "hour")) -> DataFrame:
    """The k nearest covering cells per (entity, time), nearest first.

    All rows of one key are pooled, even from repeated samples, so a cell may
    appear twice. Ties in distance go to the lower ``cell_seq``. Spark plans
    ``row_number() <= k`` with a partial group limit before the shuffle, so at
    most k rows per key leave each map task.
    """
    w = Window.partitionBy(*keys).orderBy("dist_m", "cell_seq")
    ranked = coverage.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    rest = [c for c in coverage.columns if c not in keys]
    return ranked.select(*keys, "rank", *rest)


def serving_cell(coverage: DataFrame,
                 keys: tuple[str, ...] = ("entity_id", "sec", "hour")) -> DataFrame:
    """The nearest covering cell per (entity, time): ties to the lower ``cell_seq``.

    An aggregate rather than a window, so it combines map-side before the
    shuffle no matter how many samples share one key.
    """
    best = F.min(F.struct("dist_m", "cell_seq", "cell_id")).alias("best")
    return coverage.groupBy(*keys).agg(best).select(
        *keys, "best.cell_id", "best.cell_seq", "best.dist_m")


def outage_takeovers(samples: DataFrame, grid: CellGrid) -> DataFrame:
    """If each cell failed alone: which cells would take over its users, per hour.

    Returns ``cell_id, hour, takeover_cell, times, users``, with a null
    ``takeover_cell`` where no other cell covers the user. All rows of a
    failing cell's id go with it, so the two nearest ids of each user and time
    tell both cells. Ids are never null.
    """
    keys = ["entity_id", "sec", "hour"]
    per_id = grid.nearest_pairs(samples, 2, by_id=True).groupBy(*keys, "cell_id").agg(
        F.min(F.struct("dist_m", "cell_seq")).alias("best"))
    in_turn = Window.partitionBy(*keys).orderBy("best")
    moved = per_id.select(*keys, "cell_id", F.lead("cell_id").over(in_turn).alias("takeover_cell"),
                          F.row_number().over(in_turn).alias("rank")).where("rank = 1")
    return (moved.groupBy("cell_id", "hour", "takeover_cell")
            .agg(F.count("*").alias("times"), F.count_distinct("entity_id").alias("users")))


def coverage_depth(samples: DataFrame, coverage: DataFrame) -> DataFrame:
    """Distinct covering cells per (entity, time) key, zero for uncovered keys."""
    keys = ["entity_id", "sec", "hour"]
    rows = coverage.select(*keys, "cell_seq").unionByName(
        samples.select(*keys, F.lit(None).cast("long").alias("cell_seq")))
    return rows.groupBy(*keys).agg(F.count_distinct("cell_seq").alias("n_cells"))


def coverage_ratio_by_hour(samples: DataFrame, grid: CellGrid) -> DataFrame:
    """Per hour: sample rows, rows covered by at least one cell, and their share."""
    total = samples.groupBy("hour").agg(F.count("*").alias("n_samples"))
    gaps = grid.uncovered(samples).groupBy("hour").agg(F.count("*").alias("n_gaps"))
    return (total.join(gaps, "hour", "left")
            .select("hour", "n_samples",
                    (F.col("n_samples") - F.coalesce("n_gaps", F.lit(0))).alias("n_covered"))
            .withColumn("covered_share", F.col("n_covered") / F.col("n_samples")))
