"""Tiles cut into quarters until each lists only the few cells that can be nearest in it.

A sample in a city is covered by hundreds of cells, and their number grows with
the catalog. The nearest ones are among those that lie hardly farther from the
sample's tile than the k-th nearest cell that covers the whole tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

# A tile with more cells is cut, unless it is small beside the distance of its cells.
FEW_CELLS = 16
MAX_DEPTH = 8
# Tiles are at most this many to a row, so that a key holds their column.
MAX_COLUMNS = 1 << 21
_MARGIN_M = 0.01
PLACE_FIELDS = ["c_phi", "c_lam", "c_cos"]
CELL_FIELDS = ["cell_seq", "cell_id", *PLACE_FIELDS, "h_max"]
TYPE = ("level int, depth int, ty long, tx long, near array<struct<c_phi:double,c_lam:double,c_cos:double>>, "
        "cells array<struct<cell_seq:bigint,cell_id:string,c_phi:double,c_lam:double,c_cos:double,h_max:double>>")


def cut_tiles(sizes: dict[int, float], radius_m: float, k: int, by_id: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that cuts the tile of a group of ``cell_tiles`` rows with ``level, ty, tx``.

    ``sizes`` has the edge of a tile in degrees by level. Each part lists all
    rows that may be among the k nearest covering ones of a point in it, or,
    with ``by_id``, the nearest rows of the k nearest ids. ``near`` has the
    places of k of them that cover the whole part, or nothing: no cell farther
    from a point than all of these is among its k nearest. The helpers stand
    inside, so that they reach the workers together with the function.
    """
    def first_of(*keys: np.ndarray) -> np.ndarray:
        """Where runs of equal keys begin."""
        new = np.ones(len(keys[0]), bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        return np.flatnonzero(new)

    def count_before(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each row, how many that count stand before it in its run."""
        total = np.cumsum(counts) - counts
        return total - np.repeat(total[first], np.diff(np.append(first, len(counts))))

    def cut(tile: pa.Table) -> pa.Table:
        level, ty, tx = (tile[c][0].as_py() for c in ("level", "ty", "tx"))
        cells = tile.select(["c_phi", "c_lam", "range_m", "cell_seq", "cell_id"]).to_pandas()
        if by_id:
            cells = cells[cells["cell_id"].notna()]
        cells = cells.sort_values(["c_phi", "c_lam", "cell_seq", "cell_id"], na_position="first")
        # Of cells with the same place and range, only the first can be nearest.
        alike = ["c_phi", "c_lam", "range_m"]
        cells = (cells.drop_duplicates([*alike, "cell_id"]) if by_id else cells).groupby(alike, sort=False).head(k)
        rows, phi, lam, reach = cells.index.to_numpy(), *(cells[c].to_numpy() for c in ("c_phi", "c_lam", "range_m"))
        place = cells.groupby(["c_phi", "c_lam"], sort=False).ngroup().to_numpy()
        ids = pd.factorize(cells["cell_id"], use_na_sentinel=False)[0]
        counted = ~cells.duplicated(["c_phi", "c_lam", "cell_id"]).to_numpy() if by_id else np.ones(len(cells), bool)

        def metres(h):
            return 2 * radius_m * np.arcsin(np.sqrt(np.minimum(h, 1)))

        # All parts of one depth at a time: ``at`` lists the cells of each part, ``part`` says whose they are.
        found, depth, size = [], 0, sizes[level]
        y, x, at, part = np.array([ty]), np.array([tx]), np.arange(len(cells)), np.zeros(len(cells), np.int64)
        while len(at):
            lat, lon, half = np.radians((y + 0.5) * size - 90), np.radians((x + 0.5) * size - 180), np.radians(size / 2)
            widest = np.cos(np.maximum(np.abs(lat) - half, 0))
            # No point of a part is farther from its middle.
            around = metres(np.sin(half / 2) ** 2 * (1 + widest ** 2)) + _MARGIN_M
            d = metres(np.sin((phi[at] - lat[part]) / 2) ** 2
                       + np.cos(phi[at]) * np.cos(lat[part]) * np.sin((lam[at] - lon[part]) / 2) ** 2)
            whole = d + around[part] < reach[at]
            # Of cells at one place, the first ones win.
            keep = (d - around[part] < reach[at]) & (count_before(first_of(part, place[at]), whole & counted[at]) < k)
            sure = np.flatnonzero(whole)
            sure = sure[np.lexsort((d[sure], part[sure]))]
            if by_id:
                sure = sure[np.sort(np.unique(part[sure] * len(cells) + ids[at[sure]], return_index=True)[1])]
            n_sure = np.bincount(part[sure], minlength=len(y))
            kth, enough = np.full(len(y), np.inf), n_sure >= k
            near = np.full((len(y), k), -1)
            near[enough] = at[sure[(np.cumsum(n_sure) - n_sure)[enough][:, None] + np.arange(k)]]
            kth[enough] = d[sure[(np.cumsum(n_sure) - n_sure)[enough] + k - 1]]
            keep &= d <= (kth + 2 * around)[part]
            n = np.bincount(part[keep], minlength=len(y))
            # Where such cells are far or few, the ranges tell how fine a cut can matter, the small ones above all.
            ranges = n / np.maximum(np.bincount(part[keep], 1 / reach[at[keep]], len(y)), 1e-12)
            more = (n > FEW_CELLS) & (4 * around > np.minimum(kth, ranges))
            if depth == MAX_DEPTH or 720 / size >= MAX_COLUMNS:
                more[:] = False
            done = keep & ~more[part]
            found.append((near[part[done]], y[part[done]], x[part[done]], at[done]))
            at, part = at[keep & more[part]], (np.cumsum(more) - 1)[part[keep & more[part]]]
            n, y, x = more.sum(), y[more], x[more]
            y, x = (np.concatenate([2 * y + i for i in (0, 0, 1, 1)]), np.concatenate([2 * x + i for i in (0, 1, 0, 1)]))
            at, part = np.tile(at, 4), np.concatenate([part + i * n for i in range(4)])
            depth, size = depth + 1, size / 2
        depths = np.repeat(np.arange(len(found)), [len(f[1]) for f in found])
        y, x, at = (np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in (1, 2, 3))
        first = first_of(depths, y, x)
        near = np.concatenate([np.empty((0, k), np.int64), *(f[0] for f in found)])[first]
        has = near[:, 0] >= 0

        def lists(fields, at, ends):
            listed = tile.select(fields).take(rows[at]).to_struct_array().combine_chunks()
            return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), listed)

        return pa.table({"level": pa.array([level] * len(first), pa.int32()), "depth": pa.array(depths[first], pa.int32()),
                         "ty": y[first], "tx": x[first],
                         "near": lists(PLACE_FIELDS, near[has].ravel(), np.append(0, np.cumsum(has * k))),
                         "cells": lists(CELL_FIELDS, at, np.append(first, len(at)))})
    return cut
