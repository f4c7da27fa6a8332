"""Nearest neighbours by cosine in a forest of hash prefixes.

Each tree of the forest hashes a vector to a string of bits, one for each side
of a random plane, and keeps all vectors as one sorted array of these strings.
Vectors that share a prefix lie next to each other, so a range of the array
is a node of a prefix tree. A query first goes down every tree to its longest
matching prefix and meets the vectors around it. The nearest of these tell how
short a prefix the trees must go up to, all at once, until a nearer vector is
unlikely to lie outside all their ranges. Where vectors have close neighbours,
the ranges stay small; where nothing is close, they grow up to the whole array,
and the search is exact. There is no limit on how many vectors a query meets.

Vectors are dealt into blocks of bounded size, each with a forest of its own.
Queries visit every block and take its nearest vectors along.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.arrays import VALID, from_lists

NEIGHBOURS = 5
TREES = 24
BITS = 32
# Vectors on either side of a query's place in a sorted array that it meets first.
NEAR = 8
# Accepted chance that a vector just near enough lies outside the ranges of all trees.
MISSED = 0.15
BLOCK_VECTORS, LEAST_VECTORS = 1 << 16, 1 << 12
QUERY_BATCH = 512


class Forest:
    """Sorted arrays of hash strings over one block of vectors of length one."""

    def __init__(self, units: np.ndarray, trees: int = TREES, missed: float = MISSED):
        self.units, self.missed = units, missed
        planes = np.random.default_rng(90210).standard_normal((units.shape[1], trees * BITS))
        self.planes = planes.astype(np.float32)
        hashes = self._hash(units)
        self.order = np.argsort(hashes, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(hashes.T, self.order, 1)

    def _hash(self, units: np.ndarray) -> np.ndarray:
        """One string of BITS bits for each vector and tree."""
        parts = []
        for a in range(0, len(units), 4096):
            bits = units[a:a + 4096].astype(np.float32) @ self.planes > 0
            packed = np.packbits(bits.reshape(len(bits), -1, BITS), axis=-1)
            parts.append(packed.view(">u4")[..., 0].astype(np.uint32))
        return np.concatenate(parts)

    def search(self, queries: np.ndarray, count: int) -> list[np.ndarray]:
        """For each query of length one, the numbers of at least ``count`` near vectors, if there are as many."""
        hashes, near = self._hash(queries), np.arange(-NEAR, NEAR)
        found = []
        for order, keys, own in zip(self.order, self.sorted, hashes.T):
            at = np.clip(np.searchsorted(keys, own)[:, None] + near, 0, len(order) - 1)
            found.append(order[at])
        met = np.concatenate(found, 1)
        scores = np.einsum("qmd,qd->qm", self.units[met], queries)
        best = [self._top(*pair, count) for pair in zip(met, scores)]
        depth = np.array([self._depth(s[-1] if len(s) == count else -1.0) for _, s in best])
        return [self._top(m, s, count)[0] for m, s in self._ascend(queries, hashes, depth, best, count)]

    @staticmethod
    def _top(met: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The best different vectors, best first."""
        order = np.argsort(-scores, kind="stable")
        met, scores = met[order], scores[order]
        first = np.sort(np.unique(met, return_index=True)[1])[:count]
        return met[first], scores[first]

    def _depth(self, score: float) -> int:
        """The longest prefix at which all trees together miss few vectors that are as near as ``score``."""
        agree = 1 - math.acos(min(max(score, -1.0), 1.0)) / math.pi
        shared = 1 - self.missed ** (1 / len(self.order))
        if agree >= 1:
            return BITS
        return min(BITS, int(math.log(shared) / math.log(agree))) if agree > 0 else 0

    def _ascend(self, queries: np.ndarray, hashes: np.ndarray, depth: np.ndarray,
                best: list, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Meet all vectors that share a prefix of ``depth`` bits in any tree; queries in one range go together."""
        met, scores = [[m] for m, _ in best], [[s] for _, s in best]
        shift = (BITS - depth).astype(np.uint64)
        for tree, (order, keys) in enumerate(zip(self.order, self.sorted)):
            low = (hashes[:, tree].astype(np.uint64) >> shift) << shift
            start = np.searchsorted(keys, low.astype(np.uint32))
            end = np.searchsorted(keys, (low + (np.uint64(1) << shift) - np.uint64(1)).astype(np.uint32), "right")
            # A prefix of no bits names the whole array, and one tree has all of it.
            wanted = np.flatnonzero((end > start) & ((depth > 0) | (tree == 0)))
            wanted = wanted[np.lexsort((end[wanted], start[wanted]))]
            for (a, b), group in groupby(wanted, key=lambda q: (start[q], end[q])):
                group = list(group)
                for c in range(a, b, 1 << 14):
                    members = order[c:min(b, c + (1 << 14))]
                    products = queries[group] @ self.units[members].T
                    keep = min(count, len(members))
                    top = np.argpartition(-products, keep - 1, axis=1)[:, :keep]
                    for row, q in enumerate(group):
                        met[q].append(members[top[row]])
                        scores[q].append(products[row, top[row]])
        return [(np.concatenate(m), np.concatenate(s)) for m, s in zip(met, scores)]


class Block:
    """One block's vectors, with equal ones kept once; their lowest ids are all that can be nearest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order] + 0.0)
        rows = vectors.view(np.dtype((np.void, vectors.shape[1] * 8)))[:, 0]
        _, first, of = np.unique(rows, return_index=True, return_inverse=True)
        members = np.argsort(of, kind="stable")
        starts = np.searchsorted(of[members], np.arange(len(first) + 1))
        # One more than asked for, as the query itself may be among them.
        self.ids = [np.unique(ids[members[a:b]])[:count + 1] for a, b in zip(starts[:-1], starts[1:])]
        self.vectors, self.count = vectors[first], count
        self.lengths = np.sqrt((self.vectors ** 2).sum(-1))
        self.forest = Forest(self.vectors / self.lengths[:, None])

    def nearest(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(query, vector, cosine) of each query's nearest other rows."""
        lengths = np.sqrt((vectors ** 2).sum(-1))
        # A few more than asked for, so that equal cosines are ranked by id.
        found = self.forest.search(vectors / lengths[:, None], self.count + 4)
        for query, vector, length, met in zip(ids, vectors, lengths, found):
            scores = (self.vectors[met] * vector).sum(-1) / (self.lengths[met] * length)
            rows = [(-s, i) for s, m in zip(scores, met) for i in self.ids[m] if i != query]
            for score, other in sorted(rows)[:self.count]:
                yield query, other, -score


def _searcher(count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block, each block's vectors before the queries that visit it."""
        block, ids, vectors, forest = None, [], [], None
        for batch in batches:
            blocks = batch["block"].to_numpy()
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            numbers, values = batch["id"].to_numpy(), from_lists(batch["v"])
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(blocks)]):
                if a == b:
                    continue
                if blocks[a] != block:
                    block, ids, vectors, forest = blocks[a], [], [], None
                if not asks[a]:
                    ids.append(numbers[a:b])
                    vectors.append(values[a:b])
                    continue
                if forest is None and ids:
                    forest, ids, vectors = Block(np.concatenate(ids), np.concatenate(vectors), count), [], []
                for c in range(a, b if forest else a, QUERY_BATCH):
                    end = min(b, c + QUERY_BATCH)
                    rows = list(forest.nearest(numbers[c:end], values[c:end]))
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x) for x in zip(*rows)], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = NEIGHBOURS,
                       vector: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest cosine to each row for which ``queries`` holds.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go to
    the lower id. A query never finds rows with its own ``vec_id``; rows that
    repeat an id and vector count once. Vectors that are null, zero, hold a
    null or non-finite component, or differ in length from the longest one
    take no part, and neither do rows without an id. With fewer candidates,
    all are returned; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .where("id is not null").where(VALID.format("v")).where("exists(v, x -> x <> 0)"))
    size = rows.agg(F.max(F.size("v")).alias("length"), F.count("*").alias("n")).first()
    # Blocks are full at most; a small table is dealt over all task slots.
    blocks = max(math.ceil(size["n"] / BLOCK_VECTORS),
                 min(spark.sparkContext.defaultParallelism, math.ceil(size["n"] / LEAST_VECTORS)), 1)
    rows = rows.where(F.size("v") == (size["length"] or 0))
    placed = rows.select("id", "v", F.lit(False).alias("asks"),
                         F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    visits = rows.where("asks").dropDuplicates(["id", "v"]).select(
        "id", "v", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (placed.unionByName(visits).repartition(blocks, "block").sortWithinPartitions("block", "asks")
            .mapInArrow(_searcher(count), "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
