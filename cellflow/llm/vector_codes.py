"""Product-quantized codes of vectors, with k-means bounds that skip most distances.

Vectors are cut into equal parts; each part position has a codebook, and a
part's code is the number of its nearest entry. Codebooks are fitted over all
vectors in a few passes. Entries lie in groups. For every part and group, a
vector keeps the distance to the group's nearest entry from the last time it
was measured, with the stamp of that pass. All earlier codebooks are kept too,
so a later pass lowers the bound by how far the group's entries truly are from
where they were at the stamp (the norm of the sum of their moves), not by the
length of their way. Only groups that could still hold the nearest entry are
measured again. All arithmetic is on integers, so codes are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.arrays import VALID, from_binary, from_lists, to_binary
from cellflow.llm.scratch import Scratch

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
GROUPS = 8
# Keeps rounded bounds below the distances they stand for.
SLACK = 1 - 1e-5

ROW_SCHEMA = "id long, label {label}, ints binary, state binary, codes binary, error long, sums binary"


def _state_type(parts: int) -> np.dtype:
    return np.dtype([("code", "u1", (parts,)), ("stamp", "u1", (parts, GROUPS)),
                     ("bound", "<f4", (parts, GROUPS))])


class Quantizer:
    """Assigns parts to entries; ``history`` holds the codebooks of all passes (pass, part, entry, position)."""

    def __init__(self, history: np.ndarray):
        self.now = len(history) - 1
        self.books = history[-1].astype(np.float64)
        self.parts, self.entries, self.width = self.books.shape
        size = -(-self.entries // GROUPS)
        self.groups = [(a, min(a + size, self.entries)) for a in range(0, self.entries, size)]
        self.size = size
        moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(-1))
        # How far any entry of a group is from where it was in each earlier pass.
        self.moved = np.stack([moved[:, :, a:b].max(-1) for a, b in self.groups], -1)
        self.squares = (self.books ** 2).sum(-1)

    def assign(self, ints: np.ndarray, state: np.ndarray, fresh: bool) -> np.ndarray:
        """Bring ``state`` up to date and return each part's squared distance to its entry."""
        values = ints.reshape(len(ints), self.parts, self.width).astype(np.float64)
        return np.stack([self._assign_part(p, values[:, p], state, fresh)
                         for p in range(self.parts)], -1)

    def _assign_part(self, part: int, x: np.ndarray, state: np.ndarray, fresh: bool) -> np.ndarray:
        code = state["code"][:, part].astype(np.int64)
        stamp, bound = state["stamp"][:, part], state["bound"][:, part]
        length, best = (x ** 2).sum(-1), np.full(len(x), np.inf)

        def measure(group: int, rows: np.ndarray) -> None:
            a, b = self.groups[group]
            found = (length[rows, None] + self.squares[part, a:b]
                     - 2 * (x[rows] @ self.books[part, a:b].T))
            nearest = found.argmin(-1)
            distance = found[np.arange(len(rows)), nearest]
            nearest += a
            closer = (distance < best[rows]) | ((distance == best[rows]) & (nearest < code[rows]))
            best[rows[closer]], code[rows[closer]] = distance[closer], nearest[closer]
            bound[rows, group], stamp[rows, group] = np.sqrt(distance), self.now

        own = np.full(len(x), -1) if fresh else code // self.size
        for group in range(0 if fresh else len(self.groups)):
            measure(group, np.flatnonzero(own == group))
        for group in range(len(self.groups)):
            low = -np.inf if fresh else bound[:, group] * SLACK - self.moved[stamp[:, group], part, group]
            measure(group, np.flatnonzero((own != group) & (low <= np.sqrt(best))))
        state["code"][:, part] = code
        return best


def _pass(history: np.ndarray):
    """One pass over all rows: new codes, and in one more row per task the sums for new entries."""
    quantizer = Quantizer(history)
    parts, entries, width = quantizer.books.shape
    dtype = _state_type(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        schema = None
        for batch in batches:
            ints = from_binary(batch["ints"], "<i4")
            fresh = quantizer.now == 0
            state = np.zeros(len(ints), dtype) if fresh else from_binary(batch["state"], dtype).copy()
            distance = quantizer.assign(ints, state, fresh) if len(ints) else np.empty((0, parts))
            for p in range(parts if len(ints) else 0):
                order = np.argsort(state["code"][:, p], kind="stable")
                used, at = np.unique(state["code"][order, p], return_index=True)
                values = ints[order, p * width:(p + 1) * width].astype(np.int64)
                sums[p, used, :width] += np.add.reduceat(values, at)
                sums[p, used, width] += np.diff([*at, len(order)])
            out = pa.RecordBatch.from_arrays([
                batch["id"], batch["label"], batch["ints"], to_binary(state), to_binary(state["code"]),
                pa.array(distance.sum(-1).astype(np.int64)), pa.nulls(len(ints), pa.binary())],
                ["id", "label", "ints", "state", "codes", "error", "sums"])
            schema = out.schema
            yield out
        if schema:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, f.type) for f in schema][:-1] + [pa.array([sums.tobytes()])], schema=schema)

    return run


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch["sums"]:
            sums = np.frombuffer(value.as_py(), np.int64)
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["slot", "value"])


def _next_books(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries at the floored mean of their parts; unused ones stay."""
    parts, entries, width = books.shape
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    # At most one row for each number in the codebooks comes to the driver.
    found = (rows.where("sums is not null").select("sums").mapInArrow(_slots, "slot long, value long")
             .groupBy("slot").agg(F.sum("value").alias("value")).toPandas())
    sums[found["slot"].to_numpy(np.int64)] = found["value"].to_numpy(np.int64)
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, vector: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) behind them.

    Components become whole numbers, floor(1024 x); those beyond about 2**22
    count as that. Codebooks start from the vectors with the lowest ids (equal
    ids: the smaller vector first), in that order, and are fitted in
    ``rounds`` passes. Ties go to the entry with the lower number. Vectors
    that are null, hold a null or non-finite component, or differ in length
    from the longest one are left out; repeated rows stay. The length must be
    a multiple of ``parts``. Returns ``vec_id, label, codes`` (a byte per
    part) and ``error``, the squared distance to the chosen entries. An empty
    table has no codes and codebooks without entries.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    schema = ROW_SCHEMA.format(label=rows.schema["label"].dataType.simpleString())
    valid = rows.where(VALID.format("v"))
    length = valid.agg(F.max(F.size("v"))).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of length {length} do not divide into {parts} parts")
    valid = valid.where(F.size("v") == length)
    first = valid.orderBy("id", "v").limit(entries).select("v").toPandas()["v"] if length else []
    limit = 1 << 22

    def whole(matrix: np.ndarray) -> np.ndarray:
        return np.clip(np.floor(SCALE * matrix), -limit, limit).astype("<i4")

    if not len(first):
        nothing = valid.select(F.col("id").alias("vec_id"), "label", F.lit(b"").alias("codes"),
                               F.lit(0).cast("long").alias("error")).where("false")
        return nothing, np.empty((parts, 0, 0), np.int64)
    start = whole(np.stack([np.asarray(v, np.float64) for v in first]))
    history = start.reshape(len(start), parts, -1).transpose(1, 0, 2)[None].astype(np.int64)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], to_binary(whole(from_lists(batch["v"])))], ["id", "label", "ints"])

    label_type = rows.schema["label"].dataType.simpleString()
    data = valid.mapInArrow(prepare, f"id long, label {label_type}, ints binary").withColumn(
        "state", F.lit(None).cast("binary"))
    for step in range(rounds + 1):
        data = scratch.save(data.select("id", "label", "ints", "state").mapInArrow(_pass(history), schema),
                            f"pass-{step}")
        if step:
            scratch.drop(f"pass-{step - 1}")
        if step < rounds:
            history = np.concatenate([history, _next_books(data, history[-1])[None]])
            data = data.where("sums is null")
    return (data.where("sums is null").select(F.col("id").alias("vec_id"), "label", "codes", "error"),
            history[-1])


def compression_report(vectors: DataFrame) -> DataFrame:
    """Per vector: its code in hex, its error, its label's summed error, and a digest of the codebooks."""
    codes, books = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
