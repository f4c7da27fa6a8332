"""Importance of the nodes of a weighted directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.session import work_dir

# Steps worked out in one job before they are written down.
STEPS = 6


def importance(edges: DataFrame, damping: float = 0.85, accuracy: float = 5e-4) -> DataFrame:
    """(node, importance) of every node in ``edges`` (src, dst, n), adding up to 1.

    A node hands the share ``damping`` of its importance to its successors, by
    the weight of the edges, and the rest to all nodes alike, or everything if
    it has no successor. Nodes that receive nothing are worth 1 before scaling,
    and each step adds what walks of one more edge bring. It ends when all
    further walks together could not change any value by more than
    ``accuracy`` of it. Each job's result is checkpointed.
    """
    work_dir(edges.sparkSession)
    edges = edges.where("src is not null and dst is not null").groupBy("src", "dst").agg(F.sum("n").alias("n"))
    leaving = edges.groupBy("src").agg(F.sum("n").alias("total"))
    shares = edges.join(leaving, "src").select(
        "src", "dst", (F.lit(damping) * F.col("n") / F.col("total")).alias("share")).checkpoint()
    nodes = shares.select(F.col("src").alias("node")).union(shares.select("dst")).distinct().checkpoint()
    one = F.lit(1.0)
    state = nodes.select("node", one.alias("value"), one.alias("gain"))
    while True:
        for _ in range(STEPS):
            gains = (state.join(shares, F.col("node") == F.col("src")).groupBy("dst")
                     .agg(F.sum(F.col("gain") * F.col("share")).alias("more")))
            more = F.coalesce("more", F.lit(0.0))
            state = (state.join(gains, F.col("node") == F.col("dst"), "left")
                     .select("node", (F.col("value") + more).alias("value"), more.alias("gain")))
        state = state.checkpoint()
        # One step turns the values v into at most (1 - 1 / max v) v without the
        # constant part, so gains below r v leave less than r v (max v - 1) to come.
        last = state.agg(F.max(F.col("gain") / F.col("value")).alias("ratio"), F.max("value").alias("top"),
                         F.sum("value").alias("total")).first()
        if last["ratio"] is None or last["ratio"] * last["top"] <= accuracy:
            return state.select("node", (F.col("value") / F.lit(last["total"] or 1.0)).alias("importance"))
