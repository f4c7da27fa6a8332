"""Groups of cells whose load has the same shape over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.session import work_dir

STARTS = 6


def profile_clusters(profiles: DataFrame, k: int = 4, starts: int = STARTS) -> DataFrame:
    """(cell_id, users, cluster): cells in ``k`` groups by the shape of their ``profile``.

    A shape is the profile divided by its sum, so that volume does not matter,
    but busy cells weigh more. K-means starts anew several times, and the
    split with the smallest spread that leaves no group empty stays. With
    fewer than ``k`` different shapes, each is a group of its own.
    """
    work_dir(profiles.sparkSession)
    users = F.aggregate("profile", F.lit(0).cast("long"), lambda total, n: total + n)
    shapes = (profiles.select("cell_id", users.alias("users"), "profile").where("users > 0")
              .withColumn("shape", F.transform("profile", lambda n: n / F.col("users"))).drop("profile").checkpoint())
    if shapes.select("shape").distinct().limit(k + 1).count() <= k:
        # So few shapes that their order can come from one task.
        numbers = shapes.select("shape").distinct().withColumn("cluster", F.row_number().over(Window.orderBy("shape")))
        return shapes.join(F.broadcast(numbers), "shape").select("cell_id", "users", "cluster")
    points = shapes.withColumn("features", array_to_vector("shape"))
    best = None
    for seed in range(4 * starts):
        found = KMeans(k=k, seed=seed, weightCol="users", maxIter=100, tol=1e-6).fit(points)
        full = len(found.summary.clusterSizes) == k and min(found.summary.clusterSizes) > 0
        if full and (best is None or found.summary.trainingCost < best.summary.trainingCost):
            best = found
        if best and seed + 1 >= starts:
            break
    if best is None:
        raise RuntimeError(f"no split into {k} groups found")
    return best.transform(points).select("cell_id", "users", (F.col("prediction") + 1).alias("cluster"))
