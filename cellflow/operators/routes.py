"""Routes that several users share: runs of serving cells, of any length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.session import stored, work_dir

SHORTEST = 3


def frequent_routes(serving: DataFrame, min_users: int = 3, entity_keys: tuple[str, ...] = ("entity_id",),
                    shortest: int = SHORTEST) -> DataFrame:
    """(cells, users): runs of ``shortest`` or more cells in the paths of ``min_users`` or more users.

    A path lists a user's serving cells in order of time, a repeated cell once.
    Routes grow by one cell per round: a longer route can only be frequent
    where two frequent ones overlap, so each round looks at the places that
    the last one left. It ends with the longest shared route.
    """
    work_dir(serving.sparkSession)
    user = list(entity_keys)
    in_time = Window.partitionBy(*user).orderBy("sec")
    steps = (serving.select(*user, "sec", "cell_id", F.lag("cell_id").over(in_time).alias("before"))
             .where("before is null or before <> cell_id"))
    places = steps.select(*user, F.row_number().over(in_time).alias("place"), F.array("cell_id").alias("cells"))
    following = Window.partitionBy(*user).orderBy("place")
    found = []
    length = 1
    while True:
        ahead = F.lead(F.struct("place", "cells")).over(following)
        # Stored, since it is both counted and cut down to the places that remain.
        longer = stored(places.withColumn("ahead", ahead).where("ahead.place = place + 1")
                        .select(*user, "place", F.concat("cells", F.slice("ahead.cells", -1, 1)).alias("cells")))
        length += 1
        counts = (longer.groupBy("cells").agg(F.count_distinct(F.struct(*user)).alias("users"))
                  .where(F.col("users") >= min_users).checkpoint())
        if length >= shortest:
            found.append(counts)
            if counts.isEmpty():
                return reduce(DataFrame.unionByName, found)
        places = longer.join(counts, "cells", "left_semi")
