"""Samples are looked up, read and shuffled no more often than the result needs."""

import pytest
from pyspark.sql import functions as F

from cellflow.operators import load
from cellflow.operators import mobility as mob
from cellflow.operators.routes import frequent_routes
from cellflow.plans import jobs
from tables import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _counted(spark):
    """Made-up serving cells of four users on one route, and a count of the rows read so far."""
    seen = spark.sparkContext.accumulator(0)

    def read(i):
        seen.add(1)
        return f"u{i % 4}", i, 0, f"c{i // 4 % 5}"

    rows = spark.sparkContext.range(80).map(read)
    return spark.createDataFrame(rows, "entity_id string, sec int, hour int, cell_id string"), seen


@pytest.mark.parametrize("job", [jobs.cell_dwell_times, jobs.user_encounters])
def test_samples_are_not_spread_before_their_own_shuffle(spark, folder, monkeypatch, job):
    plans = []
    original = jobs.io.serving
    monkeypatch.setattr(jobs.io, "serving", lambda *a, **k: plans.append(original(*a, **k)) or plans[-1])
    job(spark, folder)
    assert plans and not any("RoundRobinPartitioning" in _plan(p) for p in plans)


@pytest.mark.parametrize("operator", [mob.user_encounters, frequent_routes])
def test_serving_cells_are_worked_out_once(spark, operator):
    serving, seen = _counted(spark)
    assert operator(serving).count() > 0
    assert seen.value == 80


def test_an_outage_looks_samples_up_once(spark, folder):
    plan = _plan(jobs.cell_outage_takeover(spark, folder))
    assert plan.count("phone_trace") == 1 and "SortMergeJoin" not in plan and "Scan ExistingRDD" not in plan


def test_visits_shuffle_attachments_once(spark):
    made_up = spark.range(100).select(F.concat(F.lit("c"), F.col("id") % 2).alias("cell_id"), (F.col("id") % 1).cast("int").alias("hour"),
                                      F.col("id").cast("int").alias("sec"), F.concat(F.lit("u"), F.col("id") % 3).alias("entity_id"))
    together = made_up.repartition("entity_id", "hour")
    visits = load.cell_hourly_visits(together)
    assert _plan(visits).count("Exchange") == 2
    assert [r["visits"] for r in visits.collect()] == [50, 50]


def test_short_lists_are_kept_as_a_compressed_table(spark, folder):
    assert jobs.io.grid(spark, folder).short_lists(3, False)[0].inputFiles()
