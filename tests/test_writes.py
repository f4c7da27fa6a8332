"""Jobs that write: extract round trip, landing, stored layers and streams."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cellflow.operators import coverage as cov
from cellflow.plans import jobs, store
from cellflow.session import output_dir
from cellflow.sources import traces as tr
from cellflow.streaming import pipelines as streams
from tables import PHONE, write_tables


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_extract_round_trip(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    back = _bag(store.read_cell_extract(spark, odd, str(tmp_path / "extract")))
    assert back == _bag(jobs.region_cells(spark, odd))
    # Exporting again replaces the extract: same lines, no header.
    exported = store.cell_extract_export(spark, odd, str(tmp_path / "extract"))
    assert exported.count() == len(back)
    assert spark.read.text(str(tmp_path / "extract")).count() == len(back)


def test_landing_rerun_is_exact(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    path, quarantine = str(tmp_path / "samples"), str(tmp_path / "rejects")
    first = _bag(store.trace_landing(spark, sf, path, quarantine))
    again = _bag(store.trace_landing(spark, sf, path, quarantine))
    assert first == again
    want = sum(jobs.read_trace(spark, sf, d, None).count() for d in ("phone", "taxi", "bus", "truck"))
    assert len(first) == want
    rejects = spark.read.parquet(quarantine)
    assert rejects.where(F.col("dataset") == "phone").count() == jobs.trace_rejects(spark, sf).count()


def test_map_layer_stores_one_partition(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    path = str(tmp_path / "layers")
    users = _bag(store.map_layer(spark, sf, path, "phone", 8, None, "users"))
    cells = _bag(store.map_layer(spark, sf, path, "phone", 8, "LTE", "cells"))
    assert [r[:9] for r in users] == _bag(jobs.users_map_layer(spark, sf))
    assert len(cells) == jobs.cells_map_layer(spark, sf, "LTE").count()
    # A rerun replaces its own partition and leaves the other one alone.
    assert _bag(store.map_layer(spark, sf, path, "phone", 8, None, "users")) == users
    assert store.read_layers(spark, path).count() == len(users) + len(cells)
    with pytest.raises(ValueError):
        store.map_layer(spark, sf, path, "phone", 8, None, "speed")


def test_backfill_resumes_without_doubles(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    path = str(tmp_path / "backfill")
    full = _bag(store.layer_backfill(spark, sf, path))
    # A stop after some units: drop the record of the last finished units and
    # run again; the units are redone and replace their own partitions.
    progress = spark.read.parquet(f"{path}_progress").collect()
    kept = spark.createDataFrame(progress[:7], "dataset string, metric string")
    kept.write.mode("overwrite").parquet(str(tmp_path / "kept"))
    shutil.rmtree(f"{path}_progress")
    spark.read.parquet(str(tmp_path / "kept")).write.parquet(f"{path}_progress")
    assert _bag(store.layer_backfill(spark, sf, path)) == full
    assert _bag(store.layer_backfill(spark, sf, path)) == full
    one = store.read_layers(spark, path).where(
        (F.col("dataset") == "taxi") & (F.col("hour") == 8) & (F.col("metric") == "handovers"))
    assert _bag(one.select(*store.lay.LAYER_COLUMNS)) == _bag(
        jobs.handovers_map_layer(spark, sf, "taxi", 8))


def test_stream_with_late_files_and_restart(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.01"
    raw = tr.read_trace_table(spark, f"{sf}/phone_trace.parquet", "phone")
    source, root = str(tmp_path / "incoming"), str(tmp_path / "stream")
    # The first batch lacks every fifth row; those arrive later as late data.
    numbered = raw.withColumn("_n", F.monotonically_increasing_id())

    def arrive(name, rows):
        rows.drop("_n").write.parquet(str(tmp_path / name))
        os.makedirs(source, exist_ok=True)
        for i, f in enumerate(sorted(glob.glob(str(tmp_path / name / "*.parquet")))):
            shutil.copy(f, f"{source}/{name}-{i}.parquet")

    arrive("batch1", numbered.where(F.col("_n") % 5 != 0))
    from cellflow.plans import inputs as io
    grid = io.grid(spark, sf)
    users = streams.users_by_bucket(grid)
    hand = streams.handovers_by_bucket(grid)
    streams.land_stream(spark, source, "phone", root)
    streams.refresh(spark, root, "users", users)
    streams.refresh(spark, root, "handovers", hand)
    arrive("batch2", numbered.where(F.col("_n") % 5 == 0))
    for _ in range(2):
        streams.land_stream(spark, source, "phone", root)
        got_users = streams.users_view(streams.refresh(spark, root, "users", users))
        got_hand = streams.handovers_view(streams.refresh(spark, root, "handovers", hand))
    assert streams.landed_samples(spark, root).count() == jobs.read_trace(
        spark, sf, "phone", None).count()
    assert _bag(got_users) == _bag(jobs.cell_hourly_users(spark, sf))
    assert _bag(got_hand) == _bag(jobs.detect_handovers(spark, sf, "phone", None))


def test_a_late_sample_removes_the_only_handover(spark, tmp_path):
    """All samples are made up: a user moves to cell b, then proves to have been at a all along."""
    schema = tr.TRACE_SCHEMAS["phone"]
    source, root = str(tmp_path / "incoming"), str(tmp_path / "stream")
    cells = spark.createDataFrame(
        [(1, "a", 22.60, 114.00, 900.0, "LTE"), (2, "b", 22.60, 114.01, 900.0, "LTE")],
        "cell_seq long, cell_id string, lat double, lon double, range_m double, radio string")
    compute = streams.handovers_by_bucket(cov.CellGrid(cells))

    def handovers_after(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        streams.land_stream(spark, source, "phone", root)
        return streams.handovers_view(streams.refresh(spark, root, "handovers", compute)).count()

    assert handovers_after([("1", "08:00:00", 114.0, 22.6), ("1", "08:00:10", 114.0095, 22.6)]) == 1
    assert handovers_after([("1", "08:00:10", 114.0, 22.6)]) == 0


def test_landing_forgets_hours_that_a_corrected_trace_lost(spark, tmp_path):
    first = write_tables(spark, str(tmp_path / "first"))
    fixed = write_tables(spark, str(tmp_path / "fixed"), phone=PHONE[:1])
    path, quarantine = str(tmp_path / "samples"), str(tmp_path / "rejects")
    store.trace_landing(spark, first, path, quarantine)
    phone = store.trace_landing(spark, fixed, path, quarantine).where("dataset = 'phone'")
    assert phone.count() == 1
    assert spark.read.schema("reason string, dataset string").parquet(quarantine).where(
        "dataset = 'phone'").count() == 0


def test_layer_jobs_keep_what_they_reject(spark, tmp_path):
    tables, path = write_tables(spark, str(tmp_path / "tables")), str(tmp_path / "layers")
    store.map_layer(spark, tables, path)
    for kind, want in (("catalog", jobs.catalog_rejects(spark, tables)),
                       ("traces/dataset=phone", jobs.trace_rejects(spark, tables))):
        stored = spark.read.parquet(f"{path}_rejects/{kind}")
        assert want.count() and str(_bag(stored)) == str(_bag(want))


def test_a_layer_can_become_empty_or_start_so(spark, data_root, tmp_path):
    sf, path = f"{data_root}/sf0.001", str(tmp_path / "layers")
    store._replace_layer(store.map_layer(spark, sf, path, "phone", 8, None, "cells").limit(0), path,
                         "bus", 3, None, "cells")
    assert store.read_layers(spark, path).where("dataset = 'bus'").count() == 0
    rows = store.map_layer(spark, sf, path, "phone", 8, None, "cells")
    assert rows.count() > 0
    store._replace_layer(spark.createDataFrame([], rows.schema), path, "phone", 8, None, "cells")
    assert store.read_layers(spark, path, rows.schema).count() == 0


def test_a_uri_names_one_folder_from_any_directory(spark, tmp_path, monkeypatch):
    found = output_dir(spark, "s3a://bucket/tables/", "x")
    monkeypatch.chdir(tmp_path)
    assert output_dir(spark, "s3a://bucket/tables", "x") == found
