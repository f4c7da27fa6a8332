"""Raw exports and the region extract bring every text and number back. All rows are made up."""

from pyspark.sql import functions as F

from cellflow.plans import jobs, store
from cellflow.sources import exports

from compare import rows_diff
from tables import CATALOG, PHONE, catalog_line, write_tables

ODD_TEXTS = ["", " ", "a\nb", "a\rb", "a\r\nb", "\n", "\r", 'say "hi"', '"', '""', ",", "a,b", "\\", 'back\\"slash', "\t x ",
             "地图", "😀", "#1", "null", "NULL", "'", "a\\nb", "end\\", " ", "﻿7", "x" * 5000]


def odd_tables(spark, folder):
    lines = [catalog_line(100 + i, text, "22.6", " 114.0\n", "900", text) for i, text in enumerate(ODD_TEXTS)]
    lines += [(200, "odd name+%.csv", None, None, None, None, "7", None, "114.1", "22.6", "5e2", *[None] * 5),
              (201, "odd name+%.csv", *[None] * 14), (90, "odd name+%.csv", *lines[3][2:])]
    phone = [(text, "08:00:00", 114.0 + i / 7, 22.6) for i, text in enumerate(ODD_TEXTS)]
    phone += [("e", text, 114.0, 22.6) for text in ODD_TEXTS] + [("n", "8:1:2", float("inf"), 1e-320), ("z", "8:1:2", -0.0, 1e-320)]
    bus = [("b", "9:00:00", text, 0.1 + 0.2, 22.6, None) for text in ODD_TEXTS]
    return write_tables(spark, folder, [*CATALOG, *lines], [*PHONE, *phone], bus=bus)


def test_cell_exports(spark, tmp_path):
    folder = odd_tables(spark, str(tmp_path / "in"))
    got = store.import_cell_exports(spark, folder, str(tmp_path / "out"), str(tmp_path / "rejects"))
    want = jobs.catalog_cells(spark, folder)
    columns = ["cell_id", "lat", "lon", "range_m", "radio"]
    assert rows_diff(got.select(columns).collect(), [tuple(r) for r in want.select(columns).collect()], 15) is None
    place = {(r["src_file"], r["line_no"]): r["cell_id"] for r in got.collect()}
    lines = sorted(spark.read.parquet(f"{folder}/cell_catalog.parquet").collect(), key=lambda r: r["line_id"])
    rejected = {(r["src_file"], r["line_no"]): (r["cell"], r["reason"])
                for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert len(place) + len(rejected) == len(lines)
    for name in ("454.csv", "odd name+%.csv"):
        for n, line in enumerate([r for r in lines if r["src_file"] == name], 1):
            assert place.get((name, n), rejected.get((name, n), (None,))[0]) == line["cell"]
    assert rejected["odd name+%.csv", 3] == (None, "lat")


def test_plain_export_files_keep_their_names(spark, tmp_path):
    for name in ("454.csv", "a b+%.csv"):
        (tmp_path / name).write_text("radio,mcc,net,area,cell,unit,lon,lat,range_m,samples,changeable,created,updated,avg_signal\n"
                                     'GSM,454,0,1,7,,114.0,22.6,900,1,1,0,0,0\nLTE,454,0,1,"8",,x,22.6,900,1,1,0,0,0\n')
    rows = exports.read_catalog_exports(spark, [str(tmp_path / "454.csv"), str(tmp_path / "a b+%.csv")])
    assert sorted((r["src_file"], r["line_no"], r["cell"], r["unit"]) for r in rows.collect()) == [
        ("454.csv", 1, "7", None), ("454.csv", 2, "8", None), ("a b+%.csv", 1, "7", None), ("a b+%.csv", 2, "8", None)]


def test_region_extract_round_trip(spark, tmp_path):
    folder = odd_tables(spark, str(tmp_path / "in"))
    got = store.read_cell_extract(spark, folder, str(tmp_path / "out")).collect()
    want = jobs.region_cells(spark, folder).collect()
    assert len(want) > len(ODD_TEXTS) and sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_trace_exports(spark, tmp_path):
    folder = odd_tables(spark, str(tmp_path / "in"))
    got = store.import_trace_exports(spark, folder, str(tmp_path / "out"), str(tmp_path / "rejects"))
    want = store.trace_landing(spark, folder, str(tmp_path / "landed"), str(tmp_path / "landed_rejects"))
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    rejected = spark.read.parquet(str(tmp_path / "rejects"))
    landed = spark.read.parquet(str(tmp_path / "landed_rejects"))
    assert sorted(map(repr, rejected.select(landed.columns).collect())) == sorted(map(repr, landed.collect()))
    assert rejected.where(F.col("dataset") == "phone").count() + got.where("dataset = 'phone'").count() == \
        spark.read.parquet(f"{folder}/phone_trace.parquet").count()
