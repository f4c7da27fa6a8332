"""Small input tables built by the tests, written as Parquet into a folder.

All rows are made up for the tests. Coordinates sit around (22.6, 114.0),
inside the city region, except where a row is meant to be outside.
"""

from cellflow.sources.catalog import CATALOG_SCHEMA
from cellflow.sources.traces import TRACE_SCHEMAS


def catalog_line(line_id, cell, lat, lon, range_m, radio="GSM"):
    return (line_id, "454.csv", radio, 454, 0, 1, cell, None, lon, lat, range_m, 1, 1, 0, 0, 0)


CATALOG = [
    catalog_line(1, "101", "22.600", "114.000", "1500"),
    catalog_line(2, "102", "22.600", "114.010", "2000", "LTE"),
    # Same site as line 2: distances tie, broken by the lower line.
    catalog_line(3, "103", "22.600", "114.010", "2000", "UMTS"),
    # Reuses id 101 at another position.
    catalog_line(4, "101", "22.610", "114.020", "500"),
    catalog_line(5, "104", " 22.6 ", "114.005", "0"),
    catalog_line(6, "105", "n/a", "114.0", "100"),
    catalog_line(7, "106", "22.6", "１１４", "100"),
    catalog_line(8, "107", "22.6", "114.0", "1,5"),
    catalog_line(9, "108", "23.5", "114.0", "900"),
    # Exactly on a vertex of the region: outside.
    catalog_line(10, "109", "22.734573", "113.763943", "900"),
    catalog_line(11, "110", "22.7", "114.3", "400000", "LTE"),
    catalog_line(12, "111", None, "114.0", "10"),
]

PHONE = [
    ("0000000001", "08:00:00", 114.0, 22.6),
    ("0000000001", "08:00:10", 114.01, 22.6),
    ("0000000001", "08:59:59", 114.0, 22.6),
    ("0000000001", "09:00:05", 114.01, 22.6),
    ("0000000002", " 8:30:00", 114.0, 22.6),
    ("0000000002", " 8:30:00", 114.0, 22.6),
    ("0000000003", "24:00:00", 114.0, 22.6),
    ("0000000004", "08:10:00", 114.0, float("nan")),
    ("0000000005", "08:10:00", None, 22.6),
    ("0000000006", "08:20:00", 0.0, 0.0),
    ("0000000007", "08:40:00", 114.0, 22.6),
    ("0000000007", "08:40:00", 114.019, 22.61),
    ("0000000008", None, 114.0, 22.6),
]

TAXI = [("00000001", "08:00:00", 114.0, 22.6, 1, 30)]
BUS = [("BX00000001", "08:00:00", "route 一", 114.0, 22.6, 20)]
TRUCK = [
    ("TK-000000001", "2026-03-02 08:00:00", 114.0, 22.6, 50, None),
    ("TK-000000001", "2026-03-03 08:00:30", 114.01, 22.6, 50, None),
    ("TK-000000001", "2026-03-02  08:01:00", 114.01, 22.6, 50, None),
    ("TK-000000001", "2026-03-02T08:02:00", 114.01, 22.6, 50, None),
]


def write_tables(spark, folder, catalog=CATALOG, phone=PHONE, taxi=TAXI, bus=BUS, truck=TRUCK):
    spark.createDataFrame(catalog, CATALOG_SCHEMA).write.parquet(f"{folder}/cell_catalog.parquet")
    for name, rows in (("phone", phone), ("taxi", taxi), ("bus", bus), ("truck", truck)):
        (spark.createDataFrame(rows, TRACE_SCHEMAS[name])
         .write.parquet(f"{folder}/{name}_trace.parquet"))
    return folder
