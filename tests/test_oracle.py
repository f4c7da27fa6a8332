"""Every query with a SQL statement equals that statement run in DuckDB at sf0.01."""

import pytest

from cellflow.plans import jobs
from cellflow.plans import sql as oracle
from cellflow.plans import store

from compare import duck, rows_diff

WRITES = {"map_layer": store.map_layer, "catalog_merge": store.catalog_merge}


@pytest.mark.parametrize("name", sorted(oracle.QUERIES))
def test_matches_sql(spark, sf001, tmp_path, name):
    if name in WRITES:
        df = WRITES[name](spark, sf001, str(tmp_path / "out"))
    else:
        df = getattr(jobs, name)(spark, sf001)
    diff = rows_diff(df.collect(), duck(sf001, oracle.QUERIES[name]))
    assert diff is None, diff


ODD_ROWS = ["catalog_cells", "catalog_rejects", "region_cells", "catalog_geofence_text",
            "catalog_duplicate_ids", "read_trace", "read_truck_trace", "trace_rejects",
            "trace_quality_summary", "nearest_cells", "detect_handovers", "cell_hourly_visits"]


@pytest.mark.parametrize("name", ODD_ROWS)
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    diff = rows_diff(getattr(jobs, name)(spark, odd).collect(), duck(odd, oracle.QUERIES[name]))
    assert diff is None, diff
