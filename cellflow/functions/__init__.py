"""Column expressions: geodesy, geofence and text parsing, all JVM-side."""

from cellflow.functions.geo import (
    bearing_rad,
    haversine_m,
    inside_region,
    map_xy,
    unit_lat_lon,
)
from cellflow.functions.parse import (
    parse_number,
    parse_time_of_day,
    split_stamp,
    trim_ws,
)

__all__ = [
    "bearing_rad",
    "haversine_m",
    "inside_region",
    "map_xy",
    "unit_lat_lon",
    "parse_number",
    "parse_time_of_day",
    "split_stamp",
    "trim_ws",
]
