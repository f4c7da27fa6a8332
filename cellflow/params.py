"""Fixed parameters of the analysis: region, map frame, earth radius, styles."""

from __future__ import annotations

# Earth radius used by every distance, in metres.
EARTH_RADIUS_M = 6_373_000.0

# The city region as (lat, lon) vertices of one closed ring, in order; the
# ring closes back to the first vertex. The geofence is planar with
# x = latitude and y = longitude, and a point on an edge or vertex is outside.
REGION = (
    (22.734573, 113.763943),
    (22.450680, 113.886438),
    (22.604638, 114.414178),
    (22.446780, 114.506558),
    (22.506541, 114.628048),
    (22.656394, 114.593470),
    (22.805185, 114.346804),
    (22.778334, 114.184327),
    (22.659406, 114.175405),
    (22.842981, 113.882361),
)

# Map frame as (lat, lon): origin, end of the east axis, end of the north axis.
MAP_ORIGIN = (22.428111, 113.724586)
MAP_EAST_END = (22.423773, 114.650691)
MAP_NORTH_END = (22.871618, 113.715715)
# Extent of the base map in pixels (width, height).
MAP_WIDTH_PX = 671.0
MAP_HEIGHT_PX = 361.0
# Height factor of the map as originally drawn (371, not 361).
MAP_DRAWN_HEIGHT_PX = 371.0

# Marker colours by dataset and by radio standard.
DATASET_COLORS = {"phone": "purple", "taxi": "red", "bus": "blue", "truck": "green"}
RADIO_COLORS = {"LTE": "red", "GSM": "blue", "UMTS": "green"}

# Trace tables and the column holding the time of day (with a date for trucks).
DATASETS = ("phone", "taxi", "bus", "truck")
TRACE_TABLES = {
    "phone": "phone_trace",
    "taxi": "taxi_trace",
    "bus": "bus_trace",
    "truck": "truck_trace",
}

METRICS = ("cells", "handover_ranges", "users", "handovers", "positions")

# Number of nearest covering cells each sample attaches to.
DEFAULT_K = 3


def check_dataset(dataset: str) -> str:
    if dataset not in TRACE_TABLES:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {DATASETS}")
    return dataset


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return metric


def check_hour(hour: int | None) -> int | None:
    if hour is not None and not (isinstance(hour, int) and 0 <= hour <= 23):
        raise ValueError(f"hour must be 0-23 or None, got {hour!r}")
    return hour


def normalize_radio(radio: str | None) -> str | None:
    """'0', 'none' and None all mean every radio standard."""
    if radio is None or radio in ("0", "none", "None", ""):
        return None
    return radio
