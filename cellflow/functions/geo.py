"""Great-circle distance, bearing, map projection and the planar geofence.

All functions take and return Columns so that Catalyst keeps them inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellflow import params

ColumnOrValue = Column | float


def _c(x: ColumnOrValue) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def haversine_m(lat1: ColumnOrValue, lon1: ColumnOrValue,
                lat2: ColumnOrValue, lon2: ColumnOrValue,
                radius_m: float = params.EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), capped at 1;
    d = 2 R atan2(sqrt(h), sqrt(1 - h)).
    """
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2)
    h = F.least(h, F.lit(1.0))
    return F.lit(2.0 * radius_m) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def bearing_rad(lat1: ColumnOrValue, lon1: ColumnOrValue,
                lat2: ColumnOrValue, lon2: ColumnOrValue) -> Column:
    """Initial bearing from point 1 to point 2 in radians, -pi..pi, clockwise from north."""
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlon = F.radians(lon2 - lon1)
    return F.atan2(F.cos(p2) * F.sin(dlon),
                   F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlon))


def map_xy(lat: Column, lon: Column) -> dict[str, Column]:
    """Pixel position of a point on the city base map.

    The point is placed by its distance d and bearing b from the map origin.
    ``x_px = d sin b * 371 / Y`` and ``y_px = d cos b * 671 / X`` reproduce the
    map as originally drawn, where X and Y are the lengths of the east and
    north axes in metres; ``x_fit`` and ``y_fit`` use the true 671 x 361 extent.
    """
    o_lat, o_lon = params.MAP_ORIGIN
    axis_x = haversine_m(o_lat, o_lon, *params.MAP_EAST_END)
    axis_y = haversine_m(o_lat, o_lon, *params.MAP_NORTH_END)
    d = haversine_m(o_lat, o_lon, lat, lon)
    b = bearing_rad(o_lat, o_lon, lat, lon)
    east = d * F.sin(b)
    north = d * F.cos(b)
    return {
        "dist_m": d,
        "bearing": b,
        "x_px": east * params.MAP_DRAWN_HEIGHT_PX / axis_y,
        "y_px": north * params.MAP_WIDTH_PX / axis_x,
        "x_fit": east * params.MAP_WIDTH_PX / axis_x,
        "y_fit": north * params.MAP_HEIGHT_PX / axis_y,
    }


def inside_polygon(x: Column, y: Column, ring: Sequence[tuple[float, float]],
                   edge_tolerance: float = 1e-9) -> Column:
    """True where (x, y) lies strictly inside the planar polygon ``ring``.

    Even-odd ray casting, restricted to the ring's bounding box, with points
    on an edge or vertex (within ``edge_tolerance`` units of it) counted as
    outside. Null or NaN coordinates give false.
    """
    pts = list(ring)
    xs = [p[0] for p in pts]
    ys = [p[1] for p in pts]
    in_box = (x > min(xs)) & (x < max(xs)) & (y > min(ys)) & (y < max(ys))
    odd = F.lit(False)
    on_edge = F.lit(False)
    n = len(pts)
    for i in range(n):
        xi, yi = pts[i]
        xj, yj = pts[(i + 1) % n]
        if yi != yj:
            crosses = ((F.lit(yi) > y) != (F.lit(yj) > y)) & (
                x < F.lit(xi) + (y - F.lit(yi)) * F.lit((xj - xi) / (yj - yi)))
            odd = odd != crosses
        length = ((xj - xi) ** 2 + (yj - yi) ** 2) ** 0.5
        cross = F.lit(xj - xi) * (y - F.lit(yi)) - F.lit(yj - yi) * (x - F.lit(xi))
        near = (F.abs(cross) <= F.lit(edge_tolerance * length)) & (
            x >= F.lit(min(xi, xj) - edge_tolerance)) & (x <= F.lit(max(xi, xj) + edge_tolerance)) & (
            y >= F.lit(min(yi, yj) - edge_tolerance)) & (y <= F.lit(max(yi, yj) + edge_tolerance))
        on_edge = on_edge | near
    return F.coalesce(in_box & odd & ~on_edge, F.lit(False))


def inside_region(lat: Column, lon: Column,
                  region: Sequence[tuple[float, float]] = params.REGION,
                  bind: bool = False) -> Column:
    """Strictly inside the city region, planar with x = latitude, y = longitude.

    With ``bind=True`` the two inputs are evaluated once and the polygon test
    refers to the bound values. Use it when ``lat`` and ``lon`` are costly
    expressions, such as parsed text: a filter pushed below the projection
    that computes them would otherwise repeat them for every edge.
    """
    if not bind:
        return inside_polygon(lat, lon, region)
    point = F.array(F.struct(lat.alias("x"), lon.alias("y")))
    return F.transform(point, lambda p: inside_polygon(p["x"], p["y"], region))[0]


def unit_lat_lon(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Latitude in [-90, 90] and longitude in [-180, 180] of the same point.

    Any finite (lat, lon) names a point on the sphere, and the haversine
    distance depends only on that point. Going through the unit vector maps
    out-of-range input, such as a latitude of 114 from swapped columns, to
    its canonical coordinates so that it can be placed on a grid.
    """
    p = F.radians(lat)
    lam = F.radians(lon)
    vx = F.cos(p) * F.cos(lam)
    vy = F.cos(p) * F.sin(lam)
    vz = F.sin(p)
    return (F.degrees(F.atan2(vz, F.sqrt(vx * vx + vy * vy))),
            F.degrees(F.atan2(vy, vx)))
