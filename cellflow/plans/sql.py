"""DuckDB SQL stating what the jobs return, used to test them.

Each statement runs over the input tables registered as views under their
own names (``cell_catalog``, ``phone_trace``, ...). The coverage join here is
the plain cross join with the distance test, independent of the grid that
the Spark jobs use. The statements are assembled from the shared pieces
below: text parsing, the region test, the haversine distance, and the
chain samples -> coverage -> attachments -> serving cell -> handovers.
"""

from __future__ import annotations

from cellflow import params

_WS = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def _num(x: str) -> str:
    t = _WS.format(x=x)
    return (f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _sec(x: str) -> str:
    t = _WS.format(x=x)
    parts = [f"TRY_CAST(regexp_extract({t}, '{_TIME}', {i}) AS INTEGER)" for i in (1, 2, 3)]
    ok = (f"regexp_full_match({t}, '{_TIME}') AND {parts[0]} <= 23 "
          f"AND {parts[1]} <= 59 AND {parts[2]} <= 59")
    return f"(CASE WHEN {ok} THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END)"


def _inside(x: str, y: str) -> str:
    """Strictly inside the region: bounding box, odd crossings, not on an edge."""
    pts = list(params.REGION)
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    crossings, edges = [], []
    for i, (xi, yi) in enumerate(pts):
        xj, yj = pts[(i + 1) % len(pts)]
        if yi != yj:
            crossings.append(
                f"(CASE WHEN (({yi} > {y}) <> ({yj} > {y})) AND "
                f"{x} < {xi} + ({y} - {yi}) * ({xj - xi} / {yj - yi}) THEN 1 ELSE 0 END)")
        length = ((xj - xi) ** 2 + (yj - yi) ** 2) ** 0.5
        tol = 1e-9
        edges.append(
            f"(abs(({xj - xi}) * ({y} - {yi}) - ({yj - yi}) * ({x} - {xi})) <= {tol * length} "
            f"AND {x} BETWEEN {min(xi, xj) - tol} AND {max(xi, xj) + tol} "
            f"AND {y} BETWEEN {min(yi, yj) - tol} AND {max(yi, yj) + tol})")
    return (f"(COALESCE({x} > {min(xs)} AND {x} < {max(xs)} AND {y} > {min(ys)} "
            f"AND {y} < {max(ys)} AND ({' + '.join(crossings)}) % 2 = 1 "
            f"AND NOT ({' OR '.join(edges)}), false))")


def _dist(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"least(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2), 1.0)")
    return f"({2 * params.EARTH_RADIUS_M} * atan2(sqrt({h}), sqrt(1 - {h})))"


def _bearing(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    p1, p2, dl = f"radians({lat1})", f"radians({lat2})", f"radians({lon2} - {lon1})"
    return (f"atan2(cos({p2}) * sin({dl}), "
            f"cos({p1}) * sin({p2}) - sin({p1}) * cos({p2}) * cos({dl}))")


def _xy(lat: str, lon: str) -> dict[str, str]:
    o_lat, o_lon = params.MAP_ORIGIN
    ax = _dist(str(o_lat), str(o_lon), *map(str, params.MAP_EAST_END))
    ay = _dist(str(o_lat), str(o_lon), *map(str, params.MAP_NORTH_END))
    d = _dist(str(o_lat), str(o_lon), lat, lon)
    b = _bearing(str(o_lat), str(o_lon), lat, lon)
    return {"dist_m": d, "bearing": b,
            "x_px": f"{d} * sin({b}) * 371.0 / {ay}", "y_px": f"{d} * cos({b}) * 671.0 / {ax}",
            "x_fit": f"{d} * sin({b}) * 671.0 / {ax}", "y_fit": f"{d} * cos({b}) * 361.0 / {ay}"}


_CATALOG = f"""catalog AS (
  SELECT *, {_num('lat')} AS lat_v, {_num('lon')} AS lon_v, {_num('range_m')} AS range_v
  FROM cell_catalog)"""

_CELLS = _CATALOG + """,
cells AS (
  SELECT line_id AS cell_seq, cell AS cell_id, lat_v AS lat, lon_v AS lon,
         range_v AS range_m, radio
  FROM catalog WHERE lat_v IS NOT NULL AND lon_v IS NOT NULL AND range_v IS NOT NULL)"""

_REGION = _CELLS + f""",
region AS (SELECT * FROM cells WHERE {_inside('lat', 'lon')}),
first_pos AS (
  SELECT cell_id, cell_seq, lat, lon, range_m, radio FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY cell_seq) AS rn FROM region)
  WHERE rn = 1)"""

_TRACE_TABLE = {"phone": "phone_trace", "taxi": "taxi_trace", "bus": "bus_trace",
                "truck": "truck_trace"}


def _checked(dataset: str) -> str:
    """Every trace row with day, sec and the reason it is rejected (or null)."""
    if dataset == "truck":
        tokens = f"regexp_split_to_array({_WS.format(x='stamp_text')}, '\\s+')"
        day = f"(CASE WHEN len({tokens}) = 2 THEN {tokens}[1] END)"
        time = f"(CASE WHEN len({tokens}) = 2 THEN {tokens}[2] END)"
        raw = "stamp_text"
    else:
        day, time, raw = "CAST(NULL AS VARCHAR)", "time_text", "time_text"
    return f"""(
  SELECT entity_id, {raw} AS raw_time, lat, lon, day, sec, sec // 3600 AS hour,
         CASE WHEN sec IS NULL THEN 'time'
              WHEN lat IS NULL OR NOT isfinite(lat) THEN 'lat'
              WHEN lon IS NULL OR NOT isfinite(lon) THEN 'lon' END AS reason
  FROM (SELECT *, {day} AS day, {_sec(time)} AS sec FROM {_TRACE_TABLE[dataset]}))"""


def _samples(dataset: str, hour: int | None) -> str:
    where = "" if hour is None else f" AND hour = {hour}"
    return f"""samples AS (
  SELECT entity_id, CAST(sec AS INTEGER) AS sec, CAST(hour AS INTEGER) AS hour, lat, lon, day
  FROM {_checked(dataset)} WHERE reason IS NULL{where})"""


def _chain(dataset: str = "phone", hour: int | None = 8, keys: str = "entity_id, sec") -> str:
    """WITH-list up to coverage, attachments, serving cells and handovers."""
    return f"""WITH {_REGION},
{_samples(dataset, hour)},
coverage AS (
  SELECT * FROM (
    SELECT s.entity_id, s.sec, s.hour, s.day, c.cell_id, c.cell_seq,
           {_dist('s.lat', 's.lon', 'c.lat', 'c.lon')} AS dist_m, c.range_m
    FROM samples s, region c)
  WHERE dist_m < range_m),
attach AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY dist_m, cell_seq) AS rank
    FROM coverage)
  WHERE rank <= {params.DEFAULT_K}),
serving AS (SELECT * FROM attach WHERE rank = 1),
hand AS (
  SELECT entity_id, day, sec, hour, from_cell, cell_id AS to_cell FROM (
    SELECT *, lag(cell_id) OVER (PARTITION BY {keys.replace(', sec', '')}, hour
                                 ORDER BY sec) AS from_cell
    FROM serving)
  WHERE from_cell IS NOT NULL AND from_cell <> cell_id),
hand_day AS (
  SELECT entity_id, sec, hour, from_cell, cell_id AS to_cell FROM (
    SELECT *, lag(cell_id) OVER (PARTITION BY entity_id ORDER BY sec) AS from_cell
    FROM serving)
  WHERE from_cell IS NOT NULL AND from_cell <> cell_id)"""


_USERS_ALL = _chain(hour=None) + """,
hourly_users AS (
  SELECT cell_id, CAST(hour AS INTEGER) AS hour, count(DISTINCT entity_id) AS users
  FROM attach GROUP BY cell_id, hour)"""

_HAND_ALL = _chain(hour=None) + """,
hourly_hand AS (
  SELECT from_cell AS cell_id, CAST(hour AS INTEGER) AS hour, count(*) AS handovers
  FROM hand GROUP BY from_cell, hour)"""


def _layer(src: str, value: str, size: str, color: str, alpha: float) -> str:
    xy = _xy("lat", "lon")
    return (f"SELECT cell_id AS id, lat, lon, {xy['x_px']} AS x_px, {xy['y_px']} AS y_px, "
            f"CAST({value} AS DOUBLE) AS value, CAST({size} AS DOUBLE) AS size, "
            f"'{color}' AS color, {alpha} AS alpha FROM {src}")


def _totals_layer(base: str, hourly: str, col: str, linear: bool) -> str:
    size = "total / 10.0 + 1" if linear else "floor(total * 10 / (SELECT max(total) FROM tot))"
    return base + f""",
tot AS (SELECT cell_id, CAST(sum({col}) AS BIGINT) AS total FROM {hourly}
        WHERE hour = 8 GROUP BY cell_id),
placed AS (SELECT t.cell_id, t.total, f.lat, f.lon FROM tot t JOIN first_pos f USING (cell_id))
""" + _layer("placed", "total", size, "purple", 0.5)


def _all_datasets(body: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({body(d)})" for d in params.DATASETS)


_CROSS_ALL = {d: _chain(d, None) for d in params.DATASETS}

CATALOG_CELLS_SQL = f"WITH {_CELLS} SELECT * FROM cells"
CATALOG_REJECTS_SQL = f"""WITH {_CATALOG}
SELECT line_id, src_file, cell,
       CASE WHEN lat_v IS NULL THEN 'lat' WHEN lon_v IS NULL THEN 'lon' ELSE 'range_m' END AS reason
FROM catalog WHERE lat_v IS NULL OR lon_v IS NULL OR range_v IS NULL"""
REGION_CELLS_SQL = f"WITH {_REGION} SELECT cell_seq, cell_id, lat, lon, range_m, radio FROM region"
CELL_FIRST_POSITION_SQL = f"WITH {_REGION} SELECT * FROM first_pos"
CATALOG_DUPLICATE_IDS_SQL = f"""WITH {_REGION}
SELECT cell_id, count(*) AS n_rows, list_sort(list(cell_seq)) AS seqs,
       count(DISTINCT (lat, lon)) AS n_positions
FROM region GROUP BY cell_id HAVING count(*) >= 2"""
CATALOG_GEOFENCE_TEXT_SQL = f"""SELECT line_id, cell, lat, lon FROM (
  SELECT line_id, cell, {_num('lat')} AS lat, {_num('lon')} AS lon FROM cell_catalog)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND {_inside('lat', 'lon')}"""
CELL_MAP_COORDINATES_SQL = f"WITH {_REGION} SELECT cell_seq, cell_id, " + ", ".join(
    f"{v} AS {k}" for k, v in _xy("lat", "lon").items()) + " FROM region"

READ_TRACE_SQL = f"WITH {_samples('phone', 8)} SELECT entity_id, sec, hour, lat, lon FROM samples"
READ_TRUCK_TRACE_SQL = (f"WITH {_samples('truck', None)} "
                        "SELECT entity_id, day, sec, hour, lat, lon FROM samples")
TRACE_REJECTS_SQL = (f"SELECT entity_id, raw_time, lat, lon, reason FROM {_checked('phone')} "
                     "WHERE reason IS NOT NULL")
INPUT_COUNTS_SQL = f"""WITH {_REGION}, {_samples('phone', 8)}
SELECT (SELECT count(*) FROM region) AS n_cells, (SELECT count(*) FROM samples) AS n_samples"""
SAMPLES_IN_REGION_SQL = (f"WITH {_samples('phone', 8)} SELECT entity_id, sec, hour, lat, lon "
                         f"FROM samples WHERE {_inside('lat', 'lon')}")
TRACE_QUALITY_SUMMARY_SQL = _all_datasets(lambda d: f"""
  SELECT '{d}' AS dataset, count(*) AS n_rows,
         count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason = 'time') AS bad_time,
         count(*) FILTER (WHERE reason = 'lat') AS bad_lat,
         count(*) FILTER (WHERE reason = 'lon') AS bad_lon,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_TRACE_TABLE[d]})) AS n_repeats,
         (SELECT count(*) FROM (
            SELECT entity_id, sec FROM (
              SELECT DISTINCT entity_id, sec, lat, lon FROM {_checked(d)} WHERE reason IS NULL)
            GROUP BY entity_id, sec HAVING count(*) >= 2)) AS n_conflicts
  FROM {_checked(d)}""")

SAMPLE_COVERAGE_SQL = _chain() + (
    " SELECT entity_id, sec, hour, cell_id, cell_seq, dist_m FROM coverage")
NEAREST_CELLS_SQL = _chain() + (
    " SELECT entity_id, sec, hour, CAST(rank AS INTEGER) AS rank, cell_id, cell_seq, dist_m"
    " FROM attach")
SERVING_CELL_SQL = _chain() + " SELECT entity_id, sec, hour, cell_id, cell_seq, dist_m FROM serving"
COVERAGE_GAPS_SQL = f"""WITH {_REGION}, {_samples('phone', 8)}
SELECT entity_id, sec, hour, lat, lon FROM samples s
WHERE NOT EXISTS (SELECT 1 FROM region c
                  WHERE {_dist('s.lat', 's.lon', 'c.lat', 'c.lon')} < c.range_m)"""
COVERAGE_RATIO_BY_HOUR_SQL = f"""WITH {_REGION}, {_samples('phone', None)},
flagged AS (
  SELECT hour, EXISTS (SELECT 1 FROM region c
                       WHERE {_dist('s.lat', 's.lon', 'c.lat', 'c.lon')} < c.range_m) AS covered
  FROM samples s)
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS n_samples,
       count(*) FILTER (WHERE covered) AS n_covered,
       count(*) FILTER (WHERE covered) / count(*) AS covered_share
FROM flagged GROUP BY hour"""
SAMPLE_COVERAGE_DEPTH_SQL = _chain() + """
SELECT s.entity_id, s.sec, s.hour, count(DISTINCT c.cell_seq) AS n_cells
FROM (SELECT DISTINCT entity_id, sec, hour FROM samples) s
LEFT JOIN coverage c USING (entity_id, sec) GROUP BY s.entity_id, s.sec, s.hour"""

CELL_HOURLY_USERS_SQL = _USERS_ALL + " SELECT * FROM hourly_users"
CELL_HOURLY_USER_IDS_SQL = _chain(hour=None) + """
SELECT cell_id, CAST(hour AS INTEGER) AS hour, list_sort(list(DISTINCT entity_id)) AS ids
FROM attach GROUP BY cell_id, hour"""
CELL_HOURLY_ATTACHMENTS_SQL = _chain(hour=None) + """
SELECT cell_id, CAST(hour AS INTEGER) AS hour, count(*) AS attachments
FROM attach GROUP BY cell_id, hour"""
CELL_HOURLY_VISITS_SQL = _chain(hour=None) + """
SELECT cell_id, CAST(hour AS INTEGER) AS hour,
       count(*) FILTER (WHERE prev IS NULL OR prev <> entity_id) AS visits
FROM (SELECT *, lag(entity_id) OVER (PARTITION BY cell_id, hour ORDER BY sec, entity_id) AS prev
      FROM attach)
GROUP BY cell_id, hour"""
CELL_USER_TOTALS_SQL = _chain(hour=8) + """,
u AS (SELECT cell_id, hour, count(DISTINCT entity_id) AS users FROM attach GROUP BY cell_id, hour)
SELECT cell_id, CAST(sum(users) AS BIGINT) AS total FROM u GROUP BY cell_id"""
CELL_HANDOVER_TOTALS_SQL = _chain(hour=8) + """
SELECT from_cell AS cell_id, count(*) AS total FROM hand GROUP BY from_cell"""
BUSIEST_CELL_BY_USERS_SQL = (f"SELECT * FROM ({CELL_USER_TOTALS_SQL}) "
                             "ORDER BY total DESC, cell_id LIMIT 1")
BUSIEST_CELL_BY_HANDOVERS_SQL = (f"SELECT * FROM ({CELL_HANDOVER_TOTALS_SQL}) "
                                 "ORDER BY total DESC, cell_id LIMIT 1")
CELL_USER_PROFILES_SQL = _USERS_ALL + """
SELECT cell_id, list_transform(range(24), lambda h: coalesce(
         list_filter(pairs, lambda p: p.k = h)[1].v, 0)) AS profile
FROM (SELECT cell_id, list(struct_pack(k := hour, v := users)) AS pairs
      FROM hourly_users GROUP BY cell_id)"""
CELL_HANDOVER_PROFILES_SQL = _HAND_ALL + """
SELECT cell_id, list_transform(range(24), lambda h: coalesce(
         list_filter(pairs, lambda p: p.k = h)[1].v, 0)) AS profile
FROM (SELECT cell_id, list(struct_pack(k := hour, v := handovers)) AS pairs
      FROM hourly_hand GROUP BY cell_id)"""
TOP_CELLS_PER_HOUR_SQL = _USERS_ALL + """
SELECT hour, CAST(rank AS INTEGER) AS rank, cell_id, users FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY users DESC, cell_id) AS rank
  FROM hourly_users)
WHERE rank <= 10"""
RADIO_HOURLY_USERS_SQL = _chain(hour=None) + """
SELECT f.radio, CAST(a.hour AS INTEGER) AS hour, count(DISTINCT a.entity_id) AS users
FROM attach a JOIN first_pos f USING (cell_id) GROUP BY f.radio, a.hour"""
CELL_HOURLY_LOAD_SQL = _chain(hour=None) + f""",
att AS (SELECT cell_id, hour, count(*) AS attachments, count(DISTINCT entity_id) AS users
        FROM attach GROUP BY cell_id, hour),
vis AS ({CELL_HOURLY_VISITS_SQL[CELL_HOURLY_VISITS_SQL.index('SELECT cell_id, CAST'):]}),
ho AS (SELECT from_cell AS cell_id, hour, count(*) AS handovers FROM hand GROUP BY from_cell, hour)
SELECT cell_id, CAST(hour AS INTEGER) AS hour, coalesce(attachments, 0) AS attachments,
       coalesce(visits, 0) AS visits, coalesce(users, 0) AS users,
       coalesce(handovers, 0) AS handovers
FROM att LEFT JOIN vis USING (cell_id, hour) FULL JOIN ho USING (cell_id, hour)"""
DATASET_CELL_HOURLY_USERS_SQL = _all_datasets(lambda d: _chain(d, None) + f"""
SELECT '{d}' AS dataset, cell_id, CAST(hour AS INTEGER) AS hour,
       count(DISTINCT entity_id) AS users
FROM attach GROUP BY cell_id, hour""")
HOURLY_ACTIVE_USERS_SQL = _all_datasets(lambda d: _chain(d, None) + f"""
SELECT '{d}' AS dataset, CAST(s.hour AS INTEGER) AS hour, s.entities,
       coalesce(a.attached, 0) AS attached
FROM (SELECT hour, count(DISTINCT entity_id) AS entities FROM samples GROUP BY hour) s
LEFT JOIN (SELECT hour, count(DISTINCT entity_id) AS attached FROM attach GROUP BY hour) a
USING (hour)""")

DETECT_HANDOVERS_SQL = _chain() + (
    " SELECT entity_id, sec, hour, from_cell, to_cell FROM hand")
HANDOVERS_CROSS_HOUR_SQL = _chain(hour=None) + (
    " SELECT entity_id, sec, hour, from_cell, to_cell FROM hand_day")
CELL_HOURLY_HANDOVERS_SQL = _HAND_ALL + " SELECT * FROM hourly_hand"
CELLS_LEFT_BY_HANDOVER_SQL = _chain() + """
SELECT * FROM first_pos WHERE cell_id IN (SELECT from_cell FROM hand)"""
HANDOVER_PAIRS_SQL = _chain(hour=None) + """
SELECT from_cell, to_cell, CAST(hour AS INTEGER) AS hour, count(*) AS n
FROM hand GROUP BY from_cell, to_cell, hour"""
HANDOVER_PING_PONG_SQL = _chain(hour=None) + """
SELECT from_cell, to_cell, hour, count(*) AS handovers, count(*) FILTER (WHERE back) AS ping_pongs
FROM (SELECT a.*, EXISTS (
        SELECT 1 FROM hand_day b
        WHERE b.entity_id = a.entity_id AND b.to_cell = a.from_cell AND b.sec <= a.sec + 300
          AND b.sec = (SELECT min(c.sec) FROM hand_day c
                       WHERE c.entity_id = a.entity_id AND c.sec > a.sec)) AS back
      FROM hand_day a)
GROUP BY from_cell, to_cell, hour HAVING count(*) FILTER (WHERE back) > 0"""
CELL_DWELL_TIMES_SQL = _chain(hour=None) + """,
runs AS (
  SELECT *, sum(new) OVER (PARTITION BY entity_id ORDER BY sec) AS run FROM (
    SELECT *, CAST(cell_id IS DISTINCT FROM lag(cell_id) OVER (PARTITION BY entity_id ORDER BY sec)
                   AS INTEGER) AS new FROM serving)),
stays AS (
  SELECT entity_id, run, cell_id, min(sec) AS first_sec, max(sec) AS last_sec
  FROM runs GROUP BY entity_id, run, cell_id),
timed AS (
  SELECT a.cell_id, coalesce(b.first_sec, a.last_sec) AS until, until - a.first_sec AS seconds,
         b.run IS NULL AS is_open
  FROM stays a LEFT JOIN stays b ON b.entity_id = a.entity_id AND b.run = a.run + 1)
SELECT cell_id, CAST(until // 3600 AS INTEGER) AS hour,
       count(*) FILTER (WHERE NOT is_open) AS stays, avg(seconds) FILTER (WHERE NOT is_open) AS mean_sec,
       median(seconds) FILTER (WHERE NOT is_open) AS median_sec,
       count(*) FILTER (WHERE is_open) AS open_stays, avg(seconds) FILTER (WHERE is_open) AS open_mean_sec
FROM timed GROUP BY cell_id, until // 3600"""
ENTITY_HOURLY_HANDOVERS_SQL = _chain(hour=None) + """
SELECT entity_id, CAST(hour AS INTEGER) AS hour, count(*) AS handovers,
       count(DISTINCT from_cell) AS cells_left
FROM hand GROUP BY entity_id, hour"""
CELL_HANDOVER_BALANCE_SQL = _chain(hour=None) + """,
o AS (SELECT from_cell AS cell_id, count(*) AS out_n FROM hand GROUP BY from_cell),
i AS (SELECT to_cell AS cell_id, count(*) AS in_n FROM hand GROUP BY to_cell)
SELECT cell_id, coalesce(in_n, 0) AS in_n, coalesce(out_n, 0) AS out_n,
       coalesce(in_n, 0) - coalesce(out_n, 0) AS net
FROM i FULL JOIN o USING (cell_id)"""
DATASET_CELL_HOURLY_HANDOVERS_SQL = _all_datasets(lambda d: _chain(d, None) + f"""
SELECT '{d}' AS dataset, from_cell AS cell_id, CAST(hour AS INTEGER) AS hour, count(*) AS handovers
FROM hand GROUP BY from_cell, hour""")
TRUCK_DAILY_HANDOVERS_SQL = _chain("truck", None, keys="entity_id, day, sec") + (
    " SELECT entity_id, day, sec, hour, from_cell, to_cell FROM hand")
TRUCK_DAILY_CELL_USERS_SQL = _chain("truck", None, keys="entity_id, day, sec") + """
SELECT day, cell_id, CAST(hour AS INTEGER) AS hour, count(DISTINCT entity_id) AS users
FROM attach GROUP BY day, cell_id, hour"""

CELLS_MAP_LAYER_SQL = f"WITH {_REGION} " + _layer("region", "range_m", "range_m / 200.0",
                                                   "red", 0.5)
HANDOVER_RANGES_MAP_LAYER_SQL = _chain() + """,
left_cells AS (SELECT * FROM first_pos WHERE cell_id IN (SELECT from_cell FROM hand))
""" + _layer("left_cells", "range_m", "range_m / 200.0", "dimgray", 0.5)
USERS_MAP_LAYER_SQL = _totals_layer(_USERS_ALL, "hourly_users", "users", linear=False)
USERS_MAP_LAYER_LINEAR_SQL = _totals_layer(_USERS_ALL, "hourly_users", "users", linear=True)
HANDOVERS_MAP_LAYER_SQL = _totals_layer(_HAND_ALL, "hourly_hand", "handovers", linear=False)
HANDOVERS_MAP_LAYER_LINEAR_SQL = _totals_layer(_HAND_ALL, "hourly_hand", "handovers", linear=True)
_POS_XY = _xy("lat", "lon")
POSITIONS_MAP_LAYER_SQL = f"""WITH {_samples('phone', 8)}
SELECT entity_id AS id, lat, lon, {_POS_XY['x_px']} AS x_px, {_POS_XY['y_px']} AS y_px,
       1.0 AS value, 2.0 AS size, 'purple' AS color, 0.5 AS alpha FROM samples"""
MAP_LAYER_SQL = (f"SELECT *, 'phone' AS dataset, 8 AS hour, CAST(NULL AS VARCHAR) AS radio, "
                 f"'users' AS metric FROM ({USERS_MAP_LAYER_SQL})")

STORED_CATALOG_SQL = """
SELECT line_id, src_file, radio, mcc, net, area, cell, unit, lon, lat, range_m, samples, changeable,
       created, updated, avg_signal
FROM cell_catalog
QUALIFY row_number() OVER (PARTITION BY radio, mcc, net, area, cell ORDER BY updated DESC, line_id DESC) = 1
"""

QUERIES: dict[str, str] = {
    "catalog_cells": CATALOG_CELLS_SQL,
    "catalog_rejects": CATALOG_REJECTS_SQL,
    "region_cells": REGION_CELLS_SQL,
    "cell_first_position": CELL_FIRST_POSITION_SQL,
    "catalog_duplicate_ids": CATALOG_DUPLICATE_IDS_SQL,
    "catalog_geofence_text": CATALOG_GEOFENCE_TEXT_SQL,
    "cell_extract_export": None,
    "cell_map_coordinates": CELL_MAP_COORDINATES_SQL,
    "read_trace": READ_TRACE_SQL,
    "read_truck_trace": READ_TRUCK_TRACE_SQL,
    "trace_rejects": TRACE_REJECTS_SQL,
    "trace_quality_summary": TRACE_QUALITY_SUMMARY_SQL,
    "input_counts": INPUT_COUNTS_SQL,
    "samples_in_region": SAMPLES_IN_REGION_SQL,
    "sample_coverage": SAMPLE_COVERAGE_SQL,
    "nearest_cells": NEAREST_CELLS_SQL,
    "serving_cell": SERVING_CELL_SQL,
    "coverage_gaps": COVERAGE_GAPS_SQL,
    "coverage_ratio_by_hour": COVERAGE_RATIO_BY_HOUR_SQL,
    "sample_coverage_depth": SAMPLE_COVERAGE_DEPTH_SQL,
    "cell_hourly_users": CELL_HOURLY_USERS_SQL,
    "cell_hourly_user_ids": CELL_HOURLY_USER_IDS_SQL,
    "cell_hourly_attachments": CELL_HOURLY_ATTACHMENTS_SQL,
    "cell_hourly_visits": CELL_HOURLY_VISITS_SQL,
    "cell_user_totals": CELL_USER_TOTALS_SQL,
    "cell_handover_totals": CELL_HANDOVER_TOTALS_SQL,
    "busiest_cell_by_users": BUSIEST_CELL_BY_USERS_SQL,
    "busiest_cell_by_handovers": BUSIEST_CELL_BY_HANDOVERS_SQL,
    "cell_user_profiles": CELL_USER_PROFILES_SQL,
    "cell_handover_profiles": CELL_HANDOVER_PROFILES_SQL,
    "top_cells_per_hour": TOP_CELLS_PER_HOUR_SQL,
    "radio_hourly_users": RADIO_HOURLY_USERS_SQL,
    "cell_hourly_load": CELL_HOURLY_LOAD_SQL,
    "dataset_cell_hourly_users": DATASET_CELL_HOURLY_USERS_SQL,
    "hourly_active_users": HOURLY_ACTIVE_USERS_SQL,
    "detect_handovers": DETECT_HANDOVERS_SQL,
    "handovers_cross_hour": HANDOVERS_CROSS_HOUR_SQL,
    "cell_hourly_handovers": CELL_HOURLY_HANDOVERS_SQL,
    "cells_left_by_handover": CELLS_LEFT_BY_HANDOVER_SQL,
    "handover_pairs": HANDOVER_PAIRS_SQL,
    "handover_ping_pong": HANDOVER_PING_PONG_SQL,
    "cell_dwell_times": CELL_DWELL_TIMES_SQL,
    "entity_hourly_handovers": ENTITY_HOURLY_HANDOVERS_SQL,
    "cell_handover_balance": CELL_HANDOVER_BALANCE_SQL,
    "dataset_cell_hourly_handovers": DATASET_CELL_HOURLY_HANDOVERS_SQL,
    "truck_daily_handovers": TRUCK_DAILY_HANDOVERS_SQL,
    "truck_daily_cell_users": TRUCK_DAILY_CELL_USERS_SQL,
    "cells_map_layer": CELLS_MAP_LAYER_SQL,
    "handover_ranges_map_layer": HANDOVER_RANGES_MAP_LAYER_SQL,
    "users_map_layer": USERS_MAP_LAYER_SQL,
    "users_map_layer_linear": USERS_MAP_LAYER_LINEAR_SQL,
    "handovers_map_layer": HANDOVERS_MAP_LAYER_SQL,
    "handovers_map_layer_linear": HANDOVERS_MAP_LAYER_LINEAR_SQL,
    "positions_map_layer": POSITIONS_MAP_LAYER_SQL,
    "map_layer": MAP_LAYER_SQL,
    "catalog_merge": STORED_CATALOG_SQL,
}
QUERIES = {k: v for k, v in QUERIES.items() if v is not None}
