"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over views named after the tables
(``fixes``, ``fixes_b``, ``zones``, ``intervals``, ``point_lines``). The tests
run them in DuckDB and compare with the Spark jobs. Containment here uses the
explicit crossing abscissa ``x1 + (y - y1) * (x2 - x1) / (y2 - y1)`` and plain
comparisons, independent of the Spark expression.
"""

from __future__ import annotations

# Distinct positions of a relation, then the zones containing each one.
# {positions} is a SELECT of (lon, lat) pairs.
_CONTAINMENT = """
zr AS (SELECT zone_id, unnest(rings) AS r FROM zones),
ze AS (
  SELECT zone_id, r[i].x AS x1, r[i].y AS y1,
         CASE WHEN i = len(r) THEN r[1].x ELSE r[i + 1].x END AS x2,
         CASE WHEN i = len(r) THEN r[1].y ELSE r[i + 1].y END AS y2
  FROM (SELECT zone_id, r, unnest(range(1, len(r) + 1)) AS i FROM zr)
  WHERE i < len(r) OR r[len(r)].x <> r[1].x OR r[len(r)].y <> r[1].y
),
zb AS (
  SELECT zone_id, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
         min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
  FROM ze GROUP BY zone_id
),
pos AS (
  SELECT DISTINCT lon, lat FROM ({positions}) WHERE isfinite(lon) AND isfinite(lat)
),
cand AS (
  SELECT p.lon, p.lat, zb.zone_id FROM pos p JOIN zb
    ON p.lon > zb.xmin AND p.lon < zb.xmax AND p.lat > zb.ymin AND p.lat < zb.ymax
),
tested AS (
  SELECT c.lon, c.lat, c.zone_id,
    sum(CASE WHEN (e.y1 > c.lat) <> (e.y2 > c.lat)
              AND c.lon < e.x1 + (c.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
             THEN 1 ELSE 0 END) AS crossings,
    max(CASE WHEN (e.x1 = c.lon AND e.y1 = c.lat)
              OR (e.y1 = e.y2 AND e.y1 = c.lat
                  AND c.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2))
              OR (e.y1 <> e.y2 AND c.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                  AND c.lon = e.x1 + (c.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))
             THEN 1 ELSE 0 END) AS on_edge
  FROM cand c JOIN ze e ON c.zone_id = e.zone_id
  GROUP BY c.lon, c.lat, c.zone_id
),
inside AS (SELECT lon, lat, zone_id FROM tested WHERE crossings % 2 = 1 AND on_edge = 0)
"""


def _with_containment(positions: str, *ctes: str) -> str:
    head = "WITH " + _CONTAINMENT.format(positions=positions).strip()
    extra = "".join(",\n" + c.strip() for c in ctes)
    return head + extra + "\n"


# Interval bounds as typed: trimmed, dash or slash style, UTC.
_TYPED_INTERVALS = """
typed AS (
  SELECT interval_id,
    CASE WHEN regexp_full_match(trim(time_start), '(\\d{4}-\\d{2}-\\d{2}|\\d{4}/\\d{2}/\\d{2}) \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(replace(trim(time_start), '/', '-'), '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN regexp_full_match(trim(time_end), '(\\d{4}-\\d{2}-\\d{2}|\\d{4}/\\d{2}/\\d{2}) \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(replace(trim(time_end), '/', '-'), '%Y-%m-%d %H:%M:%S') END AS e
  FROM intervals
),
iv AS (
  SELECT interval_id, timezone('UTC', s) AS time_start, timezone('UTC', e) AS time_end,
         coalesce(s IS NOT NULL AND e IS NOT NULL AND s <= e, false) AS usable
  FROM typed
)
"""

FIXES_IN_DEFAULT_RANGE = """
SELECT id, ts FROM fixes
WHERE ts BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-20 00:00:00+00'
"""

TYPED_INTERVALS = "WITH " + _TYPED_INTERVALS.strip() + "\nSELECT interval_id, time_start, time_end, usable FROM iv"

FIXES_IN_INTERVALS = (
    "WITH " + _TYPED_INTERVALS.strip() + """
SELECT iv.interval_id, f.id, f.ts FROM fixes f JOIN iv
  ON iv.usable AND f.ts BETWEEN iv.time_start AND iv.time_end
"""
)

FIX_COUNTS_PER_INTERVAL = (
    "WITH " + _TYPED_INTERVALS.strip() + """
SELECT iv.interval_id, count(f.ts) AS fixes, count(DISTINCT f.id) AS vehicles
FROM iv LEFT JOIN fixes f ON f.ts BETWEEN iv.time_start AND iv.time_end
WHERE iv.usable GROUP BY iv.interval_id
"""
)

_FIX_POSITIONS = "SELECT lon, lat FROM fixes"

FIXES_IN_ZONES = _with_containment(_FIX_POSITIONS) + """
SELECT f.id, f.ts, i.zone_id, z.metadata
FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat JOIN zones z ON z.zone_id = i.zone_id
"""

FIXES_IN_ZONES_DEFAULT_RANGE = _with_containment(_FIX_POSITIONS) + """
SELECT f.id, f.ts, i.zone_id, z.metadata
FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat JOIN zones z ON z.zone_id = i.zone_id
WHERE f.ts BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-20 00:00:00+00'
"""

FIX_ZONE_IDS = _with_containment(_FIX_POSITIONS) + """
SELECT f.id, f.ts, i.zone_id FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat
"""

FIRST_LOCATED_ROWS = _with_containment(_FIX_POSITIONS) + """
SELECT f.id, f.ts, i.zone_id FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat
WHERE f.id IS NOT NULL AND f.ts IS NOT NULL
ORDER BY f.id, f.ts, i.zone_id LIMIT 20
"""

FIX_ZONE_NAMES = _with_containment(_FIX_POSITIONS) + """
SELECT f.id, f.ts, i.zone_id, trim(z.metadata['name'], ' \t\n\r') AS neighborhood
FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat JOIN zones z ON z.zone_id = i.zone_id
"""

ZONES_PER_FIX = _with_containment(
    _FIX_POSITIONS, "cnt AS (SELECT lon, lat, count(*) AS n FROM inside GROUP BY lon, lat)"
) + """
SELECT f.id, f.ts, f.lon, f.lat, CAST(coalesce(c.n, 0) AS INTEGER) AS zones
FROM fixes f LEFT JOIN cnt c ON f.lon = c.lon AND f.lat = c.lat
"""

FIXES_IN_NO_ZONE = _with_containment(
    _FIX_POSITIONS, "hit AS (SELECT DISTINCT lon, lat FROM inside)"
) + """
SELECT f.id, f.ts, f.lon, f.lat FROM fixes f
WHERE isfinite(f.lon) AND isfinite(f.lat)
  AND NOT EXISTS (SELECT 1 FROM hit h WHERE h.lon = f.lon AND h.lat = f.lat)
"""

FIXES_IN_SEVERAL_ZONES = _with_containment(
    _FIX_POSITIONS,
    "ids AS (SELECT lon, lat, list(zone_id ORDER BY zone_id) AS zone_ids FROM inside GROUP BY lon, lat HAVING count(*) >= 2)",
) + """
SELECT f.id, f.ts, f.lon, f.lat, ids.zone_ids FROM fixes f JOIN ids ON f.lon = ids.lon AND f.lat = ids.lat
"""

FIXES_B_IN_ZONES = _with_containment("SELECT lon, lat FROM fixes_b") + """
SELECT b.id, b.ts, i.zone_id FROM fixes_b b JOIN inside i ON b.lon = i.lon AND b.lat = i.lat
"""

FIX_COUNTS_PER_ZONE = _with_containment(_FIX_POSITIONS) + """
SELECT z.zone_id, count(f.lon) AS fixes, count(DISTINCT f.id) AS vehicles
FROM zones z LEFT JOIN inside i ON i.zone_id = z.zone_id
LEFT JOIN fixes f ON f.lon = i.lon AND f.lat = i.lat
GROUP BY z.zone_id
"""

ZONE_VISITS_PER_VEHICLE = _with_containment(_FIX_POSITIONS) + """
SELECT f.id, i.zone_id, count(*) AS fixes, min(f.ts) AS first_ts, max(f.ts) AS last_ts
FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat
WHERE f.id IS NOT NULL GROUP BY f.id, i.zone_id
"""

HOURLY_ZONE_COUNTS = _with_containment(_FIX_POSITIONS) + """
SELECT i.zone_id, timezone('UTC', date_trunc('hour', timezone('UTC', f.ts))) AS hour,
       count(*) AS fixes, count(DISTINCT f.id) AS vehicles
FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat
WHERE f.ts IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_ZONES_PER_INTERVAL = _with_containment(_FIX_POSITIONS, _TYPED_INTERVALS) + """
, counted AS (
  SELECT iv.interval_id, i.zone_id, count(*) AS fixes
  FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat
  JOIN iv ON iv.usable AND f.ts BETWEEN iv.time_start AND iv.time_end
  GROUP BY iv.interval_id, i.zone_id
), ranked AS (
  SELECT interval_id, CAST(row_number() OVER (PARTITION BY interval_id ORDER BY fixes DESC, zone_id) AS INTEGER) AS rank,
         zone_id, fixes FROM counted
)
SELECT interval_id, rank, zone_id, fixes FROM ranked WHERE rank <= 3
"""

ZONE_LAYER_SUMMARY = """
SELECT zone_id, layer, CAST(len(rings) AS INTEGER) AS rings,
  CAST(list_sum([len(r) FOR r IN rings]) AS INTEGER) AS vertices,
  list_min([list_min([p.x FOR p IN r]) FOR r IN rings]) AS xmin,
  list_min([list_min([p.y FOR p IN r]) FOR r IN rings]) AS ymin,
  list_max([list_max([p.x FOR p IN r]) FOR r IN rings]) AS xmax,
  list_max([list_max([p.y FOR p IN r]) FOR r IN rings]) AS ymax,
  trim(metadata['name'], ' \t\n\r') AS name,
  coalesce(list_bool_and([len(r) >= 4 AND r[len(r)].x = r[1].x AND r[len(r)].y = r[1].y FOR r IN rings]), false) AS closed
FROM zones
"""

_ZONE_SETS = """
sets AS (
  SELECT f.id, f.ts, list(DISTINCT i.zone_id ORDER BY i.zone_id) FILTER (WHERE i.zone_id IS NOT NULL) AS zset
  FROM fixes f LEFT JOIN inside i ON f.lon = i.lon AND f.lat = i.lat
  WHERE f.id IS NOT NULL AND f.ts IS NOT NULL GROUP BY f.id, f.ts
),
seq AS (
  SELECT id, ts, coalesce(zset, []) AS zset,
    lag(coalesce(zset, [])) OVER (PARTITION BY id ORDER BY ts) AS prev_set,
    lead(coalesce(zset, [])) OVER (PARTITION BY id ORDER BY ts) AS next_set,
    lag(ts) OVER (PARTITION BY id ORDER BY ts) AS prev_ts,
    row_number() OVER (PARTITION BY id ORDER BY ts) AS idx
  FROM sets
)
"""

ZONE_ENTRIES = _with_containment(_FIX_POSITIONS, _ZONE_SETS) + """
SELECT id, z AS zone_id, ts AS entry_ts
FROM (SELECT id, ts, unnest(list_filter(zset, lambda x: prev_set IS NULL OR NOT list_contains(prev_set, x))) AS z FROM seq)
"""

ZONE_TRANSITION_COUNTS = _with_containment(_FIX_POSITIONS, _ZONE_SETS) + """
, moves AS (
  SELECT list_filter(prev_set, lambda x: NOT list_contains(zset, x)) AS lft,
         list_filter(zset, lambda x: NOT list_contains(prev_set, x)) AS ent
  FROM seq WHERE prev_set IS NOT NULL
)
SELECT f AS from_zone, t AS to_zone, count(*) AS transitions
FROM (SELECT unnest(lft) AS f, ent FROM moves) a, (SELECT unnest(ent) AS t) b
GROUP BY 1, 2
"""

ZONE_DWELLS = _with_containment(_FIX_POSITIONS, _ZONE_SETS) + """
, member AS (SELECT id, ts, idx, unnest(zset) AS zone_id FROM seq),
runs AS (SELECT id, zone_id, ts, idx, idx - row_number() OVER (PARTITION BY id, zone_id ORDER BY idx) AS grp FROM member)
SELECT id, zone_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS instants
FROM runs GROUP BY id, zone_id, grp
"""

CO_PRESENT_VEHICLES = _with_containment(_FIX_POSITIONS) + """
, pres AS (
  SELECT DISTINCT i.zone_id, f.ts, f.id FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat
  WHERE f.id IS NOT NULL AND f.ts IS NOT NULL AND f.id <> 0
)
SELECT a.id AS id_a, b.id AS id_b, a.zone_id, count(*) AS instants
FROM pres a JOIN pres b ON a.zone_id = b.zone_id AND a.ts = b.ts AND a.id < b.id
GROUP BY 1, 2, 3
"""

COLOCATED_PAIRS_IN_ZONE = _with_containment("SELECT lon, lat FROM fixes_b") + """
SELECT a.id, a.ts, i.zone_id FROM fixes a JOIN fixes_b b ON a.id = b.id AND a.ts = b.ts
JOIN inside i ON b.lon = i.lon AND b.lat = i.lat
"""

ZONE_DISAGREEMENT = _with_containment(
    "SELECT lon, lat FROM fixes UNION ALL SELECT lon, lat FROM fixes_b",
    "zs AS (SELECT lon, lat, list(zone_id ORDER BY zone_id) AS ids FROM inside GROUP BY lon, lat)",
) + """
SELECT a.id, a.ts, coalesce(za.ids, []) AS a_zones, coalesce(zb2.ids, []) AS b_zones
FROM fixes a JOIN fixes_b b ON a.id = b.id AND a.ts = b.ts
LEFT JOIN zs za ON a.lon = za.lon AND a.lat = za.lat
LEFT JOIN zs zb2 ON b.lon = zb2.lon AND b.lat = zb2.lat
WHERE coalesce(za.ids, []) <> coalesce(zb2.ids, [])
"""

PAIRS_IN_DEFAULT_RANGE = """
SELECT a.id, a.ts, b.id AS right_id, b.lon, b.lat FROM fixes a JOIN fixes_b b ON a.id = b.id AND a.ts = b.ts
WHERE a.ts BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-20 00:00:00+00'
"""

# The last term keeps null and NaN, which least and greatest skip.
_HAVERSINE = """2 * 6371008.8 * asin(sqrt(least(greatest(
  pow(sin(radians({lat2} - {lat1}) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2), 0), 1)))
  + 0 * ({lon1} + {lat1} + {lon2} + {lat2})"""

PAIR_OFFSETS = f"""
SELECT a.id, a.ts, a.lon AS a_lon, a.lat AS a_lat, b.lon AS b_lon, b.lat AS b_lat,
  {_HAVERSINE.format(lon1='a.lon', lat1='a.lat', lon2='b.lon', lat2='b.lat')} AS metres
FROM fixes a JOIN fixes_b b ON a.id = b.id AND a.ts = b.ts
"""

UNMATCHED_A = """
SELECT a.id, a.ts, a.lon, a.lat FROM fixes a
WHERE NOT EXISTS (SELECT 1 FROM fixes_b b WHERE b.id = a.id AND b.ts = a.ts)
"""

UNMATCHED_B = """
SELECT b.id, b.ts, b.lon, b.lat FROM fixes_b b
WHERE NOT EXISTS (SELECT 1 FROM fixes a WHERE a.id = b.id AND a.ts = b.ts)
"""

MATCH_RATE = """
WITH k AS (SELECT DISTINCT id, ts FROM fixes_b WHERE id IS NOT NULL AND ts IS NOT NULL)
SELECT a.id, count(*) AS a_rows, count(k.id) AS matched_rows, count(k.id) / count(*) AS rate
FROM fixes a LEFT JOIN k ON a.id = k.id AND a.ts = k.ts
WHERE a.id IS NOT NULL GROUP BY a.id
"""

PAIRS_WITHIN_ONE_SECOND = """
SELECT a.id, a.ts, b.ts AS right_ts, b.lon, b.lat FROM fixes a JOIN fixes_b b
  ON a.id = b.id AND b.ts BETWEEN a.ts - INTERVAL 1 SECOND AND a.ts + INTERVAL 1 SECOND
"""

VEHICLE_EXTENT = """
WITH v AS (
  SELECT *, isfinite(lon) AND isfinite(lat) AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
            AND NOT (lon = 0 AND lat = 0) AS ok FROM fixes)
SELECT id, count(*) AS rows, count(DISTINCT ts) AS instants, min(ts) AS first_ts, max(ts) AS last_ts,
  min(lon) FILTER (WHERE ok) AS min_lon, min(lat) FILTER (WHERE ok) AS min_lat,
  max(lon) FILTER (WHERE ok) AS max_lon, max(lat) FILTER (WHERE ok) AS max_lat
FROM v WHERE id IS NOT NULL GROUP BY id
"""

TRACKING_GAPS = """
WITH i AS (SELECT DISTINCT id, ts FROM fixes WHERE id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT id, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS gap_start, ts AS gap_end FROM i)
SELECT id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds
FROM s WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 300
"""

_USABLE_INSTANTS = """
ok AS (
  SELECT id, ts, lon, lat FROM fixes
  WHERE id IS NOT NULL AND ts IS NOT NULL AND isfinite(lon) AND isfinite(lat)
    AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
),
u AS (SELECT id, ts, min(lon) AS lon, min(lat) AS lat FROM ok GROUP BY id, ts HAVING count(DISTINCT (lon, lat)) = 1),
st AS (
  SELECT id, ts, lon, lat, lag(ts) OVER w AS pts, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
  FROM u WINDOW w AS (PARTITION BY id ORDER BY ts)
)
"""

IMPLAUSIBLE_JUMPS = "WITH " + _USABLE_INSTANTS.strip() + f"""
, d AS (
  SELECT id, pts AS from_ts, ts AS to_ts,
    {_HAVERSINE.format(lon1='plon', lat1='plat', lon2='lon', lat2='lat')} AS metres,
    (epoch_us(ts) - epoch_us(pts)) / 1e6 AS secs
  FROM st WHERE pts IS NOT NULL
)
SELECT id, from_ts, to_ts, metres, metres / secs AS speed FROM d WHERE metres / secs > 70
"""

DAILY_DISTANCE = "WITH " + _USABLE_INSTANTS.strip() + f"""
, d AS (
  SELECT id, CAST(timezone('UTC', ts) AS DATE) AS day,
    CASE WHEN pts IS NOT NULL AND CAST(timezone('UTC', pts) AS DATE) = CAST(timezone('UTC', ts) AS DATE)
         THEN {_HAVERSINE.format(lon1='plon', lat1='plat', lon2='lon', lat2='lat')} ELSE 0 END AS m
  FROM st
)
SELECT id, day, count(*) AS instants, sum(m) AS metres FROM d GROUP BY id, day
"""

TRAJECTORY_PATHS = """
WITH ok AS (
  SELECT DISTINCT id, CAST(timezone('UTC', ts) AS DATE) AS day, ts, lon AS x, lat AS y FROM fixes
  WHERE id IS NOT NULL AND ts IS NOT NULL AND isfinite(lon) AND isfinite(lat)
    AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
)
SELECT id, day, CAST(count(*) AS INTEGER) AS points,
  list({'ts': ts, 'x': x, 'y': y} ORDER BY ts, x, y) AS path
FROM ok GROUP BY id, day
"""

CONFLICTING_FIXES = """
SELECT id, ts, count(*) AS rows,
  count(DISTINCT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN (lon, lat) END) AS positions
FROM fixes WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id, ts
HAVING count(DISTINCT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN (lon, lat) END) >= 2
"""

DISTINCT_FIXES = "SELECT DISTINCT id, ts, lon, lat FROM fixes"

VALIDATED_FIXES = """
SELECT id, ts, lon, lat,
  CASE WHEN id IS NULL OR ts IS NULL OR lon IS NULL OR lat IS NULL THEN 'missing'
       WHEN NOT isfinite(lon) OR NOT isfinite(lat) THEN 'not_finite'
       WHEN lon NOT BETWEEN -180 AND 180 OR lat NOT BETWEEN -90 AND 90 THEN 'out_of_range'
       WHEN lon = 0 AND lat = 0 THEN 'no_fix' END AS reason
FROM fixes
"""

ALL_FIXES = "SELECT id, ts, lon, lat FROM fixes"

ROWS_PER_DAY = "SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rows FROM fixes GROUP BY 1"

# Point text: layout by first path segment, final CR dropped, fields trimmed.
_POINT_FIELDS = r"""
raw AS (
  SELECT path, line_no, line, split_part(path, '/', 1) AS layout,
         regexp_replace(line, '\r$', '') AS body FROM point_lines
),
f AS (
  SELECT *, string_split(body, CASE layout WHEN 'lonlat' THEN ';' ELSE ',' END) AS parts FROM raw
  WHERE layout IN ('lonlat', 'latlon')
),
p AS (
  SELECT path, line_no, line, layout, len(parts) AS n,
    trim(parts[1], ' \t\n\r') AS f1, trim(parts[2], ' \t\n\r') AS f2,
    trim(parts[3], ' \t\n\r') AS f3, trim(parts[4], ' \t\n\r') AS f4
  FROM f
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(f2, '(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}) \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
      THEN timezone('UTC', try_strptime(replace(substr(f2, 1, 19), '/', '-'), '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(CASE WHEN length(f2) > 20 THEN rpad(substr(f2, 21, 6), 6, '0') ELSE '0' END AS BIGINT)))
    END AS ts,
    CASE WHEN regexp_full_match(f3, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(f3 AS DOUBLE) END AS v3,
    CASE WHEN regexp_full_match(f4, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(f4 AS DOUBLE) END AS v4,
    CASE WHEN regexp_full_match(f1, '[+-]?\d+') THEN TRY_CAST(f1 AS BIGINT) END AS int_id
  FROM p
),
pt AS (
  SELECT path, line_no, line, layout, f1 AS id_text, f2 AS ts_text, int_id, ts,
    CASE layout WHEN 'lonlat' THEN v3 ELSE v4 END AS lon,
    CASE layout WHEN 'lonlat' THEN v4 ELSE v3 END AS lat,
    coalesce(n >= 4 AND ts IS NOT NULL AND isfinite(v3) AND isfinite(v4), false) AS parsed
  FROM t
)
"""

POINT_LINES_TYPED = "WITH " + _POINT_FIELDS.strip() + """
SELECT path, line_no, int_id AS id, ts, lon, lat FROM pt WHERE parsed AND int_id IS NOT NULL
"""

POINT_LINES_REJECTED = "WITH " + _POINT_FIELDS.strip() + """
SELECT l.path, l.line_no, l.line FROM point_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM pt WHERE pt.path = l.path AND pt.line_no = l.line_no AND pt.parsed AND pt.int_id IS NOT NULL)
"""

POINTS_LONLAT = "WITH " + _POINT_FIELDS.strip() + """
SELECT path, line_no, id_text AS id, ts, {'x': lon, 'y': lat} AS point FROM pt WHERE parsed AND layout = 'lonlat'
"""

POINTS_LATLON = "WITH " + _POINT_FIELDS.strip() + """
SELECT path, line_no, int_id AS id, ts, {'x': lon, 'y': lat} AS point FROM pt
WHERE parsed AND int_id IS NOT NULL AND layout = 'latlon'
"""

POINT_TEXT_PAIRS = "WITH " + _POINT_FIELDS.strip() + """
SELECT a.id_text AS id, {'x': a.lon, 'y': a.lat} AS point, b.id_text AS right_id, {'x': b.lon, 'y': b.lat} AS right_point
FROM pt a JOIN pt b ON a.id_text = b.id_text AND a.ts_text = b.ts_text
WHERE a.parsed AND b.parsed AND a.layout = 'lonlat' AND b.layout = 'latlon'
"""



def _points_in_zones(layout: str, id_column: str) -> str:
    positions = f" SELECT lon, lat FROM pt WHERE parsed AND layout = '{layout}'"
    return _with_containment(
        "SELECT lon, lat FROM (WITH " + _POINT_FIELDS.strip() + positions + ")", _POINT_FIELDS.strip()
    ) + f"""
SELECT pt.{id_column} AS id, pt.ts, i.zone_id, z.metadata
FROM pt JOIN inside i ON pt.lon = i.lon AND pt.lat = i.lat JOIN zones z ON z.zone_id = i.zone_id
WHERE pt.parsed AND pt.{id_column} IS NOT NULL AND pt.layout = '{layout}'
"""


LONLAT_POINTS_IN_ZONES = _points_in_zones("lonlat", "id_text")
LATLON_POINTS_IN_ZONES = _points_in_zones("latlon", "int_id")

LONLAT_POINTS_IN_ZONES_DEFAULT_RANGE = LONLAT_POINTS_IN_ZONES + """
  AND pt.ts BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-20 00:00:00+00'
"""

PAIRS_ON_ID_AND_TIME = """
SELECT a.id, a.ts, b.id AS right_id, b.lon, b.lat FROM fixes a JOIN fixes_b b ON a.id = b.id AND a.ts = b.ts
"""

_VALID = """isfinite({0}.lon) AND isfinite({0}.lat) AND {0}.lon BETWEEN -180 AND 180 AND {0}.lat BETWEEN -90 AND 90
  AND NOT ({0}.lon = 0 AND {0}.lat = 0)"""

OBJECTS_NEAR_UNLABELLED_FIXES = f"""
WITH found AS (
  SELECT b.ts, b.lon, b.lat, a.id,
    {_HAVERSINE.format(lon1='a.lon', lat1='a.lat', lon2='b.lon', lat2='b.lat')} AS m
  FROM (SELECT DISTINCT ts, lon, lat FROM fixes_b WHERE id IS NULL) b
  JOIN fixes a ON a.ts BETWEEN b.ts - INTERVAL 1 SECOND AND b.ts + INTERVAL 1 SECOND
  WHERE a.id IS NOT NULL AND {_VALID.format('a')} AND {_VALID.format('b')}
), least_m AS (SELECT ts, lon, lat, id, min(m) AS m FROM found WHERE m <= 50 GROUP BY ALL)
SELECT b.ts, b.lon, b.lat, f.id AS candidate_id, f.m AS metres
FROM fixes_b b LEFT JOIN least_m f ON f.ts = b.ts AND f.lon = b.lon AND f.lat = b.lat
WHERE b.id IS NULL
"""

TRIPS_BETWEEN_SILENCES = _with_containment(
    _FIX_POSITIONS,
    _USABLE_INSTANTS,
    f"""
runs AS (
  SELECT id, ts, lon, lat, pts IS NOT NULL AND ts <= pts + INTERVAL 300 SECOND AS goes_on,
    {_HAVERSINE.format(lon1='plon', lat1='plat', lon2='lon', lat2='lat')} AS m
  FROM st
)""",
    """
numbered AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY id ORDER BY ts) AS trip FROM runs)""",
    """
zs AS (SELECT lon, lat, list(zone_id ORDER BY zone_id) AS ids FROM inside GROUP BY lon, lat)""",
    """
trips AS (
  SELECT id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS instants, sum(CASE WHEN goes_on THEN m ELSE 0 END) AS metres,
    arg_min(lon, ts) AS x1, arg_min(lat, ts) AS y1, arg_max(lon, ts) AS x2, arg_max(lat, ts) AS y2
  FROM numbered GROUP BY id, trip
)""",
) + """
SELECT id, start_ts, end_ts, instants, metres, coalesce(a.ids, []) AS from_zones, coalesce(b.ids, []) AS to_zones
FROM trips LEFT JOIN zs a ON a.lon = x1 AND a.lat = y1 LEFT JOIN zs b ON b.lon = x2 AND b.lat = y2
"""

_DEGREE_M = "(6371008.8 * pi() / 180)"

# Per position in no zone: the distance to every edge of every zone. Zones at the
# least distance are listed, as any of them may be named.
CLOSEST_ZONES = _with_containment(
    _FIX_POSITIONS,
    f"""
outside AS (
  SELECT DISTINCT lon, lat, cos(radians(lat)) * {_DEGREE_M} AS kx, {_DEGREE_M} AS ky FROM fixes
  WHERE {_VALID.format("fixes")} AND NOT EXISTS (SELECT 1 FROM inside i WHERE i.lon = fixes.lon AND i.lat = fixes.lat)
)""",
    """
flat AS (
  SELECT lon, lat, zone_id, (x1 - lon) * kx AS ax, (y1 - lat) * ky AS ay, (x2 - x1) * kx AS dx, (y2 - y1) * ky AS dy
  FROM outside CROSS JOIN ze WHERE x1 <> x2 OR y1 <> y2
)""",
    """
along AS (SELECT *, least(greatest(-(ax * dx + ay * dy) / (dx * dx + dy * dy), 0), 1) AS t FROM flat)""",
    """
away AS (
  SELECT lon, lat, zone_id, min(sqrt((ax + t * dx) ** 2 + (ay + t * dy) ** 2)) AS metres FROM along GROUP BY ALL
)""",
    """
least_away AS (SELECT lon, lat, min(metres) AS metres FROM away GROUP BY ALL)""",
) + """
SELECT f.id, f.ts, f.lon, f.lat, any_value(l.metres) AS metres, list(DISTINCT a.zone_id) AS zones
FROM (SELECT row_number() OVER () AS r, * FROM fixes) f
JOIN least_away l ON f.lon = l.lon AND f.lat = l.lat
JOIN away a ON a.lon = l.lon AND a.lat = l.lat AND a.metres <= l.metres + 1e-6
GROUP BY f.r, f.id, f.ts, f.lon, f.lat
"""

LAST_SEEN_BY_B = f"""
WITH b AS (
  SELECT id, ts, min(lon) AS lon, min(lat) AS lat FROM fixes_b
  WHERE id IS NOT NULL AND ts IS NOT NULL AND {_VALID.format("fixes_b")}
  GROUP BY id, ts HAVING min(lon) = max(lon) AND min(lat) = max(lat)
),
spans AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM b)
SELECT f.id, f.ts, f.lon, f.lat, s.ts AS b_ts, s.lon AS b_lon, s.lat AS b_lat
FROM fixes f LEFT JOIN spans s ON f.id = s.id AND f.ts >= s.ts AND (s.until IS NULL OR f.ts < s.until)
"""

_USABLE = """SELECT id, ts, min(lon) AS lon, min(lat) AS lat FROM {0}
  WHERE id IS NOT NULL AND ts IS NOT NULL AND """ + _VALID + """
  GROUP BY id, ts HAVING min(lon) = max(lon) AND min(lat) = max(lat)"""

FUSED_TRACKS = f"""
WITH a AS ({_USABLE.format("fixes")}),
b AS ({_USABLE.format("fixes_b")}),
tried AS (SELECT id, d FROM (SELECT DISTINCT id FROM b), (SELECT unnest(range(-5, 6)) AS d)),
points AS (
  SELECT b.id, d, greatest(0, 100 - {_HAVERSINE.format(lon1='a.lon', lat1='a.lat', lon2='b.lon', lat2='b.lat')}) AS p
  FROM b JOIN (SELECT unnest(range(-5, 6)) AS d) ON true JOIN a ON a.id = b.id AND a.ts = b.ts - to_seconds(d)
),
scores AS (
  SELECT t.id, t.d, coalesce(sum(p), 0) AS score FROM tried t LEFT JOIN points p ON t.id = p.id AND t.d = p.d GROUP BY ALL
),
offsets AS (
  SELECT id, d FROM (SELECT *, max(score) OVER (PARTITION BY id) AS best FROM scores) WHERE score >= best - 0.001
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(d), d) = 1
),
moved AS (SELECT b.id, b.ts - to_seconds(o.d) AS ts, lon, lat FROM b JOIN offsets o ON b.id = o.id)
SELECT u.id, u.ts, u.lon, u.lat, u.source, CAST(o.d AS INTEGER) AS offset_seconds
FROM (
  SELECT coalesce(a.id, m.id) AS id, coalesce(a.ts, m.ts) AS ts, coalesce(m.lon, a.lon) AS lon, coalesce(m.lat, a.lat) AS lat,
    CASE WHEN a.id IS NULL THEN 'b' WHEN m.id IS NULL THEN 'a' ELSE 'both' END AS source
  FROM a FULL JOIN moved m ON a.id = m.id AND a.ts = m.ts
) u LEFT JOIN offsets o ON u.id = o.id
"""

CLOSEST_OBJECTS = f"""
WITH u AS (SELECT * FROM ({_USABLE.format("fixes")}) WHERE id <> 0),
spans AS (
  SELECT *, least(ts + INTERVAL 300 SECOND + INTERVAL 1 MICROSECOND, lead(ts) OVER (PARTITION BY id ORDER BY ts)) AS until
  FROM u
),
pairs AS (
  SELECT u.id, u.ts, s.id AS other_id,
    {_HAVERSINE.format(lon1='u.lon', lat1='u.lat', lon2='s.lon', lat2='s.lat')} AS metres
  FROM u JOIN spans s ON u.ts >= s.ts AND u.ts < s.until AND u.id <> s.id
)
SELECT id, ts, row_number() OVER (PARTITION BY id, ts ORDER BY metres, other_id) AS rank, other_id, metres
FROM pairs QUALIFY rank <= 3
"""

FIXES_IN_DEFAULT_BOX = """
SELECT id, ts, lon, lat FROM fixes
WHERE lon BETWEEN 116.3 AND 116.4 AND lat BETWEEN 39.85 AND 39.95
  AND ts BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-12 00:00:00+00'
"""

PEAK_OCCUPANCY = _with_containment(
    _FIX_POSITIONS,
    """
instants AS (
  SELECT id, ts, lag(ts) OVER w AS before, lead(ts) OVER w AS after
  FROM (SELECT DISTINCT id, ts FROM fixes WHERE id <> 0 AND ts IS NOT NULL) WINDOW w AS (PARTITION BY id ORDER BY ts)
)""",
    """
there AS (
  SELECT DISTINCT f.id, f.ts, i.zone_id FROM fixes f JOIN inside i ON f.lon = i.lon AND f.lat = i.lat
  WHERE f.id <> 0 AND f.ts IS NOT NULL
)""",
    """
steps AS (
  SELECT t.zone_id, t.ts,
    (p.id IS NULL OR epoch_us(t.ts) - epoch_us(n.before) > 300000000)::INT AS came,
    (q.id IS NULL OR epoch_us(n.after) - epoch_us(t.ts) > 300000000)::INT AS gone
  FROM there t JOIN instants n ON t.id = n.id AND t.ts = n.ts
  LEFT JOIN there p ON p.id = t.id AND p.zone_id = t.zone_id AND p.ts = n.before
  LEFT JOIN there q ON q.id = t.id AND q.zone_id = t.zone_id AND q.ts = n.after
)""",
    """
moments AS (SELECT zone_id, ts, sum(came) AS came, sum(gone) AS gone FROM steps GROUP BY ALL)""",
    """
counts AS (
  SELECT zone_id, ts, gone + sum(came - gone) OVER (PARTITION BY zone_id ORDER BY ts) AS vehicles FROM moments
)""",
) + """
SELECT zone_id, CAST(vehicles AS BIGINT) AS vehicles, ts AS peak_ts FROM counts
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY vehicles DESC, ts) = 1 AND vehicles > 0
"""
