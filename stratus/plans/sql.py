"""The jobs' results stated in DuckDB SQL over the raw tables.

Each constant computes one job's result from views named after the raw
tables (``sites``, ``readings``, ``sheet_lines``, ``feed_messages``,
``boundaries``).  They are written independently of the Spark code (for
example the containment test divides where Spark compares cross products)
and the tests run them in DuckDB and compare with the jobs.
"""

from __future__ import annotations

# White space stripped from raw cells: space, tab, line feed, carriage return.
_WS = "(' ' || chr(9) || chr(10) || chr(13))"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_PLAIN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
_TS = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

# --------------------------------------------------------------------------
# shared common table expressions
# --------------------------------------------------------------------------

JUDGED_READINGS = f"""
dedup AS (SELECT DISTINCT reading_id, feed, city, datetime, value, received_at FROM readings),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(datetime, {_TS})
         THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
    trim(value, {_WS}) AS t
  FROM dedup),
numbered AS (
  SELECT *, CASE WHEN regexp_full_match(t, {_DECIMAL}) THEN TRY_CAST(t AS DOUBLE) END AS num
  FROM parsed),
repaired AS (
  SELECT *,
    CASE WHEN feed = 'temperature' AND num >= 1000 AND num < 10000 THEN num / 10
         WHEN feed = 'temperature' AND num >= 10000 AND num < 100000 THEN num / 100
         WHEN feed = 'temperature' AND num >= 100000 AND num < 1000000 THEN num / 1000
         WHEN feed = 'temperature' AND num >= 1000000 AND num < 10000000 THEN num / 10000
         ELSE num END AS rep
  FROM numbered),
judged AS (
  SELECT *,
    CASE WHEN ts IS NULL THEN 'bad_datetime'
         WHEN value = '' THEN 'empty'
         WHEN feed NOT IN ('temperature', 'pressure', 'humidity') THEN NULL
         WHEN regexp_full_match(t, 'NaN|-?Infinity') OR isnan(num) OR isinf(num) THEN 'not_finite'
         WHEN num IS NULL THEN 'not_a_number'
         WHEN feed = 'temperature' AND rep > 400 THEN 'out_of_range'
         WHEN feed = 'humidity' AND (rep < 0 OR rep > 100) THEN 'out_of_range'
    END AS reason
  FROM repaired),
clean AS (
  SELECT reading_id, feed, city, ts,
    CASE WHEN feed IN ('temperature', 'pressure', 'humidity') THEN rep END AS value,
    CASE WHEN feed NOT IN ('temperature', 'pressure', 'humidity') THEN value END AS description
  FROM judged WHERE reason IS NULL)
"""

SITE_ROWS = f"""
site_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY line_no DESC) AS rn FROM sites)
  WHERE rn = 1),
site_rows AS (
  SELECT city, line_no,
    CASE WHEN regexp_full_match(trim(latitude, {_WS}), {_PLAIN})
          AND TRY_CAST(trim(latitude, {_WS}) AS DOUBLE) BETWEEN -90 AND 90
         THEN TRY_CAST(trim(latitude, {_WS}) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude, {_WS}), {_PLAIN})
          AND TRY_CAST(trim(longitude, {_WS}) AS DOUBLE) BETWEEN -180 AND 180
         THEN TRY_CAST(trim(longitude, {_WS}) AS DOUBLE) END AS longitude
  FROM site_last)
"""

RINGS = """
polys AS (
  SELECT feature_id, layer, name,
    json_transform(CASE WHEN geometry_type = 'Polygon' THEN '[' || coordinates || ']'
                        ELSE coordinates END, '[[[["DOUBLE"]]]]') AS mp
  FROM boundaries),
poly AS (SELECT feature_id, layer, name, pi AS polygon_id, mp[pi + 1] AS rs
         FROM (SELECT *, unnest(range(len(mp))) AS pi FROM polys)),
ring AS (SELECT feature_id, layer, name, polygon_id, ri AS ring_id, rs[ri + 1] AS r
         FROM (SELECT *, unnest(range(len(rs))) AS ri FROM poly)),
edge AS (SELECT feature_id, layer, name, polygon_id, ring_id,
                r[i][1] AS x1, r[i][2] AS y1, r[i + 1][1] AS x2, r[i + 1][2] AS y2
         FROM (SELECT *, unnest(range(1, len(r))) AS i FROM ring))
"""

CONTAINED = """
pts AS (SELECT city, longitude AS x, latitude AS y FROM site_rows
        WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
crossing AS (
  SELECT p.city, e.feature_id, e.layer, e.name, e.polygon_id, e.ring_id, count(*) AS n
  FROM pts p JOIN edge e ON least(e.y1, e.y2) < p.y AND p.y <= greatest(e.y1, e.y2)
  WHERE e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) >= p.x
  GROUP BY ALL),
inside AS (
  SELECT city, feature_id, layer, name, polygon_id FROM crossing
  GROUP BY ALL
  HAVING bool_or(ring_id = 0 AND n % 2 = 1) AND NOT bool_or(ring_id > 0 AND n % 2 = 1)),
best AS (
  SELECT city, layer, arg_min(name, feature_id) AS name FROM inside GROUP BY ALL),
enriched AS (
  SELECT s.city, s.latitude, s.longitude, tz.name AS timezone, ct.name AS country
  FROM site_rows s
  LEFT JOIN best tz ON tz.city = s.city AND tz.layer = 'timezone'
  LEFT JOIN best ct ON ct.city = s.city AND ct.layer = 'country')
"""

LOCAL = """
local AS (
  SELECT c.reading_id, c.feed, c.city, e.country, e.timezone, c.ts,
    timezone(coalesce(e.timezone, 'UTC'), timezone('UTC', c.ts)) AS local_ts,
    c.value, c.description
  FROM clean c LEFT JOIN enriched e ON e.city = c.city
  WHERE c.feed = 'weather_description' OR e.city IS NOT NULL)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


_LOCAL_ALL = _with(JUDGED_READINGS, SITE_ROWS, RINGS, CONTAINED, LOCAL)

# --------------------------------------------------------------------------
# statements, one per job
# --------------------------------------------------------------------------

DEDUPE_READINGS_SQL = "SELECT DISTINCT reading_id, feed, city, datetime, value, received_at FROM readings"

CLEAN_READINGS_SQL = _with(JUDGED_READINGS) + "SELECT * FROM clean"

CLEAN_TEMPERATURE_SQL = _with(JUDGED_READINGS) + \
    "SELECT reading_id, city, ts, value FROM clean WHERE feed = 'temperature'"
CLEAN_PRESSURE_SQL = _with(JUDGED_READINGS) + \
    "SELECT reading_id, city, ts, value FROM clean WHERE feed = 'pressure'"
CLEAN_HUMIDITY_SQL = _with(JUDGED_READINGS) + \
    "SELECT reading_id, city, ts, value FROM clean WHERE feed = 'humidity'"
CLEAN_DESCRIPTIONS_SQL = _with(JUDGED_READINGS) + \
    "SELECT reading_id, city, ts, description FROM clean WHERE feed = 'weather_description'"

CLEAN_WITH_RULE_SQL = _with(JUDGED_READINGS) + \
    "SELECT feed, reading_id, city, ts, value FROM clean WHERE feed IN ('temperature', 'pressure', 'humidity')"

READING_REJECTS_SQL = _with(JUDGED_READINGS) + \
    "SELECT reading_id, feed, city, datetime, value, reason FROM judged WHERE reason IS NOT NULL"

REJECTS_BY_REASON_SQL = _with(JUDGED_READINGS) + """
SELECT r.feed, r.reason, count(DISTINCT r.reading_id) AS rejected, t.total,
       count(DISTINCT r.reading_id) / t.total AS share
FROM judged r JOIN (SELECT feed, count(DISTINCT reading_id) AS total FROM readings GROUP BY feed) t
  ON t.feed = r.feed
WHERE r.reason IS NOT NULL
GROUP BY r.feed, r.reason, t.total
"""

READ_SITES_SQL = _with(SITE_ROWS) + "SELECT city, line_no, latitude, longitude FROM site_rows"

SITE_CONFLICTS_SQL = """
SELECT city, count(*) AS lines, count(DISTINCT (latitude, longitude)) AS variants,
       count(DISTINCT (latitude, longitude)) > 1 AS conflicting, max(line_no) AS kept_line_no
FROM sites GROUP BY city HAVING count(*) > 1
"""

UNKNOWN_CITY_READINGS_SQL = _with(JUDGED_READINGS, SITE_ROWS) + """
SELECT feed, city, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean WHERE city NOT IN (SELECT city FROM site_rows)
GROUP BY feed, city
"""

LATEST_READINGS_SQL = _with(JUDGED_READINGS) + """
SELECT feed, city, ts, reading_id, received_at, value, description FROM (
  SELECT c.*, d.received_at,
    row_number() OVER (PARTITION BY c.feed, c.city, c.ts
                       ORDER BY d.received_at DESC, c.reading_id DESC) AS rn
  FROM clean c JOIN dedup d USING (reading_id))
WHERE rn = 1
"""

HOURLY_WEATHER_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT city, date_trunc('hour', ts) AS hour,
  avg(value) FILTER (feed = 'temperature') AS temperature,
  avg(value) FILTER (feed = 'pressure') AS pressure,
  avg(value) FILTER (feed = 'humidity') AS humidity,
  arg_max(description, ts) FILTER (description IS NOT NULL) AS description
FROM latest GROUP BY ALL
"""

READING_COVERAGE_SQL = _with(JUDGED_READINGS) + """
SELECT feed, city, year(ts)::INT AS year, month(ts)::INT AS month,
  count(*) FILTER (reason IS NULL) AS readings,
  count(DISTINCT date_trunc('hour', ts)) FILTER (reason IS NULL) AS hours,
  count(DISTINCT ts::DATE) FILTER (reason IS NULL) AS days,
  count(*) FILTER (reason IS NOT NULL) AS rejected
FROM judged WHERE ts IS NOT NULL
GROUP BY ALL
"""

STREAM_READINGS_INGEST_SQL = _with(JUDGED_READINGS) + """
SELECT c.reading_id, c.feed, c.city, c.ts, c.value, c.description, d.received_at
FROM clean c JOIN dedup d USING (reading_id)
"""

ENRICH_SITES_SQL = _with(SITE_ROWS, RINGS, CONTAINED) + "SELECT * FROM enriched"

JOIN_CONTAINING_ZONE_SQL = _with(SITE_ROWS, RINGS, CONTAINED) + \
    "SELECT city, timezone FROM enriched"

ZONE_RELEASE_CHANGES_SQL = f"""
WITH old AS ({JOIN_CONTAINING_ZONE_SQL}),
new AS ({JOIN_CONTAINING_ZONE_SQL.replace("FROM boundaries",
                                          "FROM (SELECT *, 'timezone' AS layer FROM zone_release)")}),
changed AS (SELECT city, old.timezone AS old_timezone, new.timezone AS new_timezone
            FROM old JOIN new USING (city) WHERE old.timezone IS DISTINCT FROM new.timezone),
moved AS (SELECT city, timezone(coalesce(old_timezone, 'UTC'), timezone('UTC', ts))
                    <> timezone(coalesce(new_timezone, 'UTC'), timezone('UTC', ts)) AS shifted
          FROM changed JOIN ({CLEAN_READINGS_SQL}) USING (city))
SELECT city, old_timezone, new_timezone, count(m.city) AS readings, count(*) FILTER (m.shifted) AS shifted
FROM changed LEFT JOIN moved m USING (city) GROUP BY ALL
"""

ASSIGN_COUNTRY_SQL = _with(SITE_ROWS, RINGS, CONTAINED) + "SELECT city, country FROM enriched"

GRID_POINTS_SQL = _with(SITE_ROWS) + """
SELECT city,
  CASE WHEN ok THEN trunc(lng * 10000000)::BIGINT END AS x,
  CASE WHEN ok THEN trunc(lat * 10000000)::BIGINT END AS y,
  CASE WHEN ok THEN floor(lng + 180)::INT END AS cell_x,
  CASE WHEN ok THEN floor((90 - lat) * 2)::INT END AS cell_y
FROM (SELECT city, latitude IS NOT NULL AND longitude IS NOT NULL AS ok,
        CASE WHEN longitude = 180 THEN -180 ELSE longitude END AS lng,
        CASE WHEN latitude = -90 THEN -90 + 1e-7 ELSE latitude END AS lat
      FROM site_rows)
"""

POLYGON_PROFILE_SQL = _with(RINGS) + """
SELECT feature_id, polygon_id::INT AS polygon_id, layer, name,
  max(CASE WHEN ring_id = 0 THEN list_min(list_transform(r[1:len(r) - 1], lambda v: v[1])) END) AS min_lng,
  max(CASE WHEN ring_id = 0 THEN list_max(list_transform(r[1:len(r) - 1], lambda v: v[1])) END) AS max_lng,
  max(CASE WHEN ring_id = 0 THEN list_min(list_transform(r[1:len(r) - 1], lambda v: v[2])) END) AS min_lat,
  max(CASE WHEN ring_id = 0 THEN list_max(list_transform(r[1:len(r) - 1], lambda v: v[2])) END) AS max_lat,
  max(CASE WHEN ring_id = 0 THEN len(r) - 1 END)::INT AS vertices,
  sum(CASE WHEN ring_id > 0 THEN 1 ELSE 0 END)::INT AS holes,
  sum(CASE WHEN ring_id > 0 THEN len(r) - 1 ELSE 0 END)::INT AS hole_vertices
FROM ring GROUP BY feature_id, polygon_id, layer, name
"""

LOCAL_TIME_READINGS_SQL = _LOCAL_ALL + "SELECT * FROM local"

DAILY_CLEAR_COUNTS_SQL = _LOCAL_ALL + """
SELECT city, local_ts::DATE AS local_date, count(*) AS clear_readings
FROM local
WHERE feed = 'weather_description' AND description = 'sky is clear'
  AND hour(local_ts) BETWEEN 8 AND 18
GROUP BY city, local_ts::DATE
HAVING count(*) >= 8
"""

CITY_MEAN_TEMPERATURE_SQL = _LOCAL_ALL + """
SELECT country, city, year(ts)::INT AS year, count(*) AS readings, avg(value) AS mean_temperature
FROM local WHERE feed = 'temperature' AND country IS NOT NULL
GROUP BY ALL
"""

COUNTRY_MONTHLY_STATS_SQL = _LOCAL_ALL + """
SELECT feed AS measure, country, year(ts)::INT AS year, month(ts)::INT AS month,
  avg(value) AS mean, stddev_pop(value) AS stddev, min(value) AS min, max(value) AS max
FROM local WHERE feed IN ('temperature', 'pressure', 'humidity') AND country IS NOT NULL
GROUP BY ALL
"""

MONTHLY_STATS_WIDE_SQL = _LOCAL_ALL.rstrip() + """,
s AS (
  SELECT feed AS measure, country, year(ts)::INT AS year, month(ts)::INT AS month,
    avg(value) AS mean, stddev_pop(value) AS sd, min(value) AS mn, max(value) AS mx
  FROM local WHERE feed IN ('temperature', 'pressure', 'humidity') AND country IS NOT NULL
  GROUP BY ALL)
SELECT country, year, month,
  max(mean) FILTER (measure = 'temperature') AS temperature_mean,
  max(sd) FILTER (measure = 'temperature') AS temperature_stddev,
  max(mn) FILTER (measure = 'temperature') AS temperature_min,
  max(mx) FILTER (measure = 'temperature') AS temperature_max,
  max(mean) FILTER (measure = 'pressure') AS pressure_mean,
  max(sd) FILTER (measure = 'pressure') AS pressure_stddev,
  max(mn) FILTER (measure = 'pressure') AS pressure_min,
  max(mx) FILTER (measure = 'pressure') AS pressure_max,
  max(mean) FILTER (measure = 'humidity') AS humidity_mean,
  max(sd) FILTER (measure = 'humidity') AS humidity_stddev,
  max(mn) FILTER (measure = 'humidity') AS humidity_min,
  max(mx) FILTER (measure = 'humidity') AS humidity_max
FROM s GROUP BY country, year, month
"""

_GAPS = """,
gaps AS (
  SELECT year(ts)::INT AS year, country, city,
    avg(value) FILTER (month(ts) IN (6, 7, 8, 9)) AS hot_mean,
    avg(value) FILTER (month(ts) IN (1, 2, 3, 4)) AS cold_mean
  FROM local
  WHERE feed = 'temperature' AND country IS NOT NULL AND hour(local_ts) BETWEEN 12 AND 15
  GROUP BY ALL),
ranked AS (
  SELECT year, country, city, hot_mean, cold_mean, abs(hot_mean - cold_mean) AS gap,
    row_number() OVER (PARTITION BY year, country
                       ORDER BY round(abs(hot_mean - cold_mean), 9) DESC, city) ::INT AS position
  FROM gaps WHERE hot_mean IS NOT NULL AND cold_mean IS NOT NULL)
"""

SEASONAL_GAP_RANKING_SQL = _LOCAL_ALL.rstrip() + _GAPS + "SELECT * FROM ranked"

SEASONAL_GAP_LEADERS_SQL = _LOCAL_ALL.rstrip() + _GAPS + """
SELECT c.country, c.city, c.gap, c.position, p.gap AS previous_gap, p.position AS previous_position
FROM ranked c JOIN ranked p ON p.country = c.country AND p.city = c.city AND p.year = 2016
WHERE c.year = 2017 AND c.position <= 3
"""

CLEAR_SKY_CITIES_SQL = _LOCAL_ALL.rstrip() + """,
days AS (
  SELECT city, local_ts::DATE AS d FROM local
  WHERE feed = 'weather_description' AND description = 'sky is clear'
    AND hour(local_ts) BETWEEN 8 AND 18
  GROUP BY city, local_ts::DATE HAVING count(*) >= 8),
months AS (
  SELECT city, year(d) AS y, month(d) AS m FROM days WHERE month(d) IN (3, 4, 5)
  GROUP BY ALL HAVING count(*) >= 15),
years AS (SELECT city, y FROM months GROUP BY ALL HAVING count(DISTINCT m) = 3)
SELECT y::INT AS year, list_sort(list(DISTINCT city)) AS cities FROM years GROUP BY y
"""

SHEET_CELLS = """
hdr AS (SELECT sheet, text AS header, string_split(text, ',') AS hf FROM sheet_lines WHERE line_no = 1),
body AS (SELECT l.sheet, l.line_no, l.text, h.header, h.hf, string_split(l.text, ',') AS f
         FROM sheet_lines l JOIN hdr h USING (sheet) WHERE l.line_no <> 1),
kept AS (SELECT * FROM body WHERE text <> header AND len(f) = len(hf)),
sheet_cell AS (
  SELECT sheet, split_part(sheet, '/', 1) AS feed, regexp_extract(sheet, '([^/]*)\\.csv$', 1) AS network,
         line_no, f[1] AS datetime, hf[i] AS city, f[i] AS raw
  FROM (SELECT *, unnest(range(2, len(f) + 1)) AS i FROM kept))
"""

MESSAGE_CELLS = """
msg AS (SELECT topic, partition_no, offset_no,
               list_filter(regexp_split_to_array(decode(value), '[\\r\\n]+'), lambda s: s <> '') AS lines
        FROM feed_messages),
mh AS (SELECT topic, lines[1] AS header FROM (
         SELECT *, row_number() OVER (PARTITION BY topic ORDER BY partition_no, offset_no) AS rn FROM msg)
       WHERE rn = 1),
mlines AS (SELECT m.topic, unnest(m.lines) AS line, h.header FROM msg m JOIN mh h USING (topic)),
mkept AS (SELECT topic, line, string_split(line, ',') AS f, string_split(header, ',') AS hf FROM mlines
          WHERE line <> header AND len(string_split(line, ',')) = len(string_split(header, ','))),
msg_cell AS (
  SELECT topic, split_part(topic, '.', 1) AS feed, substr(topic, instr(topic, '.') + 1) AS network,
         f[1] AS datetime, hf[i] AS city, f[i] AS raw
  FROM (SELECT *, unnest(range(2, len(f) + 1)) AS i FROM mkept))
"""

READ_WIDE_CSV_SQL = _with(SHEET_CELLS) + "SELECT sheet, line_no, f AS fields FROM kept"

MALFORMED_SHEET_LINES_SQL = _with(SHEET_CELLS) + """
SELECT sheet, line_no, text, CASE WHEN text = header THEN 'header' ELSE 'field_count' END AS reason,
       len(f)::INT AS fields
FROM body WHERE text = header OR len(f) <> len(hf)
"""

SHEET_CELLS_SQL = _with(SHEET_CELLS) + \
    "SELECT sheet, feed, network, line_no, datetime, city, raw FROM sheet_cell"

READ_WIDE_PARQUET_SQL = _with(SHEET_CELLS) + "SELECT sheet, datetime, city, raw FROM sheet_cell"

CONVERT_SHEETS_TO_PARQUET_SQL = _with(SHEET_CELLS) + \
    "SELECT feed, network, datetime, city, raw FROM sheet_cell"

LAND_SHEETS_CSV_SQL = "SELECT sheet, line_no, text FROM sheet_lines"

READ_MESSAGE_BLOCKS_SQL = _with(MESSAGE_CELLS) + \
    "SELECT topic, feed, network, datetime, city, raw FROM msg_cell"

FORMATS_AGREE_SQL = _with(SHEET_CELLS, MESSAGE_CELLS) + """,
sc AS (SELECT feed, network, datetime, city, raw, count(*) AS n FROM sheet_cell GROUP BY ALL),
mc AS (SELECT feed, network, datetime, city, raw, count(*) AS n FROM msg_cell GROUP BY ALL)
SELECT coalesce(sc.feed, mc.feed) AS feed, coalesce(sc.network, mc.network) AS network,
       coalesce(sc.datetime, mc.datetime) AS datetime, coalesce(sc.city, mc.city) AS city,
       coalesce(sc.raw, mc.raw) AS raw, coalesce(sc.n, 0) AS sheet_count, coalesce(mc.n, 0) AS message_count
FROM sc FULL OUTER JOIN mc
  ON sc.feed = mc.feed AND sc.network = mc.network AND sc.datetime = mc.datetime
 AND sc.city = mc.city AND sc.raw = mc.raw
WHERE coalesce(sc.n, 0) <> coalesce(mc.n, 0)
""".replace(_with(SHEET_CELLS, MESSAGE_CELLS) + ",", _with(SHEET_CELLS, MESSAGE_CELLS).rstrip() + ",")

READ_ZONES_SQL = _with(RINGS) + """
SELECT feature_id, layer, name, polygon_id::INT AS polygon_id, ring_id::INT AS ring_id,
       list_transform(r[1:len(r) - 1], lambda v: {'lng': v[1], 'lat': v[2]}) AS vertices
FROM ring
"""

ZONE_GEOMETRY_SQL = _with(RINGS) + """
SELECT name AS zone, polygon_id::INT AS polygon_id,
  first(list_transform(r[1:len(r) - 1], lambda v: [v[1], v[2]])) FILTER (ring_id = 0) AS outline,
  coalesce(list(list_transform(r[1:len(r) - 1], lambda v: [v[1], v[2]]) ORDER BY ring_id)
           FILTER (ring_id > 0), []) AS holes
FROM ring WHERE layer = 'timezone' GROUP BY name, polygon_id
"""


_DEDUP_LINE = "dedup AS (SELECT DISTINCT reading_id, feed, city, datetime, value, received_at FROM readings),"
assert _DEDUP_LINE in JUDGED_READINGS


def _judged_over(source: str) -> str:
    """The cleaning chain over another cell source, one row per cell."""
    return JUDGED_READINGS.replace(_DEDUP_LINE, f"dedup AS ({source}),")


_SHEET_SOURCE = ("SELECT NULL::BIGINT AS reading_id, feed, city, datetime, raw AS value, "
                 "NULL::TIMESTAMP AS received_at, 'sheets' AS source FROM sheet_cell")
_MESSAGE_SOURCE = ("SELECT NULL::BIGINT AS reading_id, feed, city, datetime, raw AS value, "
                   "NULL::TIMESTAMP AS received_at, 'messages' AS source FROM msg_cell")
_READING_SOURCE = ("SELECT DISTINCT reading_id, feed, city, datetime, value, received_at, "
                   "'readings' AS source FROM readings")

_SHEET_LOCAL = _with(SHEET_CELLS, _judged_over(_SHEET_SOURCE), SITE_ROWS, RINGS, CONTAINED, LOCAL)
_MESSAGE_LOCAL = _with(MESSAGE_CELLS, _judged_over(_MESSAGE_SOURCE), SITE_ROWS, RINGS, CONTAINED, LOCAL)

CLEAR_SKY_CITIES_FROM_SHEETS_SQL = _SHEET_LOCAL.rstrip() + CLEAR_SKY_CITIES_SQL[len(_LOCAL_ALL.rstrip()):]
SEASONAL_GAP_LEADERS_FROM_SHEETS_SQL = (_SHEET_LOCAL.rstrip()
                                        + SEASONAL_GAP_LEADERS_SQL[len(_LOCAL_ALL.rstrip()):])
COUNTRY_MONTHLY_STATS_FROM_MESSAGES_SQL = _MESSAGE_LOCAL + COUNTRY_MONTHLY_STATS_SQL[len(_LOCAL_ALL):]

_ALL_SOURCES = f"{_READING_SOURCE} UNION ALL {_SHEET_SOURCE} UNION ALL {_MESSAGE_SOURCE}"
LOAD_OBSERVATIONS_SQL = _with(
    SHEET_CELLS, MESSAGE_CELLS,
    _judged_over(_ALL_SOURCES).replace("  SELECT reading_id, feed, city, ts,", "  SELECT source, reading_id, feed, city, ts,"),
    SITE_ROWS, RINGS, CONTAINED,
    LOCAL.replace("SELECT c.reading_id,", "SELECT c.source, c.reading_id,")) + \
    "SELECT source, feed, city, country, timezone, ts, local_ts, value, description FROM local"


def _split_tail(statement: str, prefix: str, final: str) -> tuple[str, str]:
    """(extra CTEs, final SELECT) of a statement built on ``prefix``."""
    tail = statement[len(prefix):]
    at = tail.index(final)
    return tail[:at].rstrip(), tail[at:].strip()


_Q1_CTES, _Q1_SELECT = _split_tail(CLEAR_SKY_CITIES_SQL, _LOCAL_ALL.rstrip(), "SELECT y::INT")
_Q3_CTES, _Q3_SELECT = _split_tail(SEASONAL_GAP_LEADERS_SQL, _LOCAL_ALL.rstrip(), "SELECT c.country")
_Q2_SELECT = COUNTRY_MONTHLY_STATS_SQL[len(_LOCAL_ALL):].strip()

_RESULTS = (_LOCAL_ALL.rstrip() + _Q1_CTES + _Q3_CTES
            + f",\nq1 AS ({_Q1_SELECT}),\nq2 AS ({_Q2_SELECT}),\nq3 AS ({_Q3_SELECT})\n")

RESULT_CELLS_SQL = _RESULTS + """
SELECT 'query1' AS result, CAST(year AS VARCHAR) AS row_key, 'cities' AS family, 'list' AS qualifier,
       '[' || array_to_string(cities, ', ') || ']' AS value FROM q1
UNION ALL
SELECT 'query2', country || '_' || year || '_' || month, 'country_info', q, v
FROM (SELECT DISTINCT country, year, month FROM q2),
     (VALUES ('country'), ('year'), ('month')) t(q),
     LATERAL (SELECT CASE q WHEN 'country' THEN country WHEN 'year' THEN CAST(year AS VARCHAR)
                            ELSE CAST(month AS VARCHAR) END AS v)
UNION ALL
SELECT 'query2', country || '_' || year || '_' || month, measure, q,
       CAST(CASE q WHEN 'mean' THEN mean WHEN 'devstd' THEN stddev WHEN 'min' THEN min ELSE max END AS VARCHAR)
FROM q2, (VALUES ('mean'), ('devstd'), ('min'), ('max')) t(q)
UNION ALL
SELECT 'query3', country || '_' || position, f, q,
       CASE f || ':' || q
         WHEN 'country_city:country' THEN country WHEN 'country_city:city' THEN city
         WHEN '2017_datas:abs_mean_diff' THEN CAST(gap AS VARCHAR)
         WHEN '2017_datas:position' THEN CAST(position AS VARCHAR)
         WHEN '2016_datas:abs_mean_diff' THEN CAST(previous_gap AS VARCHAR)
         ELSE CAST(previous_position AS VARCHAR) END
FROM q3, (VALUES ('country_city', 'country'), ('country_city', 'city'), ('2017_datas', 'abs_mean_diff'),
              ('2017_datas', 'position'), ('2016_datas', 'abs_mean_diff'), ('2016_datas', 'position')) t(f, q)
"""

PUBLISH_RESULTS_SQL = RESULT_CELLS_SQL


RESULT_MESSAGES_SQL = _RESULTS + """
SELECT 'query1' AS topic, CAST(year AS VARCHAR) AS key,
       CAST(to_json({'year': year, 'cities': cities}) AS VARCHAR) AS value FROM q1
UNION ALL
SELECT 'query2', country || '_' || year || '_' || month,
       CAST(to_json({'measure': measure, 'country': country, 'year': year, 'month': month, 'mean': mean,
                     'stddev': stddev, 'min': min, 'max': max}) AS VARCHAR) FROM q2
UNION ALL
SELECT 'query3', country || '_' || position,
       CAST(to_json({'country': country, 'city': city, 'gap': gap, 'position': position,
                     'previous_gap': previous_gap, 'previous_position': previous_position}) AS VARCHAR) FROM q3
"""

_CELLS_SELECT = RESULT_CELLS_SQL[len(_RESULTS):].strip()

RESULTS_REPORT_SQL = _RESULTS + f""",
cells AS ({_CELLS_SELECT})
SELECT row_key, map_from_entries(list({{'k': family || ':' || qualifier, 'v': value}})) AS fields
FROM cells
WHERE result = 'query2' AND family IN ('temperature', 'country_info')
  AND row_key IN (SELECT row_key FROM cells WHERE result = 'query2' AND family = 'temperature')
GROUP BY row_key
"""


def all_sql() -> dict[str, str]:
    """Statement per job name."""
    return {
        "dedupe_readings": DEDUPE_READINGS_SQL,
        "clean_readings": CLEAN_READINGS_SQL,
        "clean_temperature": CLEAN_TEMPERATURE_SQL,
        "clean_pressure": CLEAN_PRESSURE_SQL,
        "clean_humidity": CLEAN_HUMIDITY_SQL,
        "clean_descriptions": CLEAN_DESCRIPTIONS_SQL,
        "clean_with_rule": CLEAN_WITH_RULE_SQL,
        "reading_rejects": READING_REJECTS_SQL,
        "reading_coverage": READING_COVERAGE_SQL,
        "rejects_by_reason": REJECTS_BY_REASON_SQL,
        "read_sites": READ_SITES_SQL,
        "site_conflicts": SITE_CONFLICTS_SQL,
        "unknown_city_readings": UNKNOWN_CITY_READINGS_SQL,
        "latest_readings": LATEST_READINGS_SQL,
        "hourly_weather": HOURLY_WEATHER_SQL,
        "zone_release_changes": ZONE_RELEASE_CHANGES_SQL,
        "enrich_sites": ENRICH_SITES_SQL,
        "join_containing_zone": JOIN_CONTAINING_ZONE_SQL,
        "assign_country": ASSIGN_COUNTRY_SQL,
        "grid_points": GRID_POINTS_SQL,
        "polygon_profile": POLYGON_PROFILE_SQL,
        "local_time_readings": LOCAL_TIME_READINGS_SQL,
        "daily_clear_counts": DAILY_CLEAR_COUNTS_SQL,
        "clear_sky_cities": CLEAR_SKY_CITIES_SQL,
        "city_mean_temperature": CITY_MEAN_TEMPERATURE_SQL,
        "country_monthly_stats": COUNTRY_MONTHLY_STATS_SQL,
        "monthly_stats_wide": MONTHLY_STATS_WIDE_SQL,
        "seasonal_gap_ranking": SEASONAL_GAP_RANKING_SQL,
        "seasonal_gap_leaders": SEASONAL_GAP_LEADERS_SQL,
        "read_wide_csv": READ_WIDE_CSV_SQL,
        "malformed_sheet_lines": MALFORMED_SHEET_LINES_SQL,
        "sheet_cells": SHEET_CELLS_SQL,
        "read_wide_parquet": READ_WIDE_PARQUET_SQL,
        "convert_sheets_to_parquet": CONVERT_SHEETS_TO_PARQUET_SQL,
        "land_sheets_csv": LAND_SHEETS_CSV_SQL,
        "read_message_blocks": READ_MESSAGE_BLOCKS_SQL,
        "formats_agree": FORMATS_AGREE_SQL,
        "read_zones": READ_ZONES_SQL,
        "zone_geometry": ZONE_GEOMETRY_SQL,
        "clear_sky_cities_from_sheets": CLEAR_SKY_CITIES_FROM_SHEETS_SQL,
        "seasonal_gap_leaders_from_sheets": SEASONAL_GAP_LEADERS_FROM_SHEETS_SQL,
        "country_monthly_stats_from_messages": COUNTRY_MONTHLY_STATS_FROM_MESSAGES_SQL,
        "load_observations": LOAD_OBSERVATIONS_SQL,
        "result_cells": RESULT_CELLS_SQL,
        "publish_results": PUBLISH_RESULTS_SQL,
        "result_messages": RESULT_MESSAGES_SQL,
        "results_report": RESULTS_REPORT_SQL,
        "results_text_roundtrip": COUNTRY_MONTHLY_STATS_SQL,
        "incremental_monthly_stats": COUNTRY_MONTHLY_STATS_SQL,
        "stream_message_blocks": READ_MESSAGE_BLOCKS_SQL,
    }
