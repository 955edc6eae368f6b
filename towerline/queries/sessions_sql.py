"""DuckDB SQL equivalents of the session queries, excluding decoding, estimates and fitted models."""

from towerline.queries.counters_sql import CELL_KPI_15MIN
from towerline.queries.sql_phrases import bucket, finite, ratio

_BEARER_VOLUMES = ("nr_uplink_volume_bytes", "nr_downlink_volume_bytes")
_BEARER_RATES = [
    f"{radio}_average_{direction}_throughput"
    for radio in ("nr", "lte", "overall")
    for direction in ("uplink", "downlink")
]


def _bearer_column_sql(field: str) -> str:
    value = (
        f"nr_erab[1].{field}"
        if field in _BEARER_VOLUMES
        else finite(f"nr_erab[1].{field}")
    )
    return f"coalesce(CASE WHEN n = 1 THEN {value} END, 0) AS nrerab_{field.replace('_', '')}"


_VALIDATED_SESSIONS = r"""
SELECT *, CASE
    WHEN segment_start_time IS NULL THEN 'missing_start_time'
    WHEN segment_end_time IS NULL THEN 'missing_end_time'
    WHEN imsi IS NULL THEN 'missing_imsi'
    WHEN lte_start_cell_name IS NULL THEN 'missing_anchor_cell'
    WHEN segment_start_time < epoch_ms(TIMESTAMP '0001-01-01')
      OR segment_start_time >= epoch_ms(TIMESTAMP '10000-01-01') THEN 'impossible_start_time'
    WHEN coalesce(len(nr_cells), 0) = 0 THEN 'no_5g_cells'
    WHEN NOT regexp_matches(lte_start_cell_name, '^\d\d') THEN 'malformed_anchor_cell'
    WHEN NOT regexp_matches(imsi, '^\d') THEN 'malformed_imsi'
    WHEN len([c FOR c IN nr_cells IF c.duration_ms > 50000000]) > 0 THEN 'cell_duration_too_long'
END AS reject_reason
FROM session_records
"""

SESSION_VALIDATION = f"""
SELECT broker_id, msg_offset, reject_reason IS NULL AS accepted, reject_reason FROM ({_VALIDATED_SESSIONS})
"""

ACCEPTED_SESSIONS = f"""
SELECT *, TRY(epoch_ms(segment_start_time)) AS started, CAST(started AS DATE) AS session_date
FROM ({_VALIDATED_SESSIONS}) WHERE reject_reason IS NULL
"""

DEDUPLICATED_SEGMENTS = f"""
SELECT * FROM ({ACCEPTED_SESSIONS}) QUALIFY row_number() OVER (
    PARTITION BY imsi, segment_start_time ORDER BY received_at, broker_id, msg_offset) = 1
"""


def _unnest_visits_sql(messages_query: str) -> str:
    return f"""
    SELECT *, unnest(nr_cells) AS visit, generate_subscripts(nr_cells, 1) AS n FROM ({messages_query})
    """


_HELPER_COLUMNS = (
    "session_date, started, segment_start_time, received_at, msg_offset, n"
)
_FLAT_ROWS = f"""
SELECT coalesce(visit.nr_cell_label, '') || '-' || imsi || '-' || segment_start_time AS id, imsi,
    lte_start_cell_name AS ltestartcellname,
    coalesce({finite("minutes_of_use")}, 0) AS minutesofuse,
    coalesce(visit.nr_cell_label, '') AS nrcells_nrcelllabel,
    coalesce({finite("visit.median_average_rsrp")}, 0) AS nrcells_medianaveragersrp,
    coalesce(visit.duration_ms, 0) AS nrcells_durationms,
    {", ".join(map(_bearer_column_sql, (*_BEARER_VOLUMES, *_BEARER_RATES)))},
    strftime(started, '%Y-%m-%d %H:%M:%S+0000') AS date_starttime, broker_id, {_HELPER_COLUMNS}
FROM ({_unnest_visits_sql(ACCEPTED_SESSIONS)})
"""
_DEDUPLICATED_FLAT_ROWS = f"""
SELECT * FROM ({_FLAT_ROWS})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, broker_id, msg_offset, n) = 1
"""

SESSION_CELL_ROWS = f"SELECT * EXCLUDE ({_HELPER_COLUMNS}) FROM ({_FLAT_ROWS})"
FIRST_CELL_ROWS = (
    f"SELECT * EXCLUDE ({_HELPER_COLUMNS}) FROM ({_DEDUPLICATED_FLAT_ROWS})"
)

SESSION_CELL_DAILY = f"""
SELECT session_date, nrcells_nrcelllabel AS nr_cell_label, count(*) AS segments,
    count(DISTINCT imsi) AS subscribers, TRY_CAST(sum(nrcells_durationms) AS BIGINT) AS duration_ms,
    TRY_CAST(sum(nrerab_nruplinkvolumebytes) AS BIGINT) AS uplink_bytes,
    TRY_CAST(sum(nrerab_nrdownlinkvolumebytes) AS BIGINT) AS downlink_bytes,
    avg(nullif(nrcells_medianaveragersrp, 0)) AS mean_rsrp
FROM ({_DEDUPLICATED_FLAT_ROWS}) GROUP BY ALL
"""

SUBSCRIBER_DAILY_USAGE = f"""
SELECT * FROM (
    SELECT session_date, imsi, count(*) AS segments,
        sum(coalesce({finite("minutes_of_use")}, 0)) AS minutes_of_use,
        TRY_CAST(sum(coalesce(nr_erab[1].nr_uplink_volume_bytes, 0)) AS BIGINT) AS uplink_bytes,
        TRY_CAST(sum(coalesce(nr_erab[1].nr_downlink_volume_bytes, 0)) AS BIGINT) AS downlink_bytes
    FROM ({DEDUPLICATED_SEGMENTS}) GROUP BY ALL
) JOIN (
    SELECT session_date, imsi, count(label) AS cells,
        first(label ORDER BY duration DESC, label) FILTER (label IS NOT NULL) AS main_cell
    FROM (
        SELECT session_date, imsi, visit.nr_cell_label AS label,
            sum(coalesce(visit.duration_ms, 0)) AS duration
        FROM ({_unnest_visits_sql(DEDUPLICATED_SEGMENTS)}) GROUP BY ALL
    ) GROUP BY ALL
) USING (session_date, imsi)
"""

CELL_PEAK_CONCURRENCY = f"""
WITH spans AS (
    SELECT session_date, lte_start_cell_name, segment_start_time AS opens, segment_end_time AS shuts
    FROM ({DEDUPLICATED_SEGMENTS}) WHERE segment_end_time > segment_start_time
), starts AS (
    SELECT session_date, lte_start_cell_name, opens AS moment, count(*) AS segments
    FROM spans GROUP BY ALL
)
SELECT session_date, lte_start_cell_name, CAST(sum(segments) AS BIGINT) AS segments,
    max(held) AS peak_open, first(moment ORDER BY held DESC, moment) AS peak_time_ms
FROM (
    SELECT s.*, count(*) AS held FROM starts s JOIN spans o
        ON o.lte_start_cell_name = s.lte_start_cell_name AND opens <= moment AND moment < shuts
    GROUP BY ALL
) GROUP BY ALL
"""


def _tiled_segments_sql(tiles_per_degree: int) -> str:
    return f"""
    SELECT CAST(floor(longitude * {tiles_per_degree}) AS INTEGER) AS tile_x,
        CAST(floor(latitude * {tiles_per_degree}) AS INTEGER) AS tile_y, longitude, latitude, imsi,
        nr_cells[1].nr_cell_label AS label, {finite("nr_cells[1].median_average_rsrp")} AS rsrp
    FROM ({DEDUPLICATED_SEGMENTS})
    WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
        AND NOT (longitude = 0 AND latitude = 0)
    """


COVERAGE_HOLES = f"""
WITH RECURSIVE measured AS (
    SELECT * FROM ({_tiled_segments_sql(500)}) WHERE rsrp IS NOT NULL
), weak AS (
    SELECT tile_x AS x, tile_y AS y FROM measured GROUP BY ALL HAVING median(rsrp) < -100
), reached AS (
    SELECT x, y, [x, y] AS origin FROM weak
    UNION
    SELECT w.x, w.y, origin FROM reached r JOIN weak w ON abs(w.x - r.x) < 2 AND abs(w.y - r.y) < 2
), inside AS (
    SELECT *, count(*) OVER (PARTITION BY hole, label) AS seen
    FROM measured JOIN (SELECT x, y, min(origin) AS hole FROM reached GROUP BY ALL)
        ON x = tile_x AND y = tile_y
)
SELECT hole[1] AS tile_x, hole[2] AS tile_y, count(DISTINCT (x, y)) AS tiles, count(*) AS segments,
    count(DISTINCT imsi) AS subscribers, median(rsrp) AS median_rsrp,
    first(label ORDER BY seen DESC, label) FILTER (label IS NOT NULL) AS main_cell
FROM inside GROUP BY hole
"""

CELL_OVERSHOOT = rf"""
WITH segments AS MATERIALIZED (
    SELECT *, regexp_extract(label, '^\d{{2}}_\d{{3}}') AS site, row_number() OVER () AS number
    FROM ({_tiled_segments_sql(1)}) WHERE site <> ''
), sites AS (
    SELECT site AS name, median(longitude) AS x, median(latitude) AS y FROM segments GROUP BY ALL
), distances AS (
    SELECT number, label, site, name, 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(y - latitude) / 2) ** 2
        + cos(radians(y)) * cos(radians(latitude)) * sin(radians(x - longitude) / 2) ** 2))) AS m
    FROM segments, sites
), judged AS (
    SELECT label, site, max(m) FILTER (name = site) AS own_m,
        CASE WHEN own_m - min(m) > 100 THEN first(name ORDER BY m, name) END AS invaded
    FROM distances GROUP BY number, label, site
)
SELECT label AS nr_cell_label, site, x AS site_longitude, y AS site_latitude, count(*) AS segments,
    quantile_cont(own_m, 0.95) AS reach_m, count(invaded) AS overshooting,
    first(invaded ORDER BY seen DESC, invaded) FILTER (invaded IS NOT NULL) AS invaded_site
FROM (SELECT *, count(*) OVER (PARTITION BY label, invaded) AS seen FROM judged)
JOIN sites ON name = site
GROUP BY ALL
"""

COVERAGE_GRID = f"""
WITH located AS ({_tiled_segments_sql(100)})
SELECT tile_x, tile_y, count(*) AS segments, count(DISTINCT imsi) AS subscribers,
    median(rsrp) AS median_rsrp,
    first(label ORDER BY seen DESC, label) FILTER (label IS NOT NULL) AS main_cell
FROM (SELECT *, count(*) OVER (PARTITION BY tile_x, tile_y, label) AS seen FROM located)
GROUP BY ALL
"""

CELL_TRANSITIONS = f"""
SELECT from_cell, to_cell, count(*) AS moves, count(DISTINCT imsi) AS subscribers
FROM (
    SELECT imsi, segment_start_time, visit.nr_cell_label AS to_cell,
        lag(visit.nr_cell_label) OVER route AS from_cell,
        lag(segment_start_time) OVER route AS earlier_start,
        lag(segment_end_time) OVER route AS earlier_end
    FROM ({_unnest_visits_sql(DEDUPLICATED_SEGMENTS)}) WHERE visit.nr_cell_label IS NOT NULL
    WINDOW route AS (PARTITION BY imsi ORDER BY segment_start_time, n)
)
WHERE from_cell <> to_cell
    AND (earlier_start = segment_start_time OR segment_start_time - 1800000 <= earlier_end)
GROUP BY ALL
"""

CELL_PING_PONGS = f"""
SELECT from_cell, to_cell, count(*) AS handovers,
    count(*) FILTER (next_cell = from_cell AND stay < 10000) AS ping_pongs,
    ping_pongs / handovers AS ping_pong_share
FROM (
    SELECT visit.nr_cell_label AS to_cell, visit.duration_ms AS stay,
        lag(visit.nr_cell_label) OVER route AS from_cell,
        lead(visit.nr_cell_label) OVER route AS next_cell
    FROM ({_unnest_visits_sql(DEDUPLICATED_SEGMENTS)}) WHERE visit.nr_cell_label IS NOT NULL
    WINDOW route AS (PARTITION BY imsi, segment_start_time ORDER BY n)
)
WHERE from_cell <> to_cell GROUP BY from_cell, to_cell HAVING ping_pongs > 0
"""

SESSION_COUNTER_RECONCILIATION = rf"""
SELECT site, hour_start, session_mbit, counter_mbit,
    {ratio("session_mbit", "counter_mbit")} AS session_share
FROM (
    SELECT regexp_extract(nr_cells[1].nr_cell_label, '^\d{{2}}_\d{{3}}') AS site,
        date_trunc('hour', timezone('America/Santiago', timezone('UTC', started))) AS hour_start,
        sum(coalesce(nr_erab[1].nr_downlink_volume_bytes, 0)) * 8 / 1e6 AS session_mbit
    FROM ({DEDUPLICATED_SEGMENTS}) WHERE site <> '' GROUP BY ALL
) FULL JOIN (
    SELECT site, date_trunc('hour', period_start_time) AS hour_start,
        sum(coalesce(vol, 0)) AS counter_mbit
    FROM ({CELL_KPI_15MIN}) WHERE tech = '5G' AND CAST(period_start_time AS DATE) = file_date
    GROUP BY ALL
) USING (site, hour_start)
"""

STREAM_CELL_WINDOWS = f"""
SELECT nr_cell_label, {bucket("started", 15)} AS window_start, count(*) AS segments,
    count(DISTINCT imsi) AS subscribers, TRY_CAST(sum(duration) AS BIGINT) AS duration_ms,
    TRY_CAST(sum(downlink) AS BIGINT) AS downlink_bytes
FROM (
    SELECT nrcells_nrcelllabel AS nr_cell_label, imsi, started, max(nrcells_durationms) AS duration,
        max(nrerab_nrdownlinkvolumebytes) AS downlink
    FROM ({_FLAT_ROWS}) GROUP BY ALL
) GROUP BY ALL
"""

STREAM_SUBSCRIBER_SESSIONS = f"""
WITH spans AS (
    SELECT imsi, segment_start_time AS opens,
        max(greatest(segment_start_time, segment_end_time)) AS shuts
    FROM ({ACCEPTED_SESSIONS}) GROUP BY ALL
), marked AS (
    SELECT *, opens - 1800000 > max(shuts) OVER (PARTITION BY imsi ORDER BY opens
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM spans
)
SELECT imsi, min(opens) AS start_ms, max(shuts) AS end_ms, count(*) AS segments
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY imsi ORDER BY opens) AS island
    FROM marked
) GROUP BY imsi, island
"""

# Exact distinct counts, as a baseline for the sketch estimates.
EXACT_DISTINCT_SUBSCRIBERS = f"""
SELECT CASE grouping(nr_cell_label, session_date)
        WHEN 0 THEN 'cell_day' WHEN 1 THEN 'cell' WHEN 2 THEN 'day' ELSE 'all' END AS grain,
    nr_cell_label, session_date, count(DISTINCT imsi) AS subscribers
FROM (SELECT visit.nr_cell_label, session_date, imsi FROM ({_unnest_visits_sql(ACCEPTED_SESSIONS)}))
WHERE nr_cell_label IS NOT NULL GROUP BY CUBE (nr_cell_label, session_date) HAVING count(*) > 0
"""

APPROX_HEAVY_SUBSCRIBERS = """
SELECT imsi, count(*) AS messages, CAST(sum(count(*)) OVER () AS BIGINT) AS total_messages
FROM session_records WHERE imsi IS NOT NULL GROUP BY imsi
QUALIFY messages * 200 >= total_messages
"""
