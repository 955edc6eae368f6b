"""DuckDB SQL equivalents of the latency queries, except those that extract ZIP archives."""

from towerline.queries.access_sql import HOURLY_ROWS
from towerline.queries.sql_phrases import bucket, number, ratio, try_parse_timestamp

_METRIC_COLUMNS = ("max_rtt", "min_rtt", "mean_rtt", "rx_packets", "tx_packets")
_TIMESTAMP_TEXT_EXPR = (
    "replace(date_text, ' DST', '') || 'T' || replace(time_text, ' DST', '')"
)

LATENCY_EXPORTS_DAILY = rf"""
WITH named AS (
    SELECT DISTINCT file_name, split_part(file_name, '_', 3) AS task,
        left(split_part(file_name, '_', 4), 8) AS export_day
    FROM landed_files WHERE regexp_full_match(file_name, 'twamp_v01_\d+_\d{{14}}(DST)?\.zip')
), calendar AS (
    SELECT export_day FROM named
    UNION
    SELECT strftime(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)), '%Y%m%d')
    FROM (SELECT {try_parse_timestamp("export_day", "%Y%m%d")} AS day FROM named)
)
SELECT task, export_day, count(file_name) AS archives
FROM (
    SELECT task, unnest((SELECT list(export_day) FROM calendar)) AS export_day
    FROM (SELECT DISTINCT task FROM named)
) LEFT JOIN named USING (task, export_day)
GROUP BY task, export_day
"""

LATENCY_SAMPLES = f"""
SELECT {try_parse_timestamp(_TIMESTAMP_TEXT_EXPR, "%Y-%m-%dT%H:%M")} AS measured_at, enodeb_name AS enodeb,
    TRY_CAST(trunc({number("sender_index")}) AS TINYINT) AS twamp_id,
    {", ".join(f"TRY_CAST(trunc({number(column)}) AS INTEGER) AS {column}" for column in _METRIC_COLUMNS)}
FROM latency_rows
WHERE measured_at IS NOT NULL AND enodeb_name IS NOT NULL AND sender_index IS NOT NULL
    AND {" AND ".join(f"{number(column)} IS NOT NULL" for column in _METRIC_COLUMNS)}
"""

_COMPLETE_SAMPLES = f"""
SELECT DISTINCT * FROM ({LATENCY_SAMPLES})
WHERE {" AND ".join(f"{column} IS NOT NULL" for column in _METRIC_COLUMNS)}
"""
_PACKET_AGGREGATES = """
CAST(sum(tx_packets) AS BIGINT) AS sent,
CAST(sum(greatest(CAST(tx_packets AS BIGINT) - rx_packets, 0)) AS BIGINT) AS lost
"""

LATENCY_NODE_DAILY = f"""
SELECT *, {ratio("lost", "sent")} AS loss_ratio FROM (
    SELECT CAST(measured_at AS DATE) AS sample_date, enodeb, count(*) AS samples,
        min(min_rtt) AS min_rtt, max(max_rtt) AS max_rtt, avg(mean_rtt) AS mean_rtt,
        quantile_cont(CAST(mean_rtt AS DOUBLE), 0.95) AS p95_rtt, {_PACKET_AGGREGATES}
    FROM ({_COMPLETE_SAMPLES}) GROUP BY ALL
)
"""

LATENCY_LOAD_CORRELATION = rf"""
SELECT site, count(*) AS hours, avg(delay) AS mean_delay, avg(vol) AS mean_load,
    CASE WHEN count(*) >= 3 AND min(delay) < max(delay) AND min(vol) < max(vol)
        THEN corr(delay, vol) END AS correlation
FROM (
    SELECT nullif(regexp_extract(enodeb, '^\d{{2}}_\d{{3}}'), '') AS site,
        date_trunc('hour', measured_at) AS hour_start, avg(mean_rtt) AS delay
    FROM (SELECT DISTINCT * FROM ({LATENCY_SAMPLES}) WHERE mean_rtt IS NOT NULL) GROUP BY ALL
) JOIN (
    SELECT site, hour_start, sum(coalesce(vol, 0)) AS vol FROM ({HOURLY_ROWS}) GROUP BY ALL
) USING (site, hour_start)
GROUP BY site
"""

STREAM_LATENCY_ALERTS = f"""
SELECT * FROM (
    SELECT enodeb, window_start, count(*) AS samples, {_PACKET_AGGREGATES}, avg(mean_rtt) AS mean_rtt
    FROM (
        SELECT *, {bucket("measured_at", 15)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM ({_COMPLETE_SAMPLES})
    ) GROUP BY ALL
) WHERE lost * 100 > sent OR mean_rtt > 50
"""
