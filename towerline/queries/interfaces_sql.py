"""DuckDB SQL equivalents of the interface queries."""

from towerline.queries.sql_phrases import try_parse_timestamp

_MONITORED_LINK_PATTERN = (
    r"^#(ssip|isp|acceso|ntwk|mpls|tv|iptv)|cache|pe\d|ink_[a-z]+_\d"
)

# Use the previous day's UTC offset if the local time round-trips with it, or with no offset at all.
# Ambiguous times in a DST overlap resolve to summer time; times in a DST gap shift forward an hour.
LINK_SAMPLES_LOAD = f"""
WITH polls AS (
    SELECT devif, {try_parse_timestamp("sample_time")} AS local_time, input_bps, output_bps FROM link_traffic
    WHERE ifadmin = 1 AND ifoper = 1 AND regexp_matches(lower(ifalias), '^bbolt_|{_MONITORED_LINK_PATTERN}')
        AND devif IS NOT NULL AND isfinite(input_bps) AND isfinite(output_bps)
        AND greatest(input_bps, output_bps) < pow(2, 63)
), candidates AS (
    SELECT *, timezone('America/Santiago', local_time) AS plain,
        to_timestamp(epoch(timezone('America/Santiago', local_time - INTERVAL 1 DAY)) + 86400)
            AS as_yesterday
    FROM polls WHERE local_time IS NOT NULL
)
SELECT devif,
    CASE WHEN timezone('America/Santiago', as_yesterday) = local_time
           OR timezone('America/Santiago', plain) <> local_time THEN as_yesterday ELSE plain
    END AS sampled_at,
    CAST(trunc(greatest(input_bps, 0)) AS BIGINT) AS input_bps,
    CAST(trunc(greatest(output_bps, 0)) AS BIGINT) AS output_bps,
    devif || '-' || strftime(timezone('America/Santiago', sampled_at), '%Y%m%d%H%M%S') AS id
FROM candidates
"""

DAILY_SPEEDS = """
SELECT file_date, devif, count(*) AS samples, max(ifspeed) / 1e6 AS capacidad_gbps
FROM link_traffic WHERE devif IS NOT NULL GROUP BY ALL
"""

INTERFACE_CHANGES = rf"""
WITH pairs AS (
    SELECT snapshot_date AS change_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM interface_snapshots) QUALIFY earlier IS NOT NULL
), lone AS (
    SELECT * FROM pairs JOIN interface_snapshots ON snapshot_date IN (change_date, earlier)
    WHERE devif IS NOT NULL AND ifadmin = 1 AND ifoper = 1 AND length(ifalias) > 20
        AND NOT regexp_matches(ifname, '\.\d+$')
        AND regexp_matches(lower(ifalias), 'bbolt_|{_MONITORED_LINK_PATTERN}')
    QUALIFY count(*) OVER (PARTITION BY change_date, devif,
        lower(regexp_replace(ifalias, '[^a-zA-Z0-9]', '', 'g'))) = 1
)
SELECT change_date, CASE WHEN snapshot_date = change_date THEN 'NEW' ELSE 'DELETE' END AS status,
    lone.devif, snapshot_date, operador, string_split(devname, '.')[1] AS devname, ifname, ifalias,
    capacidad_gbps
FROM lone LEFT JOIN ({DAILY_SPEEDS}) s ON s.devif = lone.devif AND s.file_date = snapshot_date
"""

INTERFACE_HISTORY_MERGE = """
WITH calendar AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM interface_snapshots)
), states AS (
    SELECT * FROM interface_snapshots JOIN calendar USING (snapshot_date) WHERE devif IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY devif, snapshot_date
        ORDER BY ifalias NULLS LAST, devname NULLS LAST, ifname NULLS LAST) = 1
)
SELECT devif, min(snapshot_date) AS valid_from, last(next_date ORDER BY n) AS valid_to,
    devname, ifname, ifalias
FROM (
    SELECT *,
        n - row_number() OVER (PARTITION BY devif, devname, ifname, ifalias ORDER BY n) AS island
    FROM states
) GROUP BY devif, devname, ifname, ifalias, island
"""

TRAFFIC_SNAPSHOT_ASOF = f"""
SELECT t.*, snapshot_date, operador, ifalias
FROM ({DAILY_SPEEDS}) t
LEFT JOIN interface_snapshots s ON s.devif = t.devif AND s.snapshot_date < t.file_date
QUALIFY row_number() OVER (PARTITION BY t.file_date, t.devif
    ORDER BY snapshot_date DESC, ifalias NULLS LAST, operador NULLS LAST) = 1
"""

ELEMENT_LISTING = r"""
WITH listings AS (
    SELECT file_name, landed_at, string_split(TRY(decode(file_bytes)), chr(10)) AS pieces,
        string_split(pieces[1], ';') AS headings
    FROM landed_files WHERE regexp_full_match(file_name, 'elements_\d+_\d{8}\.txt')
), body AS (
    SELECT DISTINCT file_name, landed_at, headings, string_split(unnest(pieces[2:]), ';') AS fields
    FROM listings
    WHERE len(pieces) >= 10 AND len(headings) = 6 AND len(list_distinct(headings)) = 6
        AND list_has_all(headings, ['Equipo', 'Puerta', 'Descripcion', 'Pestana'])
)
SELECT file_name, landed_at,
    fields[list_position(headings, 'Equipo')] AS equipo,
    fields[list_position(headings, 'Puerta')] AS puerta,
    fields[list_position(headings, 'Descripcion')] AS descripcion,
    fields[list_position(headings, 'Pestana')] AS pestana
FROM body WHERE len(fields) = 6
"""
