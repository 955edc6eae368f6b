"""DuckDB SQL equivalents of the counter queries, except those that decompress gzip files."""

from towerline.queries.sql_phrases import week_start, number, ratio, try_parse_timestamp

KPI_FAMILIES = "('1526726664', '1526726705', '1911816243', '1911816247')"
PERIOD_START_EXPR = try_parse_timestamp("result_time", "%Y-%m-%d %H:%M")
_LTE_NAME_PATTERN = r"'.*cell name=([0-9a-z_-]+_[345]g_[0-9a-z_-]+).*enodeb +id=(\d+)'"


def counter_files(table: str) -> str:
    """Build SQL that keeps rows with a valid counter file name and parses it into columns."""
    return rf"""
    SELECT *, CAST(period_start AS DATE) AS file_date FROM (
        SELECT *, split_part(file_name, '_', 1) AS host, split_part(file_name, '_', 3) AS family,
            TRY_CAST(split_part(file_name, '_', 4) AS INTEGER) AS minutes,
            {try_parse_timestamp("split_part(file_name, '_', 5)", "%Y%m%d%H%M")} AS period_start,
            {try_parse_timestamp("left(split_part(file_name, '_', 6), 12)", "%Y%m%d%H%M")} AS period_end
        FROM {table}
        WHERE regexp_full_match(
            file_name, 'HOST\d+_pmresult_\d+_(15|60)_\d{{12}}_\d{{12}}\.csv\.gz')
    ) WHERE period_start IS NOT NULL AND period_end IS NOT NULL
    """


def resolve_cell_names_sql(subquery: str, hourly: bool = False) -> str:
    gnodeb_name_expr = r"regexp_extract(lower(object_name), '.*gnode.*function +name=([0-9a-z_-]+)', 1)"
    tech_expr = (
        "split_part(cell, '_', 3)" if hourly else "upper(split_part(cell, '_', 3))"
    )
    return rf"""
    SELECT *,
        CASE WHEN form = 'line' THEN split_part(cell, '_', 1)
             WHEN form IS NOT NULL THEN split_part(cell, '_', 1) || '_' || split_part(cell, '_', 2)
        END AS site,
        CASE form WHEN 'stated' THEN {tech_expr} WHEN 'line' THEN '4G'
                  WHEN 'special' THEN '4G' WHEN 'station' THEN '5G' END AS tech
    FROM (
        SELECT *, CASE
            WHEN regexp_matches(cell, '^\d+[isp]?_\d{{3}}_[a-z0-9]+_[a-z0-9]+-\d+')
              OR regexp_matches(cell, '^m[a-z0-9]+_\d+_[a-z0-9]+_[a-z0-9]+-\d+') THEN 'stated'
            WHEN regexp_matches(cell, '^l\d+va\d+_\d+') THEN 'line'
            WHEN regexp_matches(cell, '^(toy|sae)_huawei[a-z0-9]+_[a-z0-9]+-\d+') THEN 'special'
            WHEN {not hourly} AND regexp_matches(cell, '^\d{{2}}_\d{{3}}_5g') THEN 'station'
        END AS form
        FROM (
            SELECT *,
                nullif(regexp_extract(lower(object_name), {_LTE_NAME_PATTERN}, 1)
                    || regexp_extract(lower(object_name), '.*label=([0-9a-z_-]+_3g_[0-9a-z_-]+)', 1)
                    || {"''" if hourly else gnodeb_name_expr}, '') AS cell,
                TRY_CAST(regexp_extract(lower(object_name), {_LTE_NAME_PATTERN}, 2) AS BIGINT) AS enodeid
            FROM ({subquery})
        )
    )
    """


def _unnest_readings_sql(subquery: str) -> str:
    return f"""
    SELECT *, entry.counter_id, {number("entry.reading")} AS reading, {PERIOD_START_EXPR} AS period_start_time
    FROM (SELECT * EXCLUDE (readings), unnest(readings) AS entry FROM ({subquery}))
    """


COUNTER_RECORDS = counter_files("counter_rows")
DELIVERIES = f"""
SELECT file_name, landed_at, host, family, minutes, period_start, period_end, file_date,
    count(*) AS records
FROM ({COUNTER_RECORDS}) GROUP BY ALL
"""

COUNTER_FILE_INGEST = f"""
SELECT file_name, host, family, minutes, file_date, period_start, period_end, landed_at,
    octet_length(file_bytes) AS size_bytes
FROM ({counter_files("landed_files")})
WHERE family IN (SELECT table_id FROM counter_dictionary WHERE counter_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at) = 1
"""

CELL_NAME_RESOLUTION = f"""
SELECT object_name, cell, enodeid, site, tech, count(*) AS records
FROM ({resolve_cell_names_sql("SELECT object_name FROM counter_rows WHERE object_name IS NOT NULL")})
GROUP BY ALL
"""

STREAM_CELL_KPI_UPSERT = f"""
SELECT file_date, site, cell, tech, period_start_time, vol, vol / 900 AS thrput, ccusers,
    {ratio("vol / 900", "ccusers")} AS user_thrput, last_landed_at
FROM (
    SELECT file_date, site, cell, tech, period_start_time, max(landed_at) AS last_landed_at,
        CASE tech WHEN '4G' THEN max(reading) FILTER (counter_id = '1526728261') / 1e6
                  ELSE max(reading) FILTER (counter_id = '1911816643') / 1000 END AS vol,
        coalesce(max(reading) FILTER (
            counter_id = CASE tech WHEN '4G' THEN '1526727379' ELSE '1911816772' END), 0) AS ccusers
    FROM ({_unnest_readings_sql(resolve_cell_names_sql(COUNTER_RECORDS))})
    WHERE minutes = 15 AND family IN {KPI_FAMILIES} AND tech IN ('4G', '5G')
        AND period_start_time IS NOT NULL
    GROUP BY file_date, site, cell, tech, period_start_time
)
"""

CELL_KPI_15MIN = f"SELECT * EXCLUDE (last_landed_at) FROM ({STREAM_CELL_KPI_UPSERT})"

CELL_KPI_HOURLY = f"""
WITH used AS (
    SELECT * FROM ({_unnest_readings_sql(resolve_cell_names_sql(COUNTER_RECORDS, hourly=True))})
    WHERE minutes = 60 AND family IN {KPI_FAMILIES}
        AND site IS NOT NULL AND enodeid IS NOT NULL AND period_start_time IS NOT NULL
), leading_rows AS (
    SELECT DISTINCT file_date, site, cell, tech, enodeid, period_start_time
    FROM (SELECT * FROM used QUALIFY family = min(family) OVER (PARTITION BY file_date))
), volumes AS (
    SELECT file_date, cell, enodeid, period_start_time, max(reading) / 1e6 AS vol
    FROM used WHERE family = '1526726664' AND counter_id = '1526728261' GROUP BY ALL
), users AS (
    SELECT file_date, cell, enodeid, period_start_time, max(reading) AS ccusers
    FROM used WHERE family = '1526726705' AND counter_id = '1526727379' GROUP BY ALL
)
SELECT file_date, site, cell, tech, enodeid, period_start_time, vol, vol / 3600 AS thrput, ccusers,
    {ratio("vol / 3600", "ccusers")} AS user_thrput
FROM leading_rows
LEFT JOIN volumes USING (file_date, cell, enodeid, period_start_time)
LEFT JOIN users USING (file_date, cell, enodeid, period_start_time)
"""

NAMED_COUNTER_VALUES = f"""
SELECT minutes, site, cell, tech, period_start_time, family, counter_id, counter_name,
    max(reading) AS reading
FROM ({_unnest_readings_sql(resolve_cell_names_sql(COUNTER_RECORDS))})
JOIN (
    SELECT table_id AS family, counter_id, max(counter_name) AS counter_name
    FROM counter_dictionary GROUP BY ALL
) USING (family, counter_id)
WHERE site IS NOT NULL AND period_start_time IS NOT NULL
GROUP BY ALL
"""

FILE_LEDGER_REPLAY = f"""
WITH RECURSIVE numbered AS (
    SELECT file_name, landed_at, to_hours(CASE minutes WHEN 15 THEN 72 ELSE 48 END) AS lifetime,
        row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS n
    FROM ({DELIVERIES})
), walk AS (
    SELECT file_name, landed_at, n, landed_at AS ledger_at FROM numbered WHERE n = 1
    UNION ALL
    SELECT d.file_name, d.landed_at, d.n,
        CASE WHEN d.landed_at >= w.ledger_at + d.lifetime THEN d.landed_at ELSE w.ledger_at END
    FROM walk w JOIN numbered d ON d.file_name = w.file_name AND d.n = w.n + 1
)
SELECT file_name, landed_at, landed_at = ledger_at AS taken, ledger_at FROM walk
"""

COUNTER_DELIVERY_LATENESS = f"""
SELECT file_name, landed_at,
    strftime(period_start, '%Y%m%d') AS day_key, strftime(period_start, '%Y%m%d%H') AS hour_key,
    {week_start("period_start")} AS week_start,
    file_date + to_hours(23 + CASE minutes WHEN 15 THEN 12 ELSE 7 END) AS closing_run,
    landed_at > closing_run AS missed,
    CAST(floor((epoch_us(landed_at) - epoch_us(period_end)) / 1e6) AS BIGINT) AS delay_seconds,
    records
FROM ({DELIVERIES})
"""

COUNTER_FEED_COMPLETENESS = f"""
WITH delivered AS ({DELIVERIES}), streams AS (
    SELECT file_date, host, family, minutes, list(DISTINCT period_start) AS starts,
        count(*) AS deliveries, count(*) - count(DISTINCT file_name) AS redeliveries
    FROM delivered GROUP BY ALL
)
SELECT file_date, host, family, minutes, len(starts) AS periods, count(*) AS expected_periods,
    count(*) FILTER (NOT list_contains(starts, period_start)) AS missing_periods,
    min(period_start) FILTER (NOT list_contains(starts, period_start)) AS first_missing,
    deliveries, redeliveries
FROM streams
JOIN (SELECT DISTINCT file_date, minutes, period_start FROM delivered) USING (file_date, minutes)
GROUP BY ALL
"""

COUNTER_REDELIVERY_CONFLICTS = f"""
SELECT *, latest_reading < max_reading AS corrected_down FROM (
    SELECT file_name, object_name, period_start_time, counter_id,
        count(DISTINCT landed_at) AS deliveries,
        min(reading) AS min_reading, max(reading) AS max_reading,
        first(reading ORDER BY landed_at DESC, reading DESC) AS latest_reading
    FROM ({_unnest_readings_sql("SELECT * FROM counter_rows")})
    WHERE object_name IS NOT NULL AND period_start_time IS NOT NULL
        AND counter_id IS NOT NULL AND reading IS NOT NULL
    GROUP BY ALL
) WHERE min_reading < max_reading
"""
