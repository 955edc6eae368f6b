"""DuckDB SQL equivalents of the inventory and database feed queries."""

from towerline.queries.sql_phrases import finite, ratio, try_parse_timestamp
from towerline.schemas import KNOWN_COUNTERS

_SITE_PATTERNS = (r"'^(\d+)([ispISP])?.*(\d{3})'", r"'^([A-Z]+)(\d+)?[A-Z_](\d{3})'")


def extract_site_sql(case_function: str) -> str:
    when_clauses = (
        f"""WHEN regexp_matches(co_name, {pattern}) THEN regexp_extract(co_name, {pattern}, 1)
            || {case_function}(regexp_extract(co_name, {pattern}, 2))
            || '_' || regexp_extract(co_name, {pattern}, 3)"""
        for pattern in _SITE_PATTERNS
    )
    return f"CASE {' '.join(when_clauses)} END"


PARSED_OBJECT_PATHS = """
SELECT co_dn, string_agg(name || '=' || content, '/' ORDER BY name) AS components,
    CASE WHEN bool_or(name = 'BSC') THEN '2G' WHEN bool_or(name = 'RNC') THEN '3G'
         WHEN bool_or(name = 'NRBTS') THEN '5G' WHEN bool_or(name = 'MRBTS') THEN '4G' END AS tech,
    bool_or(name IN ('NRCEL', 'LNCEL', 'WCEL')) AS is_cell
FROM (
    SELECT co_dn, string_split(segment, '-')[1] AS name, string_split(segment, '-')[2] AS content
    FROM (
        SELECT co_dn, unnest(segments) AS segment, generate_subscripts(segments, 1) AS n
        FROM (SELECT DISTINCT co_dn, string_split(co_dn, '/') AS segments FROM network_objects)
    )
    WHERE n > 1
    QUALIFY row_number() OVER (PARTITION BY co_dn, name ORDER BY n DESC) = 1
)
WHERE content IS NOT NULL GROUP BY co_dn
"""

OBJECT_INVENTORY_DAILY = f"""
SELECT snapshot_date + 1 AS inventory_date, co_gid, co_dn, co_name, components, tech,
    {extract_site_sql("lower")} AS site
FROM network_objects JOIN ({PARSED_OBJECT_PATHS}) USING (co_dn)
WHERE tech IS NOT NULL AND site IS NOT NULL
"""

CELL_INVENTORY = f"""
SELECT snapshot_date, co_gid, {extract_site_sql("")} AS site, co_name AS cell, tech, co_dn
FROM network_objects JOIN ({PARSED_OBJECT_PATHS}) USING (co_dn)
WHERE co_gid IS NOT NULL AND is_cell AND tech IS NOT NULL AND NOT starts_with(site, '730')
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, co_gid ORDER BY db_instance, co_name, co_dn) = 1
"""

OBJECT_INVENTORY_CHANGES = """
WITH states AS (
    SELECT * FROM network_objects WHERE co_gid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, co_gid
        ORDER BY db_instance, co_name NULLS LAST, co_dn NULLS LAST) = 1
), pairs AS (
    SELECT snapshot_date AS change_date,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM network_objects) QUALIFY previous_date IS NOT NULL
), earlier AS (
    SELECT pairs.*, co_gid, true AS was, co_name AS old_name, co_dn AS old_dn
    FROM pairs JOIN states ON snapshot_date = previous_date
), later AS (
    SELECT pairs.*, co_gid, true AS stays, co_name AS new_name, co_dn AS new_dn
    FROM pairs JOIN states ON snapshot_date = change_date
)
SELECT change_date, previous_date, co_gid,
    CASE WHEN was IS NULL THEN 'NEW' WHEN stays IS NULL THEN 'DELETE' ELSE 'CHANGE' END AS status,
    old_name, old_dn, new_name, new_dn
FROM earlier FULL JOIN later USING (change_date, previous_date, co_gid)
WHERE status <> 'CHANGE' OR old_name IS DISTINCT FROM new_name OR old_dn IS DISTINCT FROM new_dn
"""

TIMESTAMPED_COUNTERS = f"""
SELECT *, date_trunc('hour', period) AS hour_start
FROM (SELECT *, {try_parse_timestamp("period_start_time")} AS period FROM db_counters)
WHERE period IS NOT NULL
"""

DB_COUNTER_EXTRACT = f"""
WITH table_hours AS (
    SELECT source_table, hour_start, count(*) AS source_rows,
        CAST(count(DISTINCT db_instance) AS INTEGER) AS instances
    FROM ({TIMESTAMPED_COUNTERS}) GROUP BY ALL
)
SELECT h.*, n.hour_start IS NOT NULL AS closed,
    CASE WHEN n.hour_start IS NOT NULL THEN h.source_rows ELSE 0 END AS extracted_rows
FROM table_hours h LEFT JOIN table_hours n
    ON n.source_table = h.source_table AND n.hour_start = h.hour_start + INTERVAL 1 HOUR
"""

DB_COUNTER_MERGE = f"""
SELECT coalesce(nrcel_gid, lncel_id, wcel_id) AS co_gid, period AS period_start_time,
    {", ".join(f"max({finite(counter)}) AS {counter}" for counter in KNOWN_COUNTERS)}
FROM ({TIMESTAMPED_COUNTERS}) JOIN ({DB_COUNTER_EXTRACT}) USING (source_table, hour_start)
WHERE closed AND co_gid IS NOT NULL AND source_table IN (
    SELECT source_table FROM db_counters
    WHERE coalesce({", ".join(map(finite, KNOWN_COUNTERS))}) IS NOT NULL)
GROUP BY co_gid, period
"""

_QCI_SUM = " + ".join(f"coalesce(ip_tput_vol_dl_qci_{qci}, 0)" for qci in range(1, 10))
_CELL_KPIS_WITH_DN = f"""
SELECT snapshot_date AS file_date, site, cell, tech, i.co_gid AS enodeid, period_start_time,
    CASE tech WHEN '4G' THEN ({_QCI_SUM}) / 1e6
        ELSE (received_hs_macd_bits + 8 * (mc_hsdpa_orig_data_pri + mc_hsdpa_orig_data_sec)) / 1000
    END AS vol,
    vol / 3600 AS thrput,
    CASE tech WHEN '4G' THEN coalesce(rrc_connected_ue_max, 0) ELSE max_hsdpa_users_in_cell
    END AS ccusers,
    CASE tech WHEN '4G' THEN {ratio("thrput", "ccusers")}
        ELSE {ratio("4 * hsdpa_orig_data", "hsdpa_buff_with_data_per_tti")}
    END AS user_thrput,
    co_dn
FROM ({DB_COUNTER_MERGE}) m
JOIN ({CELL_INVENTORY}) i ON i.co_gid = m.co_gid AND snapshot_date = CAST(period_start_time AS DATE)
WHERE tech IN ('3G', '4G')
"""

CELL_KPI_DB = f"SELECT * EXCLUDE (co_dn) FROM ({_CELL_KPIS_WITH_DN})"
CELL_KPI_DB_FROM_EXTRACTS = CELL_KPI_DB

CELL_CAPACITY_REVIEW = f"""
WITH loads AS (
    SELECT k.*, dl_prb_util_tti_mean AS used
    FROM ({CELL_KPI_DB}) k JOIN ({DB_COUNTER_MERGE}) m
        ON co_gid = enodeid AND m.period_start_time = k.period_start_time
    WHERE tech = '4G' AND used IS NOT NULL
), peaks AS (
    SELECT file_date, enodeid, site, cell, count(*) AS periods,
        count(*) FILTER (used >= 80) AS congested_periods, max(used) AS peak_load,
        first(period_start_time ORDER BY used DESC, period_start_time) AS busy_period,
        first(user_thrput ORDER BY used DESC, period_start_time) AS user_thrput
    FROM loads GROUP BY ALL
)
SELECT p.*, o.enodeid AS relief_enodeid, o.used AS relief_load,
    CASE WHEN peak_load < 80 THEN 'none' WHEN (peak_load + o.used) / 2 < 80 THEN 'rebalance'
        ELSE 'expand' END AS action
FROM peaks p LEFT JOIN loads o
    ON o.site = p.site AND o.period_start_time = busy_period AND o.enodeid <> p.enodeid
QUALIFY row_number() OVER (PARTITION BY p.file_date, p.enodeid ORDER BY o.used, o.enodeid) = 1
"""

DB_UNMATCHED_CELLS = f"""
WITH reported AS (
    SELECT CAST(period_start_time AS DATE) AS file_date, co_gid, count(*) AS periods
    FROM ({DB_COUNTER_MERGE}) GROUP BY ALL
), listed AS (
    SELECT snapshot_date AS file_date, co_gid, cell, tech FROM ({CELL_INVENTORY})
    WHERE snapshot_date IN (SELECT file_date FROM reported)
), one_sided AS (
    SELECT file_date, co_gid, cell IS NOT NULL AS in_inventory, coalesce(periods, 0) AS periods,
        cell, tech
    FROM reported FULL JOIN listed USING (file_date, co_gid)
    WHERE reported.periods IS NULL OR cell IS NULL
)
SELECT *, EXISTS (
    SELECT 1 FROM network_objects o WHERE o.snapshot_date = s.file_date AND o.co_gid = s.co_gid
) AS in_object_table
FROM one_sided s
"""

OBJECT_TREE_TRAFFIC = f"""
WITH below AS (
    SELECT *, array_to_string(string_split(co_dn, '/')[1:depth], '/') AS ancestor_dn
    FROM (SELECT *, unnest(range(1, len(string_split(co_dn, '/')))) AS depth FROM ({_CELL_KPIS_WITH_DN}))
), peaks AS (
    SELECT file_date, ancestor_dn, max(thrput) AS peak_thrput
    FROM (
        SELECT file_date, ancestor_dn, period_start_time, sum(coalesce(thrput, 0)) AS thrput
        FROM below GROUP BY ALL
    ) GROUP BY ALL
)
SELECT file_date, ancestor_dn, CAST(depth AS INTEGER) AS depth, count(DISTINCT enodeid) AS cells,
    sum(coalesce(vol, 0)) AS vol, peak_thrput
FROM below JOIN peaks USING (file_date, ancestor_dn) GROUP BY ALL
"""
