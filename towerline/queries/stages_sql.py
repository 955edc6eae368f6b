"""DuckDB SQL equivalents of the individual pipeline stages."""

from towerline.queries.access_sql import HOURLY_ROWS
from towerline.queries.catalog_sql import LINK_CATALOG_CLEAN
from towerline.queries.counters_sql import (
    DELIVERIES,
    KPI_FAMILIES,
    PERIOD_START_EXPR,
    COUNTER_RECORDS,
    resolve_cell_names_sql,
)
from towerline.queries.database_sql import (
    DB_COUNTER_EXTRACT,
    PARSED_OBJECT_PATHS,
    TIMESTAMPED_COUNTERS,
    extract_site_sql,
)
from towerline.queries.interfaces_sql import DAILY_SPEEDS
from towerline.queries.links_sql import LINK_SERIES_V2, TIMESTAMPED_POLLS
from towerline.queries.sql_phrases import bucket, finite, non_negative
from towerline.schemas import KNOWN_COUNTERS


def _format_rates(template: str) -> str:
    return ", ".join(
        f"{template.format(rate)} AS {rate}" for rate in ("input_bps", "output_bps")
    )


_POLLS_FROM_CLAUSE = f"""
FROM (
    SELECT file_date, devif, polled_at AS slot, {_format_rates(non_negative("{0}"))}
    FROM ({TIMESTAMPED_POLLS})
) WINDOW link_day AS (PARTITION BY file_date, devif)
"""
_IQR_OUTLIER_CONDITION = """
{0} > 2.5 * quantile_cont({0}, 0.75) OVER link_day - 1.5 * quantile_cont({0}, 0.25) OVER link_day
"""

IMPUTE_GROUP_MEAN = f"""
SELECT file_date, devif, slot, {_format_rates("coalesce({0}, avg({0}) OVER link_day)")} {_POLLS_FROM_CLAUSE}
"""

ACTIVE_LINKS = f"SELECT * {_POLLS_FROM_CLAUSE} QUALIFY avg(greatest(input_bps, output_bps)) OVER link_day > 5e6"

REPLACE_IQR_OUTLIERS = f"""
SELECT file_date, devif, slot,
    {_format_rates(f"CASE WHEN {_IQR_OUTLIER_CONDITION} THEN avg({{0}}) OVER link_day ELSE {{0}} END")}
{_POLLS_FROM_CLAUSE}
"""

RESAMPLE_MAX = f"""
SELECT file_date, devif, {bucket("polled_at", 5)} AS slot, {_format_rates(f"max({finite('{0}')})")}
FROM ({TIMESTAMPED_POLLS}) GROUP BY ALL
"""

PIVOT_TIME = LINK_SERIES_V2

COINCIDENT_PEAK = f"""
WITH series AS ({LINK_SERIES_V2}), listed AS ({LINK_CATALOG_CLEAN}), capacities AS (
    SELECT file_date, direccion, empresa, sum(coalesce(capacidad, 0)) AS capacidad
    FROM (SELECT DISTINCT file_date, devif, direccion FROM series) JOIN listed USING (devif)
    GROUP BY ALL
)
SELECT file_date, direccion, empresa, capacidad, max(mbps) AS bw_mbps
FROM capacities JOIN (
    SELECT file_date, direccion, empresa, slot, sum(mbps) AS mbps
    FROM series JOIN listed USING (devif) GROUP BY ALL
) USING (file_date, direccion, empresa) GROUP BY ALL
"""

MODAL_DATE = f"""
SELECT file_date, CAST(polled_at AS DATE) AS fecha FROM ({TIMESTAMPED_POLLS}) GROUP BY file_date, fecha
QUALIFY row_number() OVER (
    PARTITION BY file_date ORDER BY count(DISTINCT polled_at) DESC, fecha) = 1
"""

ATTACH_CAPACITY = f"""
SELECT snapshot_date, s.* EXCLUDE (snapshot_date), capacidad_gbps FROM interface_snapshots s
LEFT JOIN ({DAILY_SPEEDS}) t ON t.devif = s.devif AND t.file_date = s.snapshot_date
"""

SNAPSHOT_DIFF = """
SELECT change_date, CASE WHEN snapshot_date = change_date THEN 'NEW' ELSE 'DELETE' END AS status,
    devif, ifalias
FROM (
    SELECT snapshot_date AS change_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM interface_snapshots) QUALIFY earlier IS NOT NULL
) JOIN interface_snapshots ON snapshot_date IN (change_date, earlier)
QUALIFY count(*) OVER (PARTITION BY change_date, devif, ifalias) = 1
"""

CLOSED_PERIODS = f"SELECT * EXCLUDE (extracted_rows) FROM ({DB_COUNTER_EXTRACT})"

SELECT_KNOWN_COUNTERS = f"""
SELECT source_table, hour_start, coalesce(nrcel_gid, lncel_id, wcel_id) AS co_gid,
    period AS period_start_time,
    {", ".join(f"{finite(name)} AS {name}" for name in KNOWN_COUNTERS)}
FROM ({TIMESTAMPED_COUNTERS})
"""

UNPLACED_OBJECTS = f"""
SELECT snapshot_date, count(*) AS objects, count(*) - count(tech) AS without_tech,
    count(*) - count({extract_site_sql("lower")}) AS without_site
FROM network_objects LEFT JOIN ({PARSED_OBJECT_PATHS}) USING (co_dn)
WHERE co_dn IS NOT NULL AND co_name IS NOT NULL GROUP BY snapshot_date
"""

EXCLUDE_PROCESSED = f"""
SELECT file_name, landed_at FROM ({DELIVERIES})
QUALIFY landed_at >= min(landed_at) OVER (PARTITION BY file_name)
    + to_hours(CASE minutes WHEN 15 THEN 72 ELSE 48 END)
"""

REJECTED_COUNTER_RECORDS = f"""
SELECT file_date, object_name,
    CASE WHEN {PERIOD_START_EXPR} IS NULL THEN 'invalid_time' WHEN site IS NULL THEN 'unresolved_name'
    END AS reason,
    count(*) AS records
FROM ({resolve_cell_names_sql(COUNTER_RECORDS)})
WHERE minutes = 15 AND family IN {KPI_FAMILIES} AND reason IS NOT NULL GROUP BY ALL
"""

_HOURLY_CELL_KPIS = f"""
SELECT file_date, site, cell, upper(tech) AS tech, period_start_time, coalesce(vol, 0) AS vol,
    coalesce(thrput, 0) AS thrput, coalesce(ccusers, 0) AS ccusers,
    coalesce(user_thrput, 0) AS user_thrput
FROM ({HOURLY_ROWS})
"""

SITE_PERIOD_ROLLUP = f"""
SELECT file_date, CAST(1 + grouping(tech) AS INTEGER) AS total, site, tech, period_start_time,
    sum(vol) AS vol, sum(thrput) AS thrput, max(ccusers) AS ccusers, avg(user_thrput) AS user_thrput
FROM ({_HOURLY_CELL_KPIS}) GROUP BY file_date, site, period_start_time, ROLLUP (tech)
HAVING total = 2 OR tech IS NOT NULL
"""

CELL_DAY_ROLLUP = f"""
SELECT file_date, cell, 10 AS total, max(site) AS site, max(tech) AS tech, sum(vol) AS vol,
    max(thrput) AS thrput, max(ccusers) AS ccusers, avg(user_thrput) AS user_thrput
FROM ({_HOURLY_CELL_KPIS}) GROUP BY file_date, cell
"""

BUSY_PERIOD_ROLLUP = f"""
SELECT file_date, total, site, tech, sum(vol) AS vol, max(thrput) AS thrput,
    max(ccusers) AS ccusers, avg(user_thrput) AS user_thrput
FROM (
    SELECT file_date, [12, 11, 13, 14][1 + grouping(site, tech)] AS total, site, tech,
        sum(vol) AS vol, sum(thrput) AS thrput, sum(ccusers) AS ccusers,
        avg(user_thrput) AS user_thrput
    FROM ({_HOURLY_CELL_KPIS}) GROUP BY file_date, period_start_time, CUBE (site, tech)
) WHERE total IN (11, 14) OR tech IS NOT NULL GROUP BY ALL
"""
