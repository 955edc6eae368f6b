"""DuckDB reference SQL for the access reports and radio planning queries."""

from towerline.queries.counters_sql import CELL_KPI_HOURLY
from towerline.queries.database_sql import CELL_KPI_DB
from towerline.queries.sql_phrases import bucket, finite, ratio

_MEASURES = ("vol", "thrput", "ccusers", "user_thrput")
_SERIES_KEY = "file_date, tech, site, cell, enodeid"


def _format_measures(template: str) -> str:
    return ", ".join(f"{template.format(name)} AS {name}" for name in _MEASURES)


def _feed_sql(*names: str) -> str:
    return f"""
    SELECT * REPLACE ({_format_measures(finite("{0}"))}) FROM cell_kpi_history
    WHERE feed IN ({", ".join(f"'{name}'" for name in names)})
    """


def _report_sql(feeds: tuple[str, str], sources: tuple[str, str], hourly: bool) -> str:
    """Build the eight-level report over ``sources`` for the dates present in both ``feeds``.

    Each level is a separate SELECT, and the rollups use plain GROUP BY clauses.
    """
    columns = "file_date, site, cell, tech, period_start_time, vol, thrput, ccusers, user_thrput"

    def period_rollup_sql(level: int, site: str, tech: str, users_agg: str) -> str:
        return f"""
        SELECT file_date, {level} AS total, {site} AS site, NULL AS cell, {tech} AS tech, period,
            sum(vol) AS vol, sum(thrput) AS thrput, {users_agg}(ccusers) AS ccusers,
            avg(user_thrput) AS user_thrput
        FROM pooled WHERE {"true" if tech == "NULL" else "tech IS NOT NULL"} GROUP BY ALL
        """

    def daily_rollup_sql(
        level: int, site: str, tech: str, sum_users: bool = False
    ) -> str:
        return f"""
        SELECT file_date, total, site, NULL, tech, CAST(file_date AS VARCHAR), sum(vol),
            max(thrput), {"sum(ccusers), NULL" if sum_users else "max(ccusers), avg(user_thrput)"}
        FROM ({period_rollup_sql(level, site, tech, "sum")}) GROUP BY file_date, total, site, tech
        """

    return f"""
    WITH pooled AS (
        SELECT file_date, site, cell, upper(tech) AS tech,
            strftime(period_start_time, '%Y-%m-%d %H:%M:%S') AS period,
            {_format_measures("coalesce({0}, 0)")}
        FROM (SELECT {columns} FROM ({sources[0]}) UNION ALL SELECT {columns} FROM ({sources[1]}))
        WHERE site IS NOT NULL AND cell IS NOT NULL AND CAST(period_start_time AS DATE) = file_date
            AND file_date IN (SELECT file_date FROM ({feeds[0]}))
            AND file_date IN (SELECT file_date FROM ({feeds[1]}))
    )
    SELECT file_date, 0 AS total, site, cell, tech, period, vol, thrput, ccusers, user_thrput
    FROM pooled
    UNION ALL {period_rollup_sql(1, "site", "tech", "max")}
    UNION ALL {period_rollup_sql(2, "site", "NULL", "max")}
    UNION ALL SELECT file_date, 10, max(site), cell, max(tech), CAST(file_date AS VARCHAR),
        sum(vol), max(thrput), max(ccusers), avg(user_thrput) FROM pooled GROUP BY file_date, cell
    UNION ALL {daily_rollup_sql(11, "site", "NULL")}
    UNION ALL {daily_rollup_sql(12, "site", "tech")}
    UNION ALL {daily_rollup_sql(13, "NULL", "tech", sum_users=hourly)}
    UNION ALL {daily_rollup_sql(14, "NULL", "NULL", sum_users=hourly)}
    """


_KEYED_DATABASE_FEED = f"""
SELECT * FROM ({_feed_sql("db_60")})
WHERE tech IS NOT NULL AND site IS NOT NULL AND cell IS NOT NULL AND enodeid IS NOT NULL
    AND period_start_time IS NOT NULL
"""

CELL_KPI_UPSAMPLE = f"""
WITH slots AS (
    SELECT {_SERIES_KEY}, {bucket("period_start_time", 15)} AS slot, {_format_measures("max({0})")}
    FROM ({_KEYED_DATABASE_FEED}) GROUP BY ALL
), grid AS (
    SELECT {_SERIES_KEY}, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot
    FROM slots GROUP BY {_SERIES_KEY}
)
SELECT {_SERIES_KEY}, slot AS period_start_time,
    {_format_measures("last_value({0} IGNORE NULLS) OVER so_far")}
FROM grid LEFT JOIN slots USING ({_SERIES_KEY}, slot)
WINDOW so_far AS (PARTITION BY {_SERIES_KEY} ORDER BY slot)
QUALIFY CAST(slot AS DATE) = file_date
"""

CELL_KPI_QUARTER_SPLIT = f"""
SELECT {_SERIES_KEY}, hour_start + to_minutes(unnest([0, 15, 30, 45])) AS period_start_time,
    vol / 4 AS vol, thrput, ccusers, user_thrput
FROM (
    SELECT {_SERIES_KEY}, date_trunc('hour', period_start_time) AS hour_start,
        {_format_measures("max({0})")}
    FROM ({_KEYED_DATABASE_FEED}) WHERE CAST(period_start_time AS DATE) = file_date GROUP BY ALL
)
"""

_HOURLY_FEEDS = (_feed_sql("file_60"), _feed_sql("db_60"))
_RECOMPUTED_FEEDS = (CELL_KPI_HOURLY, CELL_KPI_DB)

ACCESS_REPORT_HOURLY = _report_sql(_HOURLY_FEEDS, _HOURLY_FEEDS, hourly=True)
ACCESS_REPORT_FROM_COUNTERS = _report_sql(
    _RECOMPUTED_FEEDS, _RECOMPUTED_FEEDS, hourly=True
)
ACCESS_REPORT_15MIN = _report_sql(
    (_feed_sql("file_15"), _feed_sql("db_60")),
    (_feed_sql("file_15"), CELL_KPI_UPSAMPLE),
    hourly=False,
)

CELL_THROUGHPUT_MASKED = f"""
WITH readings AS ({_feed_sql("file_60")})
SELECT file_date, site, cell, period_start_time,
    CASE WHEN thrput <= greatest(limit_thrput, lower_neighbour) THEN thrput END AS thrput,
    limit_thrput
FROM readings JOIN (
    SELECT file_date, site, cell, quantile_cont(thrput, 0.9) AS limit_thrput,
        list(thrput ORDER BY thrput)[1 + 9 * (count(thrput) - 1) // 10] AS lower_neighbour
    FROM readings GROUP BY ALL
) USING (file_date, site, cell)
"""

HOURLY_ROWS = f"""
SELECT *, date_trunc('hour', period_start_time) AS hour_start FROM ({_feed_sql("file_60", "db_60")})
WHERE site IS NOT NULL AND cell IS NOT NULL AND CAST(period_start_time AS DATE) = file_date
"""

_CELL_HOURS = f"""
SELECT feed, cell, hour_start, max(vol) AS vol FROM ({HOURLY_ROWS})
WHERE vol IS NOT NULL GROUP BY ALL
"""

SITE_BUSY_HOUR = f"""
SELECT *, {ratio("busy_vol", "day_vol")} AS busy_share FROM (
    SELECT file_date, site, hour_start AS busy_hour, sum(coalesce(vol, 0)) AS busy_vol,
        sum(coalesce(ccusers, 0)) AS busy_users, count(DISTINCT cell) AS cells,
        sum(sum(coalesce(vol, 0))) OVER (PARTITION BY file_date, site) AS day_vol
    FROM ({HOURLY_ROWS}) GROUP BY file_date, site, hour_start
) QUALIFY row_number() OVER (PARTITION BY file_date, site ORDER BY busy_vol DESC, busy_hour) = 1
"""

TOP_LOADED_CELLS = f"""
SELECT file_date, tech,
    CAST(row_number() OVER (layer ORDER BY vol DESC, cell) AS INTEGER) AS place,
    cell, vol, peak_users, {ratio("vol", "sum(vol) OVER layer")} AS vol_share
FROM (
    SELECT file_date, upper(tech) AS tech, cell, sum(coalesce(vol, 0)) AS vol,
        max(coalesce(ccusers, 0)) AS peak_users
    FROM ({HOURLY_ROWS}) WHERE tech IS NOT NULL GROUP BY ALL
)
WINDOW layer AS (PARTITION BY file_date, tech) QUALIFY place <= 20
"""

SLEEPING_CELLS = f"""
WITH cell_hours AS ({_CELL_HOURS}), runs AS (
    SELECT feed, cell, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
        CAST(count(*) AS INTEGER) AS hours
    FROM (
        SELECT *, hour_start
            - to_hours(row_number() OVER (PARTITION BY feed, cell ORDER BY hour_start)) AS island
        FROM cell_hours WHERE vol = 0
    ) GROUP BY feed, cell, island HAVING count(*) >= 2
)
SELECT r.*, h.vol AS vol_before FROM runs r LEFT JOIN cell_hours h
    ON h.feed = r.feed AND h.cell = r.cell AND h.hour_start = r.first_hour - INTERVAL 1 HOUR
"""

SLEEPING_CELL_LOSSES = f"""
WITH cell_hours AS (
    SELECT *, hour(hour_start) AS clock, isodow(hour_start) > 5 AS weekend FROM ({_CELL_HOURS})
)
SELECT CAST(hour_start AS DATE) AS file_date, feed, cell, count(*) AS silent_hours,
    sum(coalesce(usual, 0)) AS lost_vol
FROM cell_hours LEFT JOIN (
    SELECT feed, cell, clock, weekend, median(vol) AS usual FROM cell_hours
    WHERE vol > 0 GROUP BY ALL
) USING (feed, cell, clock, weekend)
WHERE vol = 0 GROUP BY ALL
"""

SITE_WEEKLY_GROWTH = f"""
WITH daily AS (
    SELECT file_date, site, sum(coalesce(vol, 0)) AS vol FROM ({HOURLY_ROWS}) GROUP BY ALL
)
SELECT d.file_date, d.site, d.vol,
    max(e.vol) FILTER (e.file_date = d.file_date - 7) AS vol_week_before,
    {ratio("d.vol", "vol_week_before")} AS vol_ratio,
    avg(e.vol) FILTER (e.file_date > d.file_date - 7) AS mean_7d,
    CAST(count(*) FILTER (e.file_date > d.file_date - 7) AS INTEGER) AS days_7d
FROM daily d JOIN daily e ON e.site = d.site AND e.file_date BETWEEN d.file_date - 7 AND d.file_date
GROUP BY d.file_date, d.site, d.vol
"""

CELL_VOLUME_ANOMALIES = f"""
WITH cell_hours AS (
    SELECT *, hour(hour_start) AS clock, isodow(hour_start) > 5 AS weekend FROM ({_CELL_HOURS})
), centred AS (
    SELECT * FROM cell_hours JOIN (
        SELECT feed, cell, clock, weekend, median(vol) AS usual_vol FROM cell_hours
        GROUP BY ALL HAVING count(*) >= 7
    ) USING (feed, cell, clock, weekend)
)
SELECT feed, cell, hour_start, vol, usual_vol, spread, (vol - usual_vol) / spread AS score
FROM centred JOIN (
    SELECT feed, cell, clock, weekend, median(abs(vol - usual_vol)) AS spread
    FROM centred GROUP BY ALL
) USING (feed, cell, clock, weekend)
WHERE spread > 0 AND abs(vol - usual_vol) > 6 * spread
"""
