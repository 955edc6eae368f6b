"""DuckDB SQL equivalents of the bandwidth reports and capacity planning queries."""

from towerline.queries.catalog_sql import LINK_CATALOG_CLEAN
from towerline.queries.sql_phrases import (
    bucket,
    finite,
    week_start,
    non_negative,
    ratio,
    strip_whitespace,
    try_parse_timestamp,
)

TIMESTAMPED_POLLS = f"""
SELECT * FROM (SELECT *, {try_parse_timestamp("sample_time")} AS polled_at FROM link_traffic)
WHERE devif IS NOT NULL AND polled_at IS NOT NULL
"""

VALID_SAMPLES = f"""
SELECT file_date, devif, polled_at,
    {non_negative("input_bps")} / 1e6 AS rate_in, {non_negative("output_bps")} / 1e6 AS rate_out
FROM ({TIMESTAMPED_POLLS})
"""

IMPUTED_SAMPLES = f"""
SELECT file_date, devif, polled_at,
    CAST(rate_in IS NULL AS INTEGER) + CAST(rate_out IS NULL AS INTEGER) AS bad_values,
    coalesce(rate_in, mean_in) AS rate_in, coalesce(rate_out, mean_out) AS rate_out
FROM ({VALID_SAMPLES}) JOIN (
    SELECT file_date, devif, avg({non_negative("input_bps")}) / 1e6 AS mean_in,
        avg({non_negative("output_bps")}) / 1e6 AS mean_out
    FROM ({TIMESTAMPED_POLLS}) GROUP BY ALL
) USING (file_date, devif)
"""

_ENABLED_SAMPLES = f"""
SELECT file_date, devif, polled_at,
    {finite("input_bps")} / 1e6 AS rate_in, {finite("output_bps")} / 1e6 AS rate_out
FROM ({TIMESTAMPED_POLLS})
WHERE ifadmin = 1 AND NOT list_contains([coalesce(devname, ''), coalesce(ifname, ''),
    coalesce(ifalias, '')], 'nan')
"""


def _unpivot_directions_sql(relation: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT file_date, devif, polled_at, unnest(['IN', 'OUT']) AS direccion,
            unnest([rate_in, rate_out]) AS rate
        FROM {relation}
    ) WHERE rate IS NOT NULL
    """


def _with_iqr_fence_sql(relation: str) -> str:
    return f"""
    SELECT * FROM ({_unpivot_directions_sql(relation)}) JOIN (
        SELECT file_date, devif, direccion, avg(rate) AS mean, quantile_cont(rate, 0.75)
            + 1.5 * (quantile_cont(rate, 0.75) - quantile_cont(rate, 0.25)) AS fence
        FROM ({_unpivot_directions_sql(relation)}) GROUP BY ALL
    ) USING (file_date, devif, direccion)
    """


def _series_sql(samples_query: str, slot_expr: str, replacement_expr: str) -> str:
    return f"""
    WITH samples AS ({samples_query}), active AS (
        SELECT * FROM samples SEMI JOIN (
            SELECT file_date, devif FROM samples
            WHERE devif IN (SELECT devif FROM ({LINK_CATALOG_CLEAN}))
            GROUP BY ALL HAVING favg(greatest(rate_in, rate_out)) > 5
        ) USING (file_date, devif)
    )
    SELECT file_date, devif, direccion, {slot_expr} AS slot,
        max(CASE WHEN rate > fence THEN {replacement_expr} ELSE rate END) AS mbps
    FROM ({_with_iqr_fence_sql("active")}) GROUP BY ALL
    """


LINK_SERIES_V2 = _series_sql(IMPUTED_SAMPLES, bucket("polled_at", 5), "mean")
LINK_SERIES_V3 = _series_sql(_ENABLED_SAMPLES, "polled_at", "trunc(mean)")

LINK_ACTIVITY_AUDIT = f"""
WITH filled AS ({IMPUTED_SAMPLES})
SELECT file_date, devif, samples, bad_values,
    coalesce(devif IN (SELECT devif FROM ({LINK_CATALOG_CLEAN})), false) AS catalogued,
    mean_mbps, coalesce(mean_mbps > 5, false) AS active,
    coalesce(outliers_in, 0) AS outliers_in, coalesce(outliers_out, 0) AS outliers_out
FROM (
    SELECT file_date, devif, count(*) AS samples, CAST(sum(bad_values) AS BIGINT) AS bad_values,
        favg(greatest(rate_in, rate_out)) AS mean_mbps
    FROM filled GROUP BY ALL
) LEFT JOIN (
    SELECT file_date, devif, count(*) FILTER (direccion = 'IN') AS outliers_in,
        count(*) FILTER (direccion = 'OUT') AS outliers_out
    FROM ({_with_iqr_fence_sql("filled")}) WHERE rate > fence GROUP BY ALL
) USING (file_date, devif)
"""

_LABEL_COLUMNS = (
    "empresa instancia_0 instancia_1 instancia_2 localidad_a extremo_a pta_a descripcion "
    "localidad_b extremo_b"
).split()
_TIER_COLUMNS = "instancia_0, instancia_1, instancia_2"
_ROLLUP_LEVELS = {
    1: f"empresa, {_TIER_COLUMNS}, localidad_a, extremo_a",
    2: f"empresa, {_TIER_COLUMNS}",
    3: "empresa, instancia_0, instancia_1",
    4: _TIER_COLUMNS,
    5: f"empresa, {_TIER_COLUMNS}, localidad_a",
    6: "empresa, instancia_0",
    7: "instancia_0",
    8: "instancia_0, instancia_1",
    9: _TIER_COLUMNS,
    101: f"{_TIER_COLUMNS}, extremo_a, extremo_b",
    102: f"{_TIER_COLUMNS}, extremo_a, localidad_b",
    103: f"{_TIER_COLUMNS}, extremo_a, extremo_b",
    104: f"empresa, {_TIER_COLUMNS}, extremo_a, localidad_b",
    105: f"empresa, {_TIER_COLUMNS}, localidad_b",
    106: f"{_TIER_COLUMNS}, extremo_a, extremo_b",
    107: f"{_TIER_COLUMNS}, extremo_b",
    108: f"empresa, {_TIER_COLUMNS}, extremo_b",
}


def _subtotal_sql(level: int, keys: str) -> str:
    labels = ", ".join(name if name in keys else "NULL" for name in _LABEL_COLUMNS)
    endpoint_filter = f"{keys.split()[-1]} <> 'unknow'" if level > 100 else "true"
    return f"""
    SELECT period, {level}, {labels}, direccion, capacidad, bw_mbps
    FROM (
        SELECT period, direccion, {keys}, sum(coalesce(capacidad, 0)) AS capacidad
        FROM details WHERE {endpoint_filter} GROUP BY ALL
    ) JOIN (
        SELECT period, direccion, {keys}, max(mbps) AS bw_mbps
        FROM (SELECT period, direccion, {keys}, slot, sum(mbps) AS mbps FROM paired GROUP BY ALL)
        GROUP BY ALL
    ) USING (period, direccion, {keys})
    """


def _report_sql(series_query: str, period_expr: str, period_alias: str) -> str:
    """Build the report SQL for all 18 aggregation levels, using a plain GROUP BY per level."""
    return f"""
    WITH series AS (SELECT *, {period_expr} AS period FROM ({series_query})),
    listed AS ({LINK_CATALOG_CLEAN}),
    paired AS (SELECT * FROM series JOIN listed USING (devif)),
    details AS (
        SELECT *, {period_expr} AS period
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT file_date) FROM link_traffic)) AS file_date
            FROM listed
        ) LEFT JOIN (
            SELECT file_date, devif, direccion, max(mbps) AS bw_mbps FROM series GROUP BY ALL
        ) USING (file_date, devif)
    ), dates AS (
        SELECT period, CAST(slot AS DATE) AS fecha FROM series GROUP BY period, fecha
        QUALIFY row_number() OVER (
            PARTITION BY period ORDER BY count(DISTINCT slot) DESC, fecha) = 1
    )
    SELECT period AS {period_alias}, total, {", ".join(_LABEL_COLUMNS)}, direccion, fecha, capacidad, bw_mbps
    FROM (
        SELECT period, 0 AS total, {", ".join(_LABEL_COLUMNS)}, direccion, capacidad, bw_mbps FROM details
        UNION ALL {" UNION ALL ".join(_subtotal_sql(level, keys) for level, keys in _ROLLUP_LEVELS.items())}
    ) LEFT JOIN dates USING (period)
    """


BANDWIDTH_DAILY_V2 = _report_sql(LINK_SERIES_V2, "file_date", "file_date")
BANDWIDTH_DAILY_V3 = _report_sql(LINK_SERIES_V3, "file_date", "file_date")
BANDWIDTH_WEEKLY = _report_sql(LINK_SERIES_V3, week_start("file_date"), "week_start")

LINK_MATRIX_EXPORT = f"""
WITH series AS ({LINK_SERIES_V2}), grid AS (
    SELECT file_date, devif, direccion,
        CAST(count(*) FILTER (CAST(slot AS DATE) <> file_date) AS INTEGER) AS other_slots,
        max(mbps) AS peak_mbps
    FROM series GROUP BY ALL
)
SELECT file_date, devif, direccion, list(mbps ORDER BY slot) AS mbps_by_slot,
    CAST(count(mbps) AS INTEGER) AS filled_slots, other_slots, peak_mbps
FROM (SELECT *, file_date + to_minutes(5 * unnest(range(288))) AS slot FROM grid)
LEFT JOIN series USING (file_date, devif, direccion, slot) GROUP BY ALL
"""

_CAPACITIES = f"SELECT devif, max(capacidad) AS capacidad FROM ({LINK_CATALOG_CLEAN}) GROUP BY ALL"

LINK_UTILIZATION_DAILY = f"""
SELECT *, {ratio("peak_mbps", "capacidad")} AS peak_utilization,
    {ratio("mean_mbps", "capacidad")} AS mean_utilization
FROM (
    SELECT file_date, devif, direccion, count(*) AS slots, max(mbps) AS peak_mbps,
        first(slot ORDER BY round(mbps, 8) DESC, slot) AS peak_slot, avg(mbps) AS mean_mbps
    FROM ({LINK_SERIES_V2}) GROUP BY ALL
) JOIN ({_CAPACITIES}) USING (devif)
"""

TIER_WEEKLY_UTILIZATION = f"""
WITH members AS (
    SELECT * FROM (
        SELECT {week_start("file_date")} AS week_start, devif, direccion, slot, max(mbps) AS mbps
        FROM ({LINK_SERIES_V2}) GROUP BY ALL
    ) JOIN (
        SELECT devif, {_TIER_COLUMNS}, coalesce(max(capacidad), 0) AS capacidad
        FROM ({LINK_CATALOG_CLEAN}) GROUP BY ALL
    ) USING (devif)
), separate AS (
    SELECT week_start, {_TIER_COLUMNS}, direccion, count(*) AS links, sum(capacidad) AS capacidad,
        sum(peak) AS sum_of_peaks
    FROM (SELECT * EXCLUDE (slot, mbps), max(mbps) AS peak FROM members GROUP BY ALL) GROUP BY ALL
), together AS (
    SELECT week_start, {_TIER_COLUMNS}, direccion, max(mbps) AS bw_mbps
    FROM (SELECT week_start, {_TIER_COLUMNS}, direccion, slot, sum(mbps) AS mbps FROM members GROUP BY ALL)
    GROUP BY ALL
)
SELECT week_start, {_TIER_COLUMNS}, direccion, links, capacidad, bw_mbps, sum_of_peaks,
    {ratio("bw_mbps", "capacidad")} AS utilization
FROM separate JOIN together USING (week_start, {_TIER_COLUMNS}, direccion)
"""

_RAW_SLOTS = f"""
SELECT devif, direccion, {bucket("polled_at", 5)} AS slot, max(rate) AS mbps
FROM ({_unpivot_directions_sql(f"({VALID_SAMPLES})")}) GROUP BY ALL
"""

LINK_PERCENTILE_95 = f"""
SELECT CAST(date_trunc('month', slot) AS DATE) AS month_start, devif, direccion, count(*) AS slots,
    quantile_cont(mbps, 0.95) AS p95_mbps, max(mbps) AS max_mbps
FROM ({_RAW_SLOTS}) GROUP BY ALL
"""

LINK_CONGESTION_EPISODES = f"""
SELECT devif, direccion, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slots,
    max(mbps / capacidad) AS peak_utilization
FROM (
    SELECT *, slot
        - to_minutes(5 * row_number() OVER (PARTITION BY devif, direccion ORDER BY slot)) AS island
    FROM (SELECT devif, direccion, slot, max(mbps) AS mbps FROM ({LINK_SERIES_V2}) GROUP BY ALL)
    JOIN ({_CAPACITIES}) USING (devif)
    WHERE capacidad > 0 AND mbps >= 0.8 * capacidad
) GROUP BY devif, direccion, island HAVING count(*) >= 3
"""

LINK_AVAILABILITY_DAILY = f"""
SELECT sample_date, devif, CAST(count(*) AS INTEGER) AS polled_slots,
    CAST(date_diff('minute', min(slot), max(slot)) // 5 + 1 - count(*) AS INTEGER) AS missing_slots,
    CAST(coalesce(max(date_diff('minute', earlier, slot) // 5 - 1), 0) AS INTEGER) AS longest_gap,
    CAST(count(*) FILTER (down) AS INTEGER) AS down_slots,
    (polled_slots - down_slots) / polled_slots AS availability
FROM (
    SELECT *, lag(slot) OVER (PARTITION BY sample_date, devif ORDER BY slot) AS earlier FROM (
        SELECT CAST(polled_at AS DATE) AS sample_date, devif, {bucket("polled_at", 5)} AS slot,
            bool_or(ifoper <> 1) AS down
        FROM ({TIMESTAMPED_POLLS}) GROUP BY ALL
    )
) GROUP BY sample_date, devif
"""

DEVICE_INCIDENTS = f"""
WITH slots AS (
    SELECT {strip_whitespace("lower(string_split(devname, '.')[1])")} AS device,
        {bucket("polled_at", 5)} AS slot, count(DISTINCT devif) AS polled,
        count(DISTINCT devif) FILTER (ifoper <> 1) AS down
    FROM ({TIMESTAMPED_POLLS}) WHERE ifadmin = 1 AND ifoper IS NOT NULL AND devname <> 'nan' GROUP BY ALL
)
SELECT device, min(slot) AS first_slot, max(slot) AS last_slot, max(down) AS peak_ports_down,
    CAST(5 * sum(down) AS BIGINT) AS port_minutes, count(*) FILTER (down = polled) AS isolated_slots
FROM (
    SELECT *, slot - to_minutes(5 * row_number() OVER (PARTITION BY device ORDER BY slot)) AS island
    FROM slots WHERE down > 0
) GROUP BY device, island
"""

LINK_CAPACITY_MISMATCHES = f"""
SELECT *, capacidad / port_mbps AS capacity_ratio FROM (
    SELECT devif, file_date AS last_polled, ifspeed / 1e3 AS port_mbps FROM link_traffic
    WHERE ifspeed > 0
    QUALIFY row_number() OVER (PARTITION BY devif ORDER BY file_date DESC, ifspeed DESC) = 1
) JOIN ({_CAPACITIES}) USING (devif) WHERE capacidad IS DISTINCT FROM port_mbps
"""

PEAK_CONTRIBUTORS = f"""
WITH contributions AS (
    SELECT file_date, instancia_0, direccion, devif, slot AS peak_slot, sum(mbps) AS mbps
    FROM ({LINK_SERIES_V2}) JOIN ({LINK_CATALOG_CLEAN}) USING (devif) GROUP BY ALL
), peaks AS (
    SELECT * FROM (
        SELECT file_date, instancia_0, direccion, peak_slot, sum(mbps) AS bw_mbps
        FROM contributions GROUP BY ALL
    ) QUALIFY row_number() OVER (PARTITION BY file_date, instancia_0, direccion
        ORDER BY round(bw_mbps, 8) DESC, peak_slot) = 1
)
SELECT file_date, instancia_0, direccion,
    CAST(row_number() OVER (PARTITION BY file_date, instancia_0, direccion
        ORDER BY mbps DESC, devif) AS INTEGER) AS place,
    devif, peak_slot, mbps, bw_mbps, {ratio("mbps", "bw_mbps")} AS peak_share
FROM contributions JOIN peaks USING (file_date, instancia_0, direccion, peak_slot)
QUALIFY place <= 5
"""

PARALLEL_LINK_FAILOVER = f"""
WITH members AS (
    SELECT extremo_a, extremo_b, devif, max(capacidad) AS capacidad FROM ({LINK_CATALOG_CLEAN})
    WHERE devif IS NOT NULL AND capacidad > 0 AND extremo_b <> 'unknow' GROUP BY ALL
), bundles AS (
    SELECT extremo_a, extremo_b, count(*) AS links, sum(capacidad) AS capacidad,
        sum(capacidad) - max(capacidad) AS surviving_capacity
    FROM members GROUP BY ALL HAVING count(*) >= 2
)
SELECT file_date, extremo_a, extremo_b, direccion, links, capacidad, surviving_capacity,
    max(mbps) AS bw_mbps, bool_or(mbps > surviving_capacity) AS at_risk
FROM bundles JOIN (
    SELECT file_date, extremo_a, extremo_b, direccion, slot, sum(mbps) AS mbps
    FROM ({LINK_SERIES_V2}) JOIN members USING (devif) GROUP BY ALL
) USING (extremo_a, extremo_b) GROUP BY ALL
"""

LINK_CAPACITY_TREND = f"""
SELECT *, CASE WHEN capacidad > 0 THEN
    CASE WHEN fitted_mbps >= capacidad THEN 0
        ELSE {ratio("(capacidad - fitted_mbps)", "slope_mbps")} END
    END AS days_to_full
FROM (
    SELECT devif, direccion, CAST(count(*) AS INTEGER) AS days,
        CASE WHEN min(peak) = max(peak) THEN 0 ELSE fsum(shift * peak) / sum(shift * shift)
        END AS slope_mbps,
        avg(peak) + slope_mbps * max(shift) AS fitted_mbps
    FROM (
        SELECT *, age - avg(age) OVER (PARTITION BY devif, direccion) AS shift FROM (
            SELECT devif, direccion, max(mbps) AS peak,
                file_date - max(file_date) OVER (PARTITION BY devif, direccion) AS age
            FROM ({LINK_SERIES_V2}) GROUP BY devif, direccion, file_date
        )
    ) GROUP BY ALL HAVING count(*) >= 3
) JOIN ({_CAPACITIES}) USING (devif)
"""

STREAM_LINK_PEAKS = f"""
SELECT devif, {bucket("polled_at", 5)} AS slot, count(*) AS samples,
    max(rate_in) AS in_mbps, max(rate_out) AS out_mbps
FROM ({VALID_SAMPLES}) GROUP BY ALL
"""

STREAM_TIER_PEAK = f"""
SELECT * FROM (
    SELECT CAST(slot AS DATE) AS sample_date, instancia_0, direccion, sum(mbps) AS bw_mbps,
        slot AS peak_slot, count(*) AS links
    FROM ({_RAW_SLOTS})
    JOIN (SELECT DISTINCT devif, instancia_0 FROM ({LINK_CATALOG_CLEAN})) USING (devif) GROUP BY ALL
) QUALIFY row_number() OVER (PARTITION BY sample_date, instancia_0, direccion
    ORDER BY round(bw_mbps, 8) DESC, peak_slot) = 1
"""

STREAM_LINK_STATUS_CHANGES = f"""
SELECT devif, changed_at, new_state,
    lag(changed_at) OVER (PARTITION BY devif ORDER BY changed_at) AS previous_since
FROM (
    SELECT * FROM (
        SELECT devif, polled_at AS changed_at,
            CASE WHEN bool_and(ifoper = 1) THEN 'UP' ELSE 'DOWN' END AS new_state
        FROM ({TIMESTAMPED_POLLS}) WHERE ifoper IS NOT NULL AND CAST(polled_at AS DATE) = file_date
        GROUP BY ALL
    ) QUALIFY new_state IS DISTINCT FROM lag(new_state) OVER (
        PARTITION BY devif ORDER BY changed_at)
) QUALIFY previous_since IS NOT NULL
"""
