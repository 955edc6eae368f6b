"""The catalog and topology queries as DuckDB SQL."""

from towerline.queries.interfaces_sql import ELEMENT_LISTING
from towerline.queries.sql_phrases import finite, strip_whitespace

_DESCRIPTIVE_COLUMNS = """
empresa, instancia_0, instancia_1, instancia_2, localidad_a, extremo_a, pta_a, descripcion,
localidad_b, extremo_b, pta_b, capacidad
"""


def _clean_label_sql(name: str) -> str:
    return f"""{strip_whitespace(f"coalesce({name}, 'nan')")} AS {name}"""


def _place(name: str) -> str:
    return f"""{strip_whitespace(f"coalesce(nullif({name}, 'nan'), 'unknow')")} AS {name}"""


def _normalize_port_sql(name: str) -> str:
    return strip_whitespace(f"replace(lower({name}), '''', '')")


def match_key(device: str, port: str) -> str:
    plain_device = f"regexp_replace(lower({device}), '[^a-z0-9]', '', 'g')"
    joined = f"{plain_device} || replace({_normalize_port_sql(port)}, ' ', '')"
    return f"regexp_replace({joined}, '[^a-zA-Z0-9]+', '&1&', 'g')"


_VERSIONED_CATALOG = r"""
SELECT *,
    TRY_CAST(regexp_extract(file_name, 'network_headers_v(\d+)\.csv$', 1) AS BIGINT) AS version
FROM link_catalog WHERE version IS NOT NULL
"""

_CLEANED_CATALOG = f"""
SELECT version, devif, {_clean_label_sql("empresa")},
    {_clean_label_sql("instancia_0")}, {_clean_label_sql("instancia_1")}, {_clean_label_sql("instancia_2")},
    {_place("localidad_a")}, {strip_whitespace("lower(extremo_a)")} AS extremo_a, {_normalize_port_sql("pta_a")} AS pta_a,
    {_clean_label_sql("descripcion")}, {_place("localidad_b")},
    {strip_whitespace("coalesce(lower(extremo_b), 'unknow')")} AS extremo_b, {strip_whitespace("pta_b")} AS pta_b,
    {finite("capacidad")} AS capacidad
FROM ({_VERSIONED_CATALOG}) WHERE extremo_a IS NOT NULL
"""

LINK_CATALOG_CLEAN = f"""
SELECT * FROM ({_CLEANED_CATALOG}) WHERE version = (SELECT max(version) FROM ({_VERSIONED_CATALOG}))
"""

# Without the JSON column, whose spelling of numbers differs between engines.
CATALOG_MATCH_KEYS = f"""
SELECT {_DESCRIPTIVE_COLUMNS}, {match_key("extremo_a", "pta_a")} AS match_key FROM ({LINK_CATALOG_CLEAN})
"""

CATALOG_VERSION_CHANGES = f"""
WITH entries AS (
    SELECT version AS held_in, devif, max(capacidad) AS capacidad,
        list_sort(list(DISTINCT CAST(to_json(row({_DESCRIPTIVE_COLUMNS})) AS VARCHAR))) AS content
    FROM ({_CLEANED_CATALOG}) WHERE devif IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT version, lag(version) OVER (ORDER BY version) AS previous_version
    FROM (SELECT DISTINCT version FROM ({_VERSIONED_CATALOG})) QUALIFY previous_version IS NOT NULL
)
SELECT version, previous_version, devif,
    CASE WHEN o.content IS NULL THEN 'NEW' WHEN n.content IS NULL THEN 'DELETE' ELSE 'CHANGE'
    END AS status,
    o.capacidad AS old_capacidad, n.capacidad AS new_capacidad
FROM (SELECT * FROM pairs JOIN entries ON held_in = previous_version) o
FULL JOIN (SELECT * FROM pairs JOIN entries ON held_in = version) n
    USING (version, previous_version, devif)
WHERE o.content IS DISTINCT FROM n.content
"""

CATALOG_INTERFACE_MATCH = f"""
WITH wanted AS (
    SELECT DISTINCT {match_key("extremo_a", "pta_a")} AS match_key, devif
    FROM ({LINK_CATALOG_CLEAN}) WHERE pta_a IS NOT NULL
), ports AS (
    SELECT DISTINCT {match_key("split_part(devname, '.', 1)", "ifname")} AS match_key, devif AS seen
    FROM interface_snapshots
    WHERE devif IS NOT NULL AND devname IS NOT NULL
        AND snapshot_date = (SELECT max(snapshot_date) FROM interface_snapshots)
), matched AS (
    SELECT match_key, devif, count(seen) AS candidates,
        coalesce(bool_or(seen = devif), false) AS confirmed,
        CASE WHEN candidates = 1 AND NOT confirmed THEN max(seen) END AS suggested_devif
    FROM wanted LEFT JOIN ports USING (match_key) GROUP BY match_key, devif
)
SELECT *,
    match_key IN (SELECT {match_key("equipo", "puerta")} FROM ({ELEMENT_LISTING})) AS in_listing
FROM matched
"""

_GRAPH_CTES = f"""
listed AS ({LINK_CATALOG_CLEAN}), devices AS (
    SELECT device FROM (SELECT extremo_a AS device FROM listed UNION SELECT extremo_b FROM listed)
    WHERE device <> 'unknow'
), core AS (
    SELECT DISTINCT extremo_a AS device FROM listed
    WHERE upper(instancia_0) = 'TRONCAL' AND extremo_a <> 'unknow'
), links AS (
    SELECT least(extremo_a, extremo_b) AS a, greatest(extremo_a, extremo_b) AS b, devif,
        max(capacidad) FILTER (capacidad > 0) AS capacidad
    FROM listed WHERE extremo_a <> extremo_b AND 'unknow' NOT IN (extremo_a, extremo_b) GROUP BY ALL
), edges AS (
    SELECT a, b, sum(capacidad) AS width
    FROM (SELECT a, b, capacidad FROM links UNION ALL SELECT b, a, capacidad FROM links)
    GROUP BY ALL
)
"""

LINK_TOPOLOGY_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES}, reach(device, origin) AS (
    SELECT device, device FROM devices
    UNION SELECT b, origin FROM reach JOIN edges ON a = device WHERE origin < b
)
SELECT device, component, count(*) OVER (PARTITION BY component) AS component_size,
    (SELECT count(*) FROM edges WHERE a = device) AS neighbours
FROM (SELECT device, min(origin) AS component FROM reach GROUP BY device)
"""

DEVICE_HOP_DISTANCE = f"""
WITH RECURSIVE {_GRAPH_CTES}, reach(device, hops, nearest_core) AS (
    SELECT device, 0, device FROM core
    UNION ALL
    SELECT b, hops + 1, min(nearest_core) FROM reach JOIN edges ON a = device
    WHERE hops < (SELECT count(*) FROM devices) GROUP BY b, hops
)
SELECT device, hops, nearest_core FROM devices LEFT JOIN reach USING (device)
QUALIFY row_number() OVER (PARTITION BY device ORDER BY hops) = 1
"""

DEVICE_BOTTLENECK_CAPACITY = f"""
WITH RECURSIVE {_GRAPH_CTES}, reach(device, narrowest) AS (
    SELECT device, CAST('infinity' AS DOUBLE) FROM core
    UNION
    SELECT b, least(narrowest, width) FROM reach JOIN edges ON a = device WHERE width IS NOT NULL
)
SELECT device, max(narrowest) AS bottleneck_mbps FROM devices LEFT JOIN reach USING (device)
WHERE device NOT IN (SELECT device FROM core) GROUP BY device
"""

LINK_SINGLE_FAILURES = f"""
WITH RECURSIVE {_GRAPH_CTES}, lone AS (
    SELECT a AS device_a, b AS device_b, max(devif) AS devif FROM links
    GROUP BY ALL HAVING count(*) = 1
), reach(device_a, device_b, side, device) AS (
    SELECT device_a, device_b, side, side
    FROM (SELECT device_a, device_b, unnest([device_a, device_b]) AS side FROM lone)
    UNION
    SELECT device_a, device_b, side, b FROM reach JOIN edges ON a = device
    WHERE NOT (least(a, b) = device_a AND greatest(a, b) = device_b)
)
SELECT device_a, device_b, devif,
    least(count(*) FILTER (side = device_a), count(*) FILTER (side = device_b)) AS devices_cut_off
FROM lone JOIN reach USING (device_a, device_b)
GROUP BY device_a, device_b, devif HAVING NOT bool_or(side = device_a AND device = device_b)
"""
