"""Network naming rules for parsing cell, site and technology from object names and paths.

Patterns containing ``.`` set the ``d`` (UNIX_LINES) flag so that only a line feed ends a line.
Patterns starting with ``.*`` are anchored to avoid quadratic time on long non-matching names.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerline.functions.columns import ColumnOrName, as_column
from towerline.functions.text import null_if_empty

# Capture the cell ID (and 4G eNodeB ID) from a counter record's lowercased object name.
LTE_OBJECT_PATTERN = (
    r"(?dm)^.*cell name=([0-9a-z_-]+_[345]g_[0-9a-z_-]+).*enodeb +id=(\d+)"
)
UMTS_OBJECT_PATTERN = r"(?dm)^.*label=([0-9a-z_-]+_3g_[0-9a-z_-]+)"
NR_OBJECT_PATTERN = r"(?dm)^.*gnode.*function +name=([0-9a-z_-]+)"

# Cell ID formats.
REGIONAL_CELL_PATTERN = r"^\d+[isp]?_\d{3}_[a-z0-9]+_[a-z0-9]+-\d+"
LINE_CELL_PATTERN = r"^l\d+va\d+_\d+"
MOBILE_CELL_PATTERN = r"^m[a-z0-9]+_\d+_[a-z0-9]+_[a-z0-9]+-\d+"
SPECIAL_CELL_PATTERN = r"^(toy|sae)_huawei[a-z0-9]+_[a-z0-9]+-\d+"
NR_STATION_PATTERN = r"^\d{2}_\d{3}_5g"

# Inventory object name formats: two capture groups for the area and one for the site number.
NUMBERED_SITE_PATTERN = r"(?d)^(\d+)([ispISP])?.*(\d{3})"
LETTERED_SITE_PATTERN = r"^([A-Z]+)(\d+)?[A-Z_](\d{3})"
# Site prefix of a session's cell label or a latency probe's station name.
SITE_PREFIX_PATTERN = r"^\d{2}_\d{3}"

# Path keys that determine an object's technology, in priority order, and keys that identify a cell.
TECH_BY_PATH_KEY = {"BSC": "2G", "RNC": "3G", "NRBTS": "5G", "MRBTS": "4G"}
CELL_PATH_KEYS = ("NRCEL", "LNCEL", "WCEL")


def _group(
    text: Column, required_substring: str, pattern: str, group: int = 1
) -> Column:
    """Extract a capture group, running the regex only on text containing ``required_substring``."""
    return F.when(
        text.contains(required_substring), F.regexp_extract(text, pattern, group)
    )


def extract_cell_id(lowercase_name: ColumnOrName, nr: bool = True) -> Column:
    """Extract the cell ID (station ID for 5G) from a lowercased object name, or null if absent."""
    name = as_column(lowercase_name)
    matches = [
        _group(name, "cell name=", LTE_OBJECT_PATTERN),
        _group(name, "label=", UMTS_OBJECT_PATTERN),
    ]
    if nr:
        matches.append(_group(name, "gnode", NR_OBJECT_PATTERN))
    return null_if_empty(F.concat_ws("", *matches))


def extract_station_id(lowercase_name: ColumnOrName) -> Column:
    """Extract the 4G base station (eNodeB) ID from a lowercased object name, or null if absent."""
    return _group(
        as_column(lowercase_name), "cell name=", LTE_OBJECT_PATTERN, 2
    ).try_cast("long")


def classify_cell(
    cell_id: ColumnOrName, nr: bool = True, upper_tech: bool = True
) -> Column:
    """Parse a cell ID into a struct of ``site`` and ``tech``, or null if the format is unknown."""
    cell_id = as_column(cell_id)
    one_token, two_tokens, three_tokens = (
        F.substring_index(cell_id, "_", n) for n in (1, 2, 3)
    )
    tech_token = F.substring_index(three_tokens, "_", -1)
    rules = [
        (
            f"{REGIONAL_CELL_PATTERN}|{MOBILE_CELL_PATTERN}",
            two_tokens,
            F.upper(tech_token) if upper_tech else tech_token,
        ),
        (LINE_CELL_PATTERN, one_token, F.lit("4G")),
        (SPECIAL_CELL_PATTERN, two_tokens, F.lit("4G")),
    ]
    if nr:
        rules.append((NR_STATION_PATTERN, two_tokens, F.lit("5G")))
    return F.coalesce(
        *(
            F.when(
                cell_id.rlike(pattern), F.struct(site.alias("site"), tech.alias("tech"))
            )
            for pattern, site, tech in rules
        )
    )


def extract_site_prefix(name: ColumnOrName) -> Column:
    return null_if_empty(F.regexp_extract(name, SITE_PREFIX_PATTERN, 0))


def extract_site_code(name: ColumnOrName, lower_suffix: bool) -> Column:
    """Extract the site code (e.g. ``13S_101``) from an inventory object name, or null if absent."""
    name = as_column(name)

    def extract_with(pattern: str) -> Column:
        area, suffix, number = (
            F.regexp_extract(name, pattern, group) for group in (1, 2, 3)
        )
        suffix = F.lower(suffix) if lower_suffix else suffix
        return F.when(area != "", F.concat(area, suffix, F.lit("_"), number))

    return F.coalesce(
        extract_with(NUMBERED_SITE_PATTERN), extract_with(LETTERED_SITE_PATTERN)
    )


def parse_dn(path: ColumnOrName) -> Column:
    """An object path such as ``NET-1/MRBTS-7/LNCEL-2`` as the map ``{MRBTS: 7, LNCEL: 2}``.

    The root is skipped. A key's last segment decides, and one without a dash gives no entry.
    """

    def add_segment(components: Column, segment: Column) -> Column:
        key = F.substring_index(segment, "-", 1)
        value = F.substring_index(F.substring_index(segment, "-", 2), "-", -1)
        without_key = F.map_filter(
            components, lambda existing_key, _: existing_key != key
        )
        updated = F.map_concat(without_key, F.create_map(key, value))
        return F.when(segment.contains("-"), updated).otherwise(without_key)

    non_root_segments = F.filter(F.split(path, "/"), lambda _, index: index > 0)
    return F.aggregate(
        non_root_segments, F.create_map().cast("map<string,string>"), add_segment
    )


def has_any_key(components: ColumnOrName, keys: Iterable[str]) -> Column:
    return F.arrays_overlap(F.map_keys(components), F.lit(list(keys)))


def classify_tech(components: ColumnOrName) -> Column:
    """Infer the technology from an object's path components, or null if no key matches."""
    components = as_column(components)
    return F.coalesce(
        *(
            F.when(components[key].isNotNull(), tech)
            for key, tech in TECH_BY_PATH_KEY.items()
        )
    )


def ancestor_paths(path: ColumnOrName) -> Column:
    """Return an array of all ancestor paths, ordered from the root to the immediate parent."""
    path = as_column(path)
    non_root_segments = F.filter(F.split(path, "/"), lambda _, index: index > 0)
    return F.transform(
        non_root_segments,
        lambda _, index: F.call_function(
            "substring_index", path, F.lit("/"), index + 1
        ),
    )
