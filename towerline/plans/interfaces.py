"""Traffic samples and description change tracking for monitored router interfaces."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.functions.numbers import MEGA, scale_rate, truncate_to
from towerline.functions.text import normalize_alphanumeric, record_id, strip_domain
from towerline.functions.times import (
    NETWORK_ZONE,
    COMPACT_SECOND_FORMAT,
    SECOND_FORMAT,
    format_timestamp,
    localize,
    parse_timestamp,
    to_local_time,
)
from towerline.operators.cleaning import (
    coerce_numeric,
    drop_null_rows,
    exclude_matching,
    filter_equals,
    first_failed_check,
    handle_negatives,
    filter_matching_any,
    cast_to_integers,
)
from towerline.operators.combine import keep_first, restrict_to_keys, union_all
from towerline.operators.costly import with_pushdown_barrier
from towerline.operators.periods import date_array, filter_dates
from towerline.operators.sequences import merge_intervals
from towerline.operators.snapshots import (
    get_consecutive_pairs,
    join_previous_snapshot,
    diff_snapshots,
)
from towerline.plans.link_series import LINK_DAY_KEYS, RATE_COLUMNS, STATUS_UP
from towerline.scratch import as_lookup, checkpointed

# Patterns that identify a monitored link by its lowercased description.
MONITORED_ALIAS_PATTERNS = (
    r"^#(ssip|isp|acceso|ntwk|mpls|tv|iptv)",
    "cache",
    r"pe\d",
    r"ink_[a-z]+_\d",
)
LOADED_ALIAS_PATTERNS = (*MONITORED_ALIAS_PATTERNS, "^bbolt_")
TRACKED_ALIAS_PATTERNS = (*MONITORED_ALIAS_PATTERNS, "bbolt_")
# Change tracking excludes sub-interfaces and descriptions too short to be meaningful.
SUB_INTERFACE_PATTERN = r"\.\d+\z"
SHORT_ALIAS_LENGTH = 20

STATE_COLUMNS = ("ifalias", "devname", "ifname")
HISTORY_COLUMNS = ("devif", "valid_from", "valid_to", "devname", "ifname", "ifalias")


def _filter_status_up(interfaces: DataFrame) -> DataFrame:
    return filter_equals(interfaces, ifadmin=STATUS_UP, ifoper=STATUS_UP)


def validate_samples(traffic: DataFrame) -> DataFrame:
    """Validate samples of monitored links that are up, setting a rejection ``reason`` on failure."""
    monitored = filter_matching_any(
        _filter_status_up(traffic), "ifalias", LOADED_ALIAS_PATTERNS
    )
    samples = monitored.select("file_date", "devif", "sample_time", *RATE_COLUMNS)
    samples = handle_negatives(
        coerce_numeric(samples, RATE_COLUMNS), RATE_COLUMNS, "zero"
    ).withColumn("local_time", parse_timestamp("sample_time", SECOND_FORMAT))
    reason = first_failed_check(
        no_interface=F.col("devif").isNotNull(),
        invalid_time=F.col("local_time").isNotNull(),
        unusable_input_rate=truncate_to("input_bps", "long").isNotNull(),
        unusable_output_rate=truncate_to("output_bps", "long").isNotNull(),
    )
    return with_pushdown_barrier(samples.withColumn("reason", reason), "reason")


def link_samples(validated: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Return the valid samples with integer rates, a ``sampled_at`` timestamp and a record ID."""
    valid_samples = validated.filter(F.col("reason").isNull())
    typed = cast_to_integers(
        valid_samples, dict.fromkeys(RATE_COLUMNS, "long")
    ).withColumn("sampled_at", localize("local_time", zone))
    time_str = format_timestamp(
        to_local_time("sampled_at", zone), COMPACT_SECOND_FORMAT
    )
    return typed.select(
        "devif", "sampled_at", *RATE_COLUMNS, record_id("devif", time_str).alias("id")
    )


def aggregate_daily_speeds(traffic: DataFrame) -> DataFrame:
    """Return the sample count and maximum port speed in Gbit/s per interface and file date."""
    return (
        drop_null_rows(traffic, ["devif"])
        .groupBy("file_date", "devif")
        .agg(
            F.count("*").alias("samples"),
            scale_rate(F.max("ifspeed"), MEGA).alias("capacidad_gbps"),
        )
    )


def attach_capacity(interfaces: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add the port speed polled on each row's ``snapshot_date``, or null if there is none."""
    join_keys = as_lookup(
        interfaces.select("snapshot_date", "devif").toDF(*LINK_DAY_KEYS).distinct()
    )
    speeds = aggregate_daily_speeds(
        restrict_to_keys(traffic, join_keys, LINK_DAY_KEYS)
    ).drop("samples")
    speed_lookup = as_lookup(speeds.withColumnRenamed("file_date", "snapshot_date"))
    return interfaces.join(speed_lookup, ["snapshot_date", "devif"], "left")


def detect_description_changes(
    snapshots: DataFrame, traffic: DataFrame, days: Days | None = None
) -> DataFrame:
    """Detect added, removed and changed monitored interface descriptions between snapshots.

    Case and punctuation changes are ignored; any other edit produces a DELETE and a NEW row.
    """
    date_pairs = get_consecutive_pairs(snapshots, "snapshot_date", days)
    with_description = drop_null_rows(_filter_status_up(snapshots), ["devif"]).filter(
        F.length("ifalias") > SHORT_ALIAS_LENGTH
    )
    physical = exclude_matching(with_description, {"ifname": SUB_INTERFACE_PATTERN})
    tracked = filter_matching_any(
        physical, "ifalias", TRACKED_ALIAS_PATTERNS
    ).withColumn("wording", normalize_alphanumeric("ifalias"))
    changes = checkpointed(
        diff_snapshots(tracked, "snapshot_date", date_pairs, ["devif", "wording"])
    )
    snapshot_traffic = filter_dates(
        traffic, "file_date", {day for pair in date_pairs for day in pair}
    )
    return attach_capacity(changes, snapshot_traffic).select(
        F.col("later").alias("change_date"),
        "status",
        "devif",
        "snapshot_date",
        "operador",
        strip_domain("devname").alias("devname"),
        "ifname",
        "ifalias",
        "capacidad_gbps",
    )


def traffic_with_last_description(
    traffic: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each interface's daily sample summary to its latest snapshot before that day."""
    descriptions = drop_null_rows(snapshots, ["devif"]).select(
        "devif", "snapshot_date", "operador", "ifalias"
    )
    deduplicated = keep_first(
        descriptions, ["devif", "snapshot_date"], ["ifalias", "operador"]
    )
    enriched = join_previous_snapshot(
        aggregate_daily_speeds(traffic),
        deduplicated,
        ["devif"],
        "file_date",
        "snapshot_date",
    )
    return enriched.select(
        "file_date",
        "devif",
        "samples",
        "capacidad_gbps",
        "snapshot_date",
        "operador",
        "ifalias",
    )


def extend_history(
    open_intervals: DataFrame, snapshots: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Extend the open intervals of the SCD Type 2 history with the snapshots of subsequent ``days``.

    Returns one row per interface and run of consecutive snapshots with the same description.
    ``valid_to`` is the first snapshot date after the run, or null for the current version.
    """
    snapshot_dates = date_array(days)
    new_snapshots = drop_null_rows(
        filter_dates(snapshots, "snapshot_date", days), ["devif"]
    )
    new_states = keep_first(
        new_snapshots, ["devif", "snapshot_date"], STATE_COLUMNS
    ).select(
        "devif",
        *STATE_COLUMNS,
        F.col("snapshot_date").alias("valid_from"),
        F.array_position(snapshot_dates, F.col("snapshot_date"))
        .cast("int")
        .alias("first"),
    )
    open_states = open_intervals.select(
        "devif", *STATE_COLUMNS, "valid_from", F.lit(0).alias("first")
    )
    intervals = union_all([open_states, new_states]).withColumn("last", F.col("first"))
    versions = merge_intervals(
        intervals, ["devif", *STATE_COLUMNS], "first", "last", gap=1, valid_from=F.min
    )
    return versions.withColumn("valid_to", F.get(snapshot_dates, "last")).select(
        *HISTORY_COLUMNS
    )
