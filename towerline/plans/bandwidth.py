"""Bandwidth report: coincident peaks and capacity per link and per level of the link hierarchy.

A group's coincident peak is the maximum of its links' summed traffic at any one timestamp. That is
lower than the sum of the individual peaks, so the time series themselves must be summed. They are
shuffled once, by hour and tiers, and aggregated to the finest grain. Each level within a tier is
then aggregated inside its partition, and higher levels are rolled up from those sums. During
aggregation, a group is identified only by a numeric ID, its ``node``.

Series on the five-minute grid are packed into chunks of ``width`` values to reduce the row count.
Series with exact poll timestamps would produce mostly empty chunks, so they use a width of 1.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.functions.numbers import or_zero
from towerline.functions.times import local_epoch_seconds
from towerline.operators.cleaning import drop_sentinel
from towerline.operators.combine import repeat_rows, union_all
from towerline.operators.partitions import spread, estimate_task_count
from towerline.operators.periods import date_array
from towerline.operators.rollup import aggregate_grouping_sets
from towerline.operators.timeseries import (
    most_frequent_date,
    pack_series_chunks,
    unpack_series_chunks,
)
from towerline.plans.catalog import (
    DESCRIPTIVE_COLUMNS,
    REPORT_LABELS,
    TIERS,
    UNKNOWN_LABEL,
)
from towerline.plans.link_series import LINK_DAY_KEYS, SERIES_KEYS, SLOT_MINUTES
from towerline.scratch import checkpoint_and_check_broadcastable, checkpointed

Labels = tuple[str, ...]
Levels = Mapping[int, Labels]

LINK_LEVEL = 0
# Grouping columns for each report level code, in addition to the direction.
SUBTOTAL_LEVELS: Levels = {
    1: ("empresa", *TIERS, "localidad_a", "extremo_a"),
    2: ("empresa", *TIERS),
    3: ("empresa", "instancia_0", "instancia_1"),
    4: TIERS,
    5: ("empresa", *TIERS, "localidad_a"),
    6: ("empresa", "instancia_0"),
    7: ("instancia_0",),
    8: ("instancia_0", "instancia_1"),
    9: TIERS,
    101: (*TIERS, "extremo_a", "extremo_b"),
    102: (*TIERS, "extremo_a", "localidad_b"),
    103: (*TIERS, "extremo_a", "extremo_b"),
    104: ("empresa", *TIERS, "extremo_a", "localidad_b"),
    105: ("empresa", *TIERS, "localidad_b"),
    106: (*TIERS, "extremo_a", "extremo_b"),
    107: (*TIERS, "extremo_b"),
    108: ("empresa", *TIERS, "extremo_b"),
}

STRIP_SLOTS = 24

LABELLED_SERIES = f"""
    file_date date, devif bigint, {", ".join(f"{label} string" for label in REPORT_LABELS)},
    pta_b string, capacidad double, listings bigint,
    direccion string, slot timestamp_ntz, mbps array<double>, peak_mbps double
"""


def attach_catalog(
    series_df: DataFrame,
    links_df: DataFrame,
    days: Sequence[date],
    width: int = STRIP_SLOTS,
) -> DataFrame:
    """Pack the series into chunks and join the catalog labels, producing the reports' only input.

    ``listings`` counts identical catalog rows. A catalog row with no traffic on one of ``days``
    still gets one row for that day, with a null ``direccion``.
    """
    catalog_df = links_df.groupBy("devif", *DESCRIPTIVE_COLUMNS).agg(
        F.count("*").alias("listings")
    )
    daily_df = catalog_df.withColumn("file_date", F.explode(date_array(days)))
    # If the series is the smaller join side, the catalog's single partition would write every day.
    daily_df = daily_df.repartition(
        links_df.sparkSession.sparkContext.defaultParallelism, "file_date"
    )
    chunks_df = pack_series_chunks(
        series_df, SERIES_KEYS, "slot", "mbps", SLOT_MINUTES, width
    )
    chunks_with_peak_df = chunks_df.withColumn("peak_mbps", F.array_max("mbps"))
    return daily_df.join(chunks_with_peak_df, list(LINK_DAY_KEYS), "left")


def link_peaks(labelled_df: DataFrame, period: str) -> DataFrame:
    """Return the peak bandwidth per distinct catalog row, direction and day."""
    keys = dict.fromkeys([period, *SERIES_KEYS, *DESCRIPTIVE_COLUMNS, "listings"])
    return labelled_df.groupBy(*keys).agg(F.max("peak_mbps").alias("bw_mbps"))


def _hash_node_id(labels: Labels) -> Column:
    """Hash the given label columns into a 64-bit ID for the row's group."""
    return F.xxhash64(F.lit(",".join(labels)), *labels)


def _build_rollup_mapping(
    links_df: DataFrame, source_by_level: dict[Labels, Column]
) -> DataFrame:
    """Map each ``node`` to the ``coarser`` nodes it rolls up into, given each level's source node."""
    edges = (
        F.struct(source.alias("node"), _hash_node_id(level).alias("coarser"))
        for level, source in source_by_level.items()
    )
    by_node = links_df.select(F.inline(F.array(*edges))).groupBy("node")
    return by_node.agg(F.collect_set("coarser").alias("coarser"))


def _with_time_buckets(
    series_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the series with a time bucket column, ``stretch``, and its row count.

    A task holding complete buckets emits one peak per group and bucket instead of one per slot.
    Buckets are one hour long, shortened as needed so that the largest key's rows fit in one task.
    """
    epoch_seconds = local_epoch_seconds("slot")
    hourly_counts_df = series_df.groupBy(*keys, F.floor(epoch_seconds / 3600)).count()
    row_count, max_hourly_rows = hourly_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    buckets_per_hour = estimate_task_count(series_df.sparkSession, max_hourly_rows or 0)
    return (
        series_df.withColumn(
            "stretch", F.floor(epoch_seconds * buckets_per_hour / 3600)
        ),
        row_count or 0,
    )


def aggregate_hierarchy(
    labelled_df: DataFrame,
    links_df: DataFrame,
    period: str,
    levels: Sequence[Labels],
    width: int,
) -> DataFrame:
    """Return each group's ``node`` and peak total ``bw_mbps``, for the labels in ``links_df``.

    Groups above the tiers instead have one row per ``slot``, with that chunk's sums in ``mbps``.
    The network-wide total is always one of these groups.
    """
    tier_levels = [level for level in levels if set(TIERS) <= set(level)]
    base_levels = [
        level
        for level in levels
        if level in tier_levels
        or not any(set(level) < set(finer) for finer in tier_levels)
    ]
    leaf_node_id = F.xxhash64(_hash_node_id(tuple(dict.fromkeys(chain(*base_levels)))))
    source_by_level = dict.fromkeys(base_levels, leaf_node_id)
    for level in sorted({*levels, ()} - set(base_levels)):
        source_by_level[level] = _hash_node_id(
            min((base for base in base_levels if set(level) < set(base)), key=len)
        )
    edges_df, can_broadcast = checkpoint_and_check_broadcastable(
        _build_rollup_mapping(links_df, source_by_level)
    )
    branch_id = _hash_node_id(
        tuple(label for label in TIERS if all(label in base for base in base_levels))
    )

    slot_keys = [period, "direccion", "slot"]
    value_cols = [f"mbps_{index}" for index in range(width)]
    weighted_exprs = [
        f"mbps[{index}] * listings AS {name}" for index, name in enumerate(value_cols)
    ]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in value_cols]
    peak_expr = f"greatest(null, {', '.join(value_cols)})"
    rollup_exprs = [
        f"if(target IS NULL, null, {name}) AS {name}" for name in ("slot", *value_cols)
    ]
    series_df, row_count = _with_time_buckets(
        labelled_df.filter(F.col("direccion").isNotNull())
        .withColumns({"branch": branch_id, "node": leaf_node_id})
        .selectExpr(*slot_keys, "branch", "node", *weighted_exprs),
        [period, "direccion", "branch"],
    )
    partition_keys = [period, "direccion", "stretch", "branch"]
    # For each row, a task holds the row's own values plus one sum per level.
    estimated_size = row_count * (width + len(base_levels))

    def join_rollup_mapping(nodes_df: DataFrame, how: str) -> DataFrame:
        if can_broadcast:
            return nodes_df.join(F.broadcast(edges_df), "node", how)
        # A plain shuffle join would put all sums into the session's default number of partitions.
        return spread(
            spread(nodes_df, ["node"], estimated_size).join(edges_df, "node", how),
            partition_keys,
            estimated_size,
        )

    return (
        spread(series_df, partition_keys, estimated_size)
        .groupBy(*partition_keys, "slot", "node")
        .agg(*sum_exprs)
        .transform(join_rollup_mapping, "inner")
        .withColumn("node", F.explode("coarser"))
        .groupBy(*partition_keys, "slot", "node")
        .agg(*sum_exprs)
        # Emit each sum once for its own group's peak and once for each parent group.
        .transform(join_rollup_mapping, "left")
        .withColumn("target", F.explode_outer(F.array_append("coarser", F.lit(None))))
        .withColumn("bw_mbps", F.expr(f"if(target IS NULL, {peak_expr}, null)"))
        .selectExpr(
            period,
            "direccion",
            "coalesce(target, node) AS node",
            "bw_mbps",
            *rollup_exprs,
        )
        .groupBy(*slot_keys, "node")
        .agg(F.max("bw_mbps").alias("bw_mbps"), *sum_exprs)
        .withColumn("bw_mbps", F.expr(f"coalesce(bw_mbps, {peak_expr})"))
        .selectExpr(
            *slot_keys, "node", f"array({', '.join(value_cols)}) AS mbps", "bw_mbps"
        )
    )


def drop_unknown_far_ends(groups: DataFrame) -> DataFrame:
    """Drop groups keyed by an unknown far-end device or location."""
    far_end_cols = [
        name for name in ("extremo_b", "localidad_b") if name in groups.columns
    ]
    return drop_sentinel(groups, far_end_cols, UNKNOWN_LABEL)


def coincident_peak(totals_df: DataFrame, period: str) -> DataFrame:
    """Return the maximum of each group's summed series."""
    return totals_df.groupBy(period, "direccion", "node").agg(
        F.max("bw_mbps").alias("bw_mbps")
    )


def _compute_group_capacities(
    links_df: DataFrame, period: str, codes_by_labels: dict[Labels, list[int]]
) -> DataFrame:
    """Return each group's labels, ``node`` and capacity, once per level code using those labels.

    Capacity is defined per link and day, not per sample. Summing it per slot would omit links
    that missed a poll.
    """
    capacity = F.sum(or_zero("capacidad") * F.col("listings")).alias("capacidad")
    active_df = links_df.filter(F.col("direccion").isNotNull())
    groups = aggregate_grouping_sets(
        active_df,
        [period, "direccion"],
        dict(enumerate(codes_by_labels)),
        "level",
        [capacity],
    )
    return (
        drop_unknown_far_ends(groups)
        .withColumn(
            "node", F.array(*map(_hash_node_id, codes_by_labels))[F.col("level")]
        )
        .withColumn(
            "total", F.explode(F.lit(list(codes_by_labels.values()))[F.col("level")])
        )
    )


def build_bandwidth_report(
    labelled_df: DataFrame,
    period: str = "file_date",
    levels: Levels = SUBTOTAL_LEVELS,
    width: int = STRIP_SLOTS,
) -> DataFrame:
    """Build the report for each value of the date column ``period`` from ``attach_catalog`` output."""
    codes_by_labels = defaultdict(list)
    for code, labels in levels.items():
        codes_by_labels[labels].append(code)
    links_df = checkpointed(link_peaks(labelled_df, period))
    totals_df = checkpointed(
        aggregate_hierarchy(labelled_df, links_df, period, list(codes_by_labels), width)
    )
    peaks_df = coincident_peak(totals_df, period)
    subtotals_df = _compute_group_capacities(links_df, period, codes_by_labels).join(
        peaks_df, [period, "direccion", "node"]
    )
    details_df = repeat_rows(links_df, "listings").withColumn(
        "total", F.lit(LINK_LEVEL)
    )

    slots_df = unpack_series_chunks(
        totals_df.select(period, "slot", "mbps"), "slot", "mbps", SLOT_MINUTES
    )
    # Safe to broadcast: there is only one row per day or week.
    dates_df = F.broadcast(most_frequent_date(slots_df, [period], "slot", "fecha"))
    return (
        union_all([details_df, subtotals_df])
        .join(dates_df, period, "left")
        .select(
            period,
            "total",
            *REPORT_LABELS,
            "direccion",
            "fecha",
            "capacidad",
            "bw_mbps",
        )
    )
