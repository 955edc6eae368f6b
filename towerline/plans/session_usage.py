"""Usage rollups of session records by subscriber and location.

Byte counts and durations are raw values from the network, so they are summed with ``try_sum``:
a corrupt value that causes a 64-bit overflow nulls the affected total instead of failing the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.functions.kpi import BITS_PER_BYTE
from towerline.functions.naming import extract_site_prefix
from towerline.functions.numbers import (
    MEGA,
    finite_or_null,
    or_zero,
    safe_ratio,
    scale_rate,
)
from towerline.functions.times import (
    NETWORK_ZONE,
    as_date,
    floor_time,
    from_epoch_millis,
    to_local_time,
)
from towerline.operators.cleaning import drop_null_rows
from towerline.operators.rollup import aggregate_grouping_sets
from towerline.operators.sequences import merge_intervals, peak_concurrency
from towerline.plans.sessions import (
    HOUR_MS,
    SEGMENT_KEY,
    SESSION_GAP_MS,
    filter_accepted_sessions,
    build_cell_rows,
    deduplicate_cell_rows,
    deduplicate_segments,
)
from towerline.scratch import checkpoint_and_measure

TILES_PER_DEGREE = 100
TILE_KEYS = ("tile_x", "tile_y")

# Sketch counts are exact up to 2**13 subscribers and accurate to about 1% above that.
SKETCH_LOG_ENTRIES = 13
SUBSCRIBER_GRAINS = {
    "cell_day": ("nr_cell_label", "session_date"),
    "cell": ("nr_cell_label",),
    "day": ("session_date",),
    "all": (),
}
HEAVY_HITTER_SHARE = 0.005


def first_cell_field(field: str) -> Column:
    return F.get(f"nr_cells.{field}", 0)


def first_bearer_field(field: str) -> Column:
    return F.get(f"nr_erab.{field}", 0)


def map_tile_struct(tiles_per_degree: int = TILES_PER_DEGREE) -> Column:
    """Return a segment's map tile as a struct, or null if its coordinates are invalid."""
    lon, lat = F.col("longitude"), F.col("latitude")
    is_valid = lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))
    tile_x, tile_y = (
        F.floor(degrees * tiles_per_degree).try_cast("int") for degrees in (lon, lat)
    )
    return F.when(is_valid, F.struct(tile_x.alias("tile_x"), tile_y.alias("tile_y")))


def label_with_max_weight(label: str, weight: str) -> Column:
    """Return the non-null label with the highest integer weight; ties go to the smallest label."""
    sort_key = F.struct(F.bitwise_not(weight).alias("lightness"), label)
    return F.min(F.when(F.col(label).isNotNull(), sort_key))[label]


def _sum_partial_totals(column: str) -> Column:
    """Sum partial ``try_sum`` results, returning null if any of them overflowed."""
    return F.when(F.count(column) == F.count("*"), F.try_sum(column))


def aggregate_cell_daily(cell_rows: DataFrame) -> DataFrame:
    """Aggregate subscribers, duration, volume and RSRP per 5G cell and UTC day from flat rows."""
    rsrp = F.col("nrcells_medianaveragersrp")
    return (
        deduplicate_cell_rows(cell_rows)
        .groupBy("session_date", F.col("nrcells_nrcelllabel").alias("nr_cell_label"))
        .agg(
            F.count("*").alias("segments"),
            F.count_distinct("imsi").alias("subscribers"),
            F.try_sum("nrcells_durationms").alias("duration_ms"),
            F.try_sum("nrerab_nruplinkvolumebytes").alias("uplink_bytes"),
            F.try_sum("nrerab_nrdownlinkvolumebytes").alias("downlink_bytes"),
            F.avg(F.when(rsrp != 0, rsrp)).alias("mean_rsrp"),
        )
    )


def aggregate_subscriber_daily(records: DataFrame) -> DataFrame:
    """Aggregate each subscriber's daily usage and find the cell that served them longest."""
    segment_metrics = {
        "segments": F.lit(1),
        "minutes_of_use": finite_or_null("minutes_of_use"),
        "uplink_bytes": first_bearer_field("nr_uplink_volume_bytes"),
        "downlink_bytes": first_bearer_field("nr_downlink_volume_bytes"),
    }
    visits = (
        deduplicate_segments(records)
        .withColumns(segment_metrics)
        .select("*", F.posexplode("nr_cells").alias("position", "visit"))
    )
    first_visit_sums = [
        F.try_sum(or_zero(F.when(F.col("position") == 0, F.col(name)))).alias(name)
        for name in segment_metrics
    ]
    return (
        visits.groupBy(
            "session_date", "imsi", F.col("visit.nr_cell_label").alias("label")
        )
        .agg(
            *first_visit_sums,
            F.try_sum(or_zero("visit.duration_ms")).alias("duration_ms"),
        )
        .groupBy("session_date", "imsi")
        .agg(
            *(_sum_partial_totals(name).alias(name) for name in segment_metrics),
            F.count("label").alias("cells"),
            label_with_max_weight("label", "duration_ms").alias("main_cell"),
        )
    )


def compute_anchor_peak_concurrency(records: DataFrame) -> DataFrame:
    """Compute the daily peak number of concurrent segments for each 4G anchor cell."""
    cell = "lte_start_cell_name"
    start = "segment_start_time"
    end = "segment_end_time"
    nonempty_segments = deduplicate_segments(records).filter(F.col(end) > F.col(start))
    return (
        peak_concurrency(nonempty_segments, [cell], start, end, HOUR_MS)
        .groupBy(as_date(from_epoch_millis("block_start")).alias("session_date"), cell)
        .agg(
            F.sum("starts").alias("segments"),
            F.max("peak").alias("peak_open"),
            label_with_max_weight("peak_at", "peak").alias("peak_time_ms"),
        )
    )


def reconcile_with_counters(
    records: DataFrame, kpis: DataFrame, timezone: str = NETWORK_ZONE
) -> DataFrame:
    """Compare 5G downlink volume from sessions and from counters, per site and local hour."""
    local_start = to_local_time(F.timestamp_millis("segment_start_time"), timezone)
    bits = (
        or_zero(first_bearer_field("nr_downlink_volume_bytes")).cast("double")
        * BITS_PER_BYTE
    )
    session_volumes = (
        deduplicate_segments(records)
        .groupBy(
            extract_site_prefix(first_cell_field("nr_cell_label")).alias("site"),
            floor_time(local_start, 60).alias("hour_start"),
        )
        .agg(scale_rate(F.sum(bits), MEGA).alias("session_mbit"))
        .filter(F.col("site").isNotNull())
    )
    counter_volumes = (
        kpis.filter(
            (F.col("tech") == "5G")
            & (as_date("period_start_time") == F.col("file_date"))
        )
        .groupBy("site", floor_time("period_start_time", 60).alias("hour_start"))
        .agg(F.sum(or_zero("vol")).alias("counter_mbit"))
    )
    return session_volumes.join(
        counter_volumes, ["site", "hour_start"], "full"
    ).withColumn("session_share", safe_ratio("session_mbit", "counter_mbit"))


def extract_cell_segments(records: DataFrame) -> DataFrame:
    """Return each cell visit's duration and downlink volume, with its deduplication key."""
    return build_cell_rows(records).select(
        "session_date",
        F.col("nrcells_nrcelllabel").alias("nr_cell_label"),
        *SEGMENT_KEY,
        F.col("nrcells_durationms").alias("duration_ms"),
        F.col("nrerab_nrdownlinkvolumebytes").alias("downlink_bytes"),
    )


def cell_quarters(segments: DataFrame) -> DataFrame:
    """Aggregate load per 5G cell and 15-minute UTC window.

    Expects the deduplicated output of ``extract_cell_segments``.
    """
    window_start = floor_time(from_epoch_millis("segment_start_time"), 15)
    return segments.groupBy(
        "session_date", "nr_cell_label", window_start.alias("window_start")
    ).agg(
        F.count("*").alias("segments"),
        F.count_distinct("imsi").alias("subscribers"),
        F.try_sum("duration_ms").alias("duration_ms"),
        F.try_sum("downlink_bytes").alias("downlink_bytes"),
    )


def extract_segment_intervals(records: DataFrame) -> DataFrame:
    """Return each accepted message's interval, with ``end_ms`` clamped to at least ``start_ms``."""
    return filter_accepted_sessions(records).select(
        "session_date",
        "imsi",
        F.col("segment_start_time").alias("start_ms"),
        F.greatest("segment_start_time", "segment_end_time").alias("end_ms"),
    )


def sessionize(intervals: DataFrame) -> DataFrame:
    """Merge each subscriber's intervals (segments or sessions) across gaps of up to 30 minutes."""
    sessions = merge_intervals(
        intervals,
        ["imsi"],
        "start_ms",
        "end_ms",
        gap=SESSION_GAP_MS,
        block=F.floor(F.col("start_ms") / HOUR_MS),
        segments=F.sum,
    )
    return sessions.withColumn("session_date", as_date(from_epoch_millis("start_ms")))


def subscriber_sketches(accepted: DataFrame) -> DataFrame:
    """Build a theta sketch of the distinct subscribers per 5G cell and day.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of
    subscribers and is unaffected by duplicates or message order.
    """
    visits = accepted.withColumn("nr_cell_label", F.explode("nr_cells.nr_cell_label"))
    return (
        drop_null_rows(visits, ["nr_cell_label"])
        .groupBy("session_date", "nr_cell_label")
        .agg(F.theta_sketch_agg("imsi", SKETCH_LOG_ENTRIES).alias("sketch"))
    )


def estimate_distinct_subscribers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subscribers from sketches per cell and day, cell, day and overall."""
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_LOG_ENTRIES))
    estimates = aggregate_grouping_sets(
        sketches, [], SUBSCRIBER_GRAINS, "grain", [estimate.alias("subscribers")]
    )
    return estimates.select("grain", "nr_cell_label", "session_date", "subscribers")


def find_heavy_subscribers(
    records: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the subscribers that account for at least ``min_share`` of all messages.

    A frequent-items sketch with ``2 / min_share`` counters finds candidates with no false
    negatives. A second scan counts only those, which avoids shuffling the full subscriber list.
    """
    imsis = drop_null_rows(records, ["imsi"]).select("imsi")
    candidates = imsis.freqItems(["imsi"], min_share / 2).first()[0]
    candidate_imsi = F.when(F.col("imsi").isin(candidates), F.col("imsi"))
    counts, metrics = checkpoint_and_measure(
        imsis.groupBy(candidate_imsi.alias("imsi")).agg(F.count("*").alias("messages")),
        total=F.sum("messages"),
    )
    return (
        drop_null_rows(counts, ["imsi"])
        .withColumn("total_messages", F.lit(metrics["total"]).cast("long"))
        .filter(F.col("messages") / F.col("total_messages") >= min_share)
    )
