"""Streaming jobs for interface polls: live peak rates and up/down events."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from towerline.functions.numbers import MEGA, scale_rate
from towerline.functions.times import as_date, floor_time, start_of_day
from towerline.operators.cleaning import drop_null_rows
from towerline.operators.combine import restrict_to_keys, unpivot_measures
from towerline.operators.timeseries import get_peak_rows
from towerline.plans.link_series import (
    SLOT_MINUTES,
    STATUS_UP,
    select_timestamped_samples,
    clean_samples,
)
from towerline.scratch import as_lookup, checkpointed
from towerline.sinks.targets import ParquetTarget, write_ignore_conflicts
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_parquet
from towerline.streaming.running import (
    HOURS_PER_DAY,
    StreamTable,
    process_available_batches,
)

LINK_PEAKS = """
    devif bigint, slot timestamp_ntz, samples bigint, in_mbps double, out_mbps double,
    sample_date date
"""
TIER_PEAKS = """
    sample_date date, instancia_0 string, direccion string,
    bw_mbps double, peak_slot timestamp_ntz, links bigint
"""
STATUS_EVENTS = """
    devif bigint, changed_at timestamp_ntz, new_state string, previous_since timestamp_ntz,
    change_date date
"""
_TIER_DAY = ("sample_date", "instancia_0", "direccion")
# State schema: each interface's current status and the time it entered that status.
_CURRENT_RUNS = "devif bigint, slot timestamp_ntz, up boolean"


def _polls_to_buckets(polls_df: DataFrame) -> DataFrame:
    """Convert each poll to a five-minute bucket with a sample count of one."""
    return clean_samples(polls_df).select(
        "devif",
        floor_time("slot", SLOT_MINUTES).alias("slot"),
        F.lit(1).cast("long").alias("samples"),
        scale_rate("input_bps", MEGA).alias("in_mbps"),
        scale_rate("output_bps", MEGA).alias("out_mbps"),
        as_date("slot").alias("sample_date"),
    )


def _merge_buckets(buckets_df: DataFrame) -> DataFrame:
    return buckets_df.groupBy("sample_date", "devif", "slot").agg(
        F.sum("samples").alias("samples"),
        F.max("in_mbps").alias("in_mbps"),
        F.max("out_mbps").alias("out_mbps"),
    )


def maintain_link_peaks(polls_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update each interface's five-minute peak rates."""
    name = "live_link_peaks"
    table = StreamTable(warehouse, name, name, "slot", LINK_PEAKS)
    process_available_batches(
        _polls_to_buckets(polls_df),
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, _merge_buckets),
        warehouse.checkpoint(name),
    )
    return table.read(polls_df.sparkSession).drop("sample_date")


def maintain_tier_peaks(
    polls_df: DataFrame, links_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Incrementally update each top tier's daily coincident peak, given a static cleaned catalog.

    Each micro-batch aggregates only the affected hours. The daily peak is the highest hourly peak.
    """
    name = "live_tier_peaks"
    buckets_table = StreamTable(warehouse, name, "live_tier_links", "slot", LINK_PEAKS)
    hourly_table = StreamTable(
        warehouse, name, "live_tier_hours", "peak_slot", TIER_PEAKS
    )
    daily_table = StreamTable(warehouse, name, name, "sample_date", TIER_PEAKS)
    tiers = as_lookup(links_df.select("devif", "instancia_0").distinct())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        affected_hours = buckets_table.upsert(batch_df, batch_id, _merge_buckets).hours
        hourly_table.replace(
            _compute_hourly_tier_peaks(
                buckets_table.read(spark, affected_hours), tiers
            ),
            affected_hours,
        )
        day_starts = {hour - hour % HOURS_PER_DAY for hour in affected_hours}
        hourly_peaks_df = hourly_table.read(
            spark,
            [start + offset for start in day_starts for offset in range(HOURS_PER_DAY)],
        )
        daily_table.replace(
            get_peak_rows(hourly_peaks_df, _TIER_DAY, "peak_slot", "bw_mbps"),
            day_starts,
        )

    matched_df = restrict_to_keys(_polls_to_buckets(polls_df), tiers, ["devif"])
    process_available_batches(matched_df, process_batch, warehouse.checkpoint(name))
    return daily_table.read(polls_df.sparkSession)


def _compute_hourly_tier_peaks(buckets_df: DataFrame, tiers: DataFrame) -> DataFrame:
    rates_df = unpivot_measures(
        buckets_df.join(tiers, "devif"),
        ["sample_date", "instancia_0", "slot"],
        {"IN": "in_mbps", "OUT": "out_mbps"},
        "direccion",
        "mbps",
    )
    totals_df = rates_df.groupBy(*_TIER_DAY, F.col("slot").alias("peak_slot")).agg(
        F.sum("mbps").alias("bw_mbps"), F.count("*").alias("links")
    )
    with_hour_df = totals_df.withColumn("hour", F.hour("peak_slot"))
    return get_peak_rows(
        with_hour_df, [*_TIER_DAY, "hour"], "peak_slot", "bw_mbps"
    ).drop("hour")


def emit_status_changes(polls_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append an event whenever an interface goes down or comes back up.

    ``polls_df`` must deliver complete daily files in date order. Interface state alternates between
    two folders under the checkpoint path, so a retried micro-batch reads the same input state.
    """
    name = "link_status_changes"
    checkpoint_path = warehouse.checkpoint(name)
    events_target = ParquetTarget(warehouse.table(name), ("change_date",))
    interface_window = Window.partitionBy("devif").orderBy("slot")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state_path, next_state_path = (
            f"{checkpoint_path}/runs/{version % 2}"
            for version in (batch_id, batch_id + 1)
        )
        prev_state_df = read_parquet(
            batch_df.sparkSession, prev_state_path, _CURRENT_RUNS
        )
        states_df = _compact_daily_states(batch_df)
        # Detect changes within each day first, to minimise the per-interface sort across days.
        daily_changes_df = _filter_state_changes(
            states_df, Window.partitionBy("devif", as_date("slot")).orderBy("slot")
        )
        runs_df = checkpointed(
            _filter_state_changes(
                prev_state_df.unionByName(daily_changes_df), interface_window
            ).withColumns(
                {
                    "since": F.lag("slot").over(interface_window),
                    "until": F.lead("slot").over(interface_window),
                }
            )
        )
        write_ignore_conflicts(
            _runs_to_events(runs_df),
            events_target,
            ["devif", "changed_at"],
            "change_date",
        )
        next_state_df = runs_df.filter(F.col("until").isNull()).select(
            *prev_state_df.columns
        )
        next_state_df.write.parquet(next_state_path, mode="overwrite")

    status_df = (
        select_timestamped_samples(drop_null_rows(polls_df, ["ifoper"]))
        .filter(as_date("slot") == F.col("file_date"))
        .select("devif", "slot", (F.col("ifoper") == STATUS_UP).alias("up"))
    )
    process_available_batches(status_df, process_batch, checkpoint_path)
    return read_parquet(polls_df.sparkSession, events_target.path, STATUS_EVENTS).drop(
        "change_date"
    )


def _compact_daily_states(status_df: DataFrame) -> DataFrame:
    """Return one state per interface and timestamp, keeping only the first on single-state days.

    Each day's timestamps are shuffled as two sets of second-of-day offsets rather than as separate
    rows. The size of the sets is bounded by the number of seconds in a day.
    """
    is_up = F.col("up")
    up_seconds = F.col("ups")
    down_seconds = F.col("downs")
    second_of_day = (F.col("slot") - start_of_day("slot")).cast("int").alias("second")
    daily_df = (
        status_df.select("devif", as_date("slot").alias("day"), second_of_day, is_up)
        .groupBy("devif", "day")
        .agg(
            F.collect_set(F.when(is_up, F.col("second"))).alias("ups"),
            F.collect_set(F.when(~is_up, F.col("second"))).alias("downs"),
        )
    )
    has_single_state = (F.size(up_seconds) == 0) | (F.size(down_seconds) == 0)
    # Down takes precedence when polls with the same timestamp conflict.
    seconds_by_state = F.stack(
        F.lit(2),
        F.lit(True),
        F.array_except(up_seconds, down_seconds),
        F.lit(False),
        down_seconds,
    )
    first_second = F.slice(F.sort_array("seconds"), 1, 1)
    retained_seconds = F.when(F.col("steady"), first_second).otherwise(F.col("seconds"))
    slot = start_of_day("day") + F.expr("INTERVAL 1 SECOND") * F.col("second")
    return (
        daily_df.select(
            "devif",
            "day",
            has_single_state.alias("steady"),
            seconds_by_state.alias("up", "seconds"),
        )
        .select("devif", "day", is_up, F.explode(retained_seconds).alias("second"))
        .select("devif", slot.alias("slot"), is_up)
    )


def _filter_state_changes(states_df: DataFrame, window_spec: WindowSpec) -> DataFrame:
    is_unchanged = F.lag("up").over(window_spec).eqNullSafe(F.col("up"))
    return (
        states_df.withColumn("unchanged", is_unchanged)
        .filter("NOT unchanged")
        .drop("unchanged")
    )


def _runs_to_events(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(F.col("since").isNotNull()).select(
        "devif",
        F.col("slot").alias("changed_at"),
        F.when(F.col("up"), "UP").otherwise("DOWN").alias("new_state"),
        F.col("since").alias("previous_since"),
        as_date("slot").alias("change_date"),
    )
