"""Delivery quality checks for counter files: late, missing, duplicate and conflicting deliveries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.functions.times import (
    MINUTE_FORMAT,
    hours,
    start_of_day,
    parse_timestamp,
    period_keys,
)
from towerline.operators.cleaning import drop_null_rows
from towerline.operators.combine import restrict_to_keys, union_tagged
from towerline.operators.costly import with_pushdown_barrier
from towerline.operators.ledger import replay_ledger
from towerline.plans.counters import HOURLY, LAG_HOURS, QUARTER_HOURLY, explode_readings
from towerline.scratch import as_lookup, checkpointed
from towerline.sources.counter_files import with_counter_file_fields

# Hours that a processed file name is retained in each feed's ledger.
LEDGER_TTL_HOURS = {QUARTER_HOURLY: 72, HOURLY: 48}
# A day is closed by the run that processes this hour.
CLOSING_HOUR = 23


def feed_interval(hours_by_feed: Mapping[int, int]) -> Column:
    """Look up the interval for the feed identified by a row's ``minutes``."""
    return F.coalesce(
        *(
            F.when(F.col("minutes") == feed, hours(n))
            for feed, n in hours_by_feed.items()
        )
    )


def summarize_deliveries(records_df: DataFrame) -> DataFrame:
    """Return one row per counter file delivery, with its file name fields and record count."""
    counts_df = records_df.groupBy("file_name", "landed_at").agg(
        F.count("*").alias("records")
    )
    # Block predicate pushdown so that the file name pattern isn't evaluated on every record.
    return with_counter_file_fields(with_pushdown_barrier(counts_df, "file_name"))


def compute_ledger_decisions(
    deliveries_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Flag the deliveries accepted by a TTL-based ledger of processed file names.

    ``ledger_df`` holds the deliveries accepted by earlier runs. Reprocessing one accepts it again.
    """
    arrivals_df = (
        union_tagged({True: deliveries_df, False: ledger_df}, "current")
        .groupBy("file_name", "minutes", "file_date", "landed_at")
        .agg(F.bool_or("current").alias("current"))
    )
    ttl = feed_interval(LEDGER_TTL_HOURS)
    replayed_df = replay_ledger(arrivals_df, ["file_name", "minutes"], "landed_at", ttl)
    is_accepted = F.col("landed_at") == F.col("ledger_at")
    return (
        replayed_df.filter("current").drop("current").withColumn("taken", is_accepted)
    )


def compute_delivery_lateness(records_df: DataFrame) -> DataFrame:
    """Compute each delivery's delay after its period end and whether it missed the closing run."""
    closing_run = (
        start_of_day("period_start") + hours(CLOSING_HOUR) + feed_interval(LAG_HOURS)
    )
    delay = (F.col("landed_at") - F.col("period_end")).cast("decimal(20,6)")
    return (
        summarize_deliveries(records_df)
        .withColumn("keys", period_keys("period_start"))
        .select(
            "file_name",
            "landed_at",
            "keys.*",
            closing_run.alias("closing_run"),
            (F.col("landed_at") > closing_run).alias("missed"),
            F.floor(delay).cast("long").alias("delay_seconds"),
            "records",
        )
    )


def compute_feed_completeness(records_df: DataFrame) -> DataFrame:
    """Count missing periods and redeliveries per day, host, family and feed.

    A period is missing if another host or family delivered it for the same day and feed.
    A day has at most 1,440 distinct start times, which bounds the size of the collected sets.
    """
    stream_keys = ["file_date", "host", "family", "minutes"]
    streams_df = checkpointed(
        summarize_deliveries(records_df)
        .groupBy(*stream_keys, "file_name", "period_start")
        .agg(F.count("*").alias("deliveries"))
        .groupBy(*stream_keys)
        .agg(
            F.collect_set("period_start").alias("starts"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("files"),
        )
    )
    expected_df = (
        streams_df.select("file_date", "minutes", F.explode("starts").alias("start"))
        .groupBy("file_date", "minutes")
        .agg(F.collect_set("start").alias("expected"))
    )
    missing_starts = F.array_except("expected", "starts")
    return streams_df.join(as_lookup(expected_df), ["file_date", "minutes"]).select(
        *stream_keys,
        F.size("starts").cast("long").alias("periods"),
        F.size("expected").cast("long").alias("expected_periods"),
        F.size(missing_starts).cast("long").alias("missing_periods"),
        F.array_min(missing_starts).alias("first_missing"),
        "deliveries",
        (F.col("deliveries") - F.col("files")).alias("redeliveries"),
    )


def find_redelivery_conflicts(records_df: DataFrame) -> DataFrame:
    """Find readings that were delivered with conflicting values.

    Conflicts are rare, so the first pass finds candidates by shuffling a hash of the wide key.
    The second pass groups them by the full key, so a hash collision only adds a candidate.
    """
    reading_keys = ["file_name", "object_name", "result_time", "counter_id"]
    readings_df = explode_readings(
        records_df, "file_name", "object_name", "result_time", "landed_at"
    )
    readings_df = readings_df.withColumn("digest", F.xxhash64(*reading_keys))
    digests_df = readings_df.groupBy("digest").agg(
        (F.min("reading") < F.max("reading")).alias("varies")
    )
    candidates_df = restrict_to_keys(
        readings_df, as_lookup(digests_df.filter("varies")), ["digest"]
    )
    conflicts_df = (
        candidates_df.groupBy(*reading_keys, "landed_at")
        .agg(F.min("reading").alias("low"), F.max("reading").alias("high"))
        .filter(F.col("high").isNotNull())
        .groupBy(*reading_keys)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("low").alias("min_reading"),
            F.max("high").alias("max_reading"),
            F.max_by("high", "landed_at").alias("latest_reading"),
        )
        .filter(F.col("min_reading") < F.col("max_reading"))
        .withColumn("result_time", parse_timestamp("result_time", MINUTE_FORMAT))
        .withColumnRenamed("result_time", "period_start_time")
        .withColumn("corrected_down", F.col("latest_reading") < F.col("max_reading"))
    )
    return drop_null_rows(
        conflicts_df, ["object_name", "period_start_time", "counter_id"]
    )
