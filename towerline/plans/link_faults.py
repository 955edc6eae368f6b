"""Detect transport network outages and data quality issues from polled traffic samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.numbers import KILO, or_zero, safe_ratio, scale_rate
from towerline.functions.text import clean_device, strip_domain
from towerline.functions.times import as_date, floor_time, minute_of_day, minutes
from towerline.operators.cleaning import drop_null_rows, drop_sentinel, filter_equals
from towerline.operators.sequences import merge_intervals
from towerline.plans.catalog import MISSING_LABEL, get_link_capacities
from towerline.plans.link_series import (
    SLOT_MINUTES,
    STATUS_UP,
    select_timestamped_samples,
)


def compute_daily_availability(traffic: DataFrame) -> DataFrame:
    """Compute each interface's daily polling gaps and the fraction of polled slots it was up."""
    samples = select_timestamped_samples(traffic).select(
        as_date("slot").alias("sample_date"),
        "devif",
        F.floor(minute_of_day("slot") / SLOT_MINUTES).cast("smallint").alias("number"),
        (F.col("ifoper") != STATUS_UP).alias("down"),
    )
    # A day has 288 slots, so the collected sets stay small regardless of polling frequency.
    daily_slots = samples.groupBy("sample_date", "devif").agg(
        F.sort_array(F.collect_set("number")).alias("numbers"),
        F.size(F.collect_set(F.when(F.col("down"), F.col("number")))).alias(
            "down_slots"
        ),
    )
    polled_slots = F.size("numbers")
    down_slots = F.col("down_slots")
    gaps = F.transform(
        "numbers",
        lambda slot_number, i: or_zero(slot_number - F.get("numbers", i - 1) - 1),
    )
    return daily_slots.select(
        "sample_date",
        "devif",
        polled_slots.alias("polled_slots"),
        (F.array_max("numbers") - F.array_min("numbers") + 1 - polled_slots).alias(
            "missing_slots"
        ),
        F.array_max(gaps).cast("int").alias("longest_gap"),
        down_slots,
        ((polled_slots - down_slots) / polled_slots).alias("availability"),
    )


def detect_device_incidents(traffic: DataFrame) -> DataFrame:
    """Merge consecutive slots in which a router had enabled ports down into a single incident.

    ``peak_ports_down`` is the maximum number of ports down at once, ``port_minutes`` is the total
    downtime across ports, and ``isolated_slots`` counts the slots with all polled ports down.
    """
    enabled_ports = filter_equals(
        drop_null_rows(traffic, ["devname", "ifoper"]), ifadmin=STATUS_UP
    )
    ports_down = F.count_if("down")
    device_slots = (
        select_timestamped_samples(
            drop_sentinel(enabled_ports, ["devname"], MISSING_LABEL)
        )
        .groupBy(
            "devif",
            clean_device(strip_domain("devname")).alias("device"),
            floor_time("slot", SLOT_MINUTES).alias("first_slot"),
        )
        .agg(F.bool_or(F.col("ifoper") != STATUS_UP).alias("down"))
        .groupBy("device", "first_slot")
        .agg(
            F.col("first_slot").alias("last_slot"),
            ports_down.alias("peak_ports_down"),
            (ports_down * SLOT_MINUTES).alias("port_minutes"),
            F.bool_and("down").cast("int").alias("isolated_slots"),
        )
    )
    return merge_intervals(
        device_slots.filter(F.col("peak_ports_down") > 0),
        ["device"],
        "first_slot",
        "last_slot",
        gap=minutes(SLOT_MINUTES),
        peak_ports_down=F.max,
        port_minutes=F.sum,
        isolated_slots=F.sum,
    )


def find_capacity_mismatches(traffic: DataFrame, links: DataFrame) -> DataFrame:
    """Find links whose catalog capacity differs from the latest reported port speed.

    All utilization metrics for these links are off by a factor of ``capacity_ratio``.
    """
    latest_speeds = (
        traffic.filter(F.col("ifspeed") > 0)
        .groupBy("devif", "file_date")
        .agg(F.max("ifspeed").alias("ifspeed"))
        .groupBy("devif")
        .agg(
            F.max("file_date").alias("last_polled"),
            scale_rate(F.max_by("ifspeed", "file_date"), KILO).alias("port_mbps"),
        )
    )
    return (
        latest_speeds.join(get_link_capacities(links), "devif")
        .filter(~F.col("capacidad").eqNullSafe(F.col("port_mbps")))
        .withColumn("capacity_ratio", safe_ratio("capacidad", "port_mbps"))
    )
