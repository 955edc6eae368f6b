"""Compute cell KPIs from the records of the radio counter file feeds."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.functions.kpi import MEASURES, kpi_lte_bits, kpi_nr
from towerline.functions.naming import (
    classify_cell,
    extract_cell_id,
    extract_station_id,
)
from towerline.functions.numbers import parse_number
from towerline.functions.times import MINUTE_FORMAT, parse_timestamp
from towerline.operators.cleaning import drop_null_rows, first_failed_check
from towerline.operators.combine import merge_rows_by_max
from towerline.operators.costly import with_pushdown_barrier, apply_per_distinct_value
from towerline.operators.periods import filter_period, prefilter_by_date_substring
from towerline.scratch import as_lookup, checkpointed
from towerline.sources.counter_files import with_counter_file_fields

QUARTER_HOURLY = 15
HOURLY = 60
# Hours to wait for each feed to deliver a period before processing it.
LAG_HOURS = {QUARTER_HOURLY: 12, HOURLY: 7}

# Family ID and counter ID of each counter used in the KPIs.
LTE_VOLUME_FAMILY = "1526726664"
LTE_DOWNLINK_BITS = "1526728261"
LTE_USERS_FAMILY = "1526726705"
LTE_PEAK_USERS = "1526727379"
NR_VOLUME_FAMILY = "1911816247"
NR_DOWNLINK_KBITS = "1911816643"
NR_USERS_FAMILY = "1911816243"
NR_PEAK_USERS = "1911816772"
KPI_FAMILIES = (LTE_VOLUME_FAMILY, LTE_USERS_FAMILY, NR_VOLUME_FAMILY, NR_USERS_FAMILY)

CELL_QUARTER_HOUR_KEYS = ("file_date", "site", "cell", "tech", "period_start_time")
CELL_HOUR_KEYS = ("file_date", "site", "cell", "tech", "enodeid", "period_start_time")


def parse_dictionary_entries(dictionary_df: DataFrame) -> DataFrame:
    """Deduplicate the dictionary by ``family`` and counter ID, keeping the greatest counter name."""
    return (
        drop_null_rows(dictionary_df, ["table_id", "counter_id"])
        .groupBy(F.col("table_id").alias("family"), "counter_id")
        .agg(F.max("counter_name").alias("counter_name"))
    )


def find_malformed_entries(dictionary_df: DataFrame) -> DataFrame:
    """Return the dictionary rows whose table ID or counter ID contains anything but digits."""
    digits_pattern = r"^\d+\z"
    return dictionary_df.filter(
        ~F.col("table_id").rlike(digits_pattern)
        | ~F.col("counter_id").rlike(digits_pattern)
    )


def resolve_cells(names: DataFrame, hourly_rules: bool = False) -> DataFrame:
    """Parse ``cell``, ``enodeid``, ``site`` and ``tech`` from ``object_name``, or null if absent.

    The hourly feed's rules don't recognise 5G stations and leave the technology in lower case.
    """
    parsed_df = names.withColumn("_name", F.lower("object_name")).withColumns(
        {
            "cell": extract_cell_id("_name", nr=not hourly_rules),
            "enodeid": extract_station_id("_name"),
        }
    )
    site_and_tech = classify_cell(
        "cell", nr=not hourly_rules, upper_tech=not hourly_rules
    )
    resolved_df = parsed_df.withColumn("_place", site_and_tech).select(
        *names.columns, "cell", "enodeid", "_place.*"
    )
    return with_pushdown_barrier(resolved_df, "cell", "enodeid", "site", "tech")


def summarize_name_resolution(records_df: DataFrame) -> DataFrame:
    """Return the resolved cell fields and record count for each distinct object name."""
    by_name = drop_null_rows(records_df, ["object_name"]).groupBy("object_name")
    resolved_df = resolve_cells(by_name.agg(F.count("*").alias("records")))
    return resolved_df.select(
        "object_name", "cell", "enodeid", "site", "tech", "records"
    )


def validate_records(records_df: DataFrame, hourly_rules: bool = False) -> DataFrame:
    """Add each record's period and cell, plus a rejection ``reason`` if either can't be parsed."""
    resolve = partial(resolve_cells, hourly_rules=hourly_rules)
    parsed_df = apply_per_distinct_value(records_df, "object_name", resolve).withColumn(
        "period_start_time", parse_timestamp("result_time", MINUTE_FORMAT)
    )
    checks = {
        "invalid_time": F.col("period_start_time").isNotNull(),
        "unresolved_name": F.col("site").isNotNull(),
    }
    if hourly_rules:
        checks["no_station_number"] = F.col("enodeid").isNotNull()
    return with_pushdown_barrier(parsed_df, "period_start_time").withColumn(
        "reason", first_failed_check(**checks)
    )


def filter_kpi_files(
    files_df: DataFrame, period_minutes: int, days: Days | None = None
) -> DataFrame:
    """Keep the rows from a feed's KPI source files. The input must have the counter file fields."""
    feed_df = files_df.filter(
        (F.col("minutes") == period_minutes) & F.col("family").isin(*KPI_FAMILIES)
    )
    return filter_period(feed_df, "file_date", days)


def select_feed_records(
    records_df: DataFrame, period_minutes: int, days: Days | None = None
) -> DataFrame:
    """Select and validate the records of one feed.

    Days are filtered at scan time by file name, and by partition pruning if ``file_date`` exists.
    """

    def filter_feed_files(df: DataFrame) -> DataFrame:
        kpi_files_df = filter_kpi_files(
            with_counter_file_fields(df), period_minutes, days
        )
        return kpi_files_df.select(*df.columns, "family", "file_date")

    if "file_date" in records_df.columns:
        records_df = filter_period(records_df, "file_date", days).drop("file_date")
    prefiltered_df = prefilter_by_date_substring(
        records_df, "file_name", f"_{period_minutes}_", days
    )
    feed_df = apply_per_distinct_value(prefiltered_df, "file_name", filter_feed_files)
    return validate_records(feed_df, hourly_rules=period_minutes == HOURLY)


def select_rejected_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull()).select(
        "file_date",
        "file_name",
        "landed_at",
        "result_time",
        "object_name",
        "readings",
        "reason",
    )


def _filter_valid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNull() & (F.size("readings") > 0))


def _max_counter_reading(counter_id: Column | str) -> Column:
    """Return a record's maximum numeric reading for the given counter."""
    return F.array_max(
        F.transform(
            "readings",
            lambda entry: F.when(
                entry["counter_id"] == counter_id, parse_number(entry["reading"])
            ),
        )
    )


def extract_quarter_hour_readings(validated_df: DataFrame) -> DataFrame:
    """Extract the ``volume`` and ``users`` readings from each valid 4G or 5G record."""
    is_lte = F.col("tech") == "4G"
    return (
        _filter_valid_records(validated_df)
        .filter(F.col("tech").isin("4G", "5G"))
        .select(
            *CELL_QUARTER_HOUR_KEYS,
            _max_counter_reading(
                F.when(is_lte, LTE_DOWNLINK_BITS).otherwise(NR_DOWNLINK_KBITS)
            ).alias("volume"),
            _max_counter_reading(
                F.when(is_lte, LTE_PEAK_USERS).otherwise(NR_PEAK_USERS)
            ).alias("users"),
            F.col("landed_at").alias("last_landed_at"),
        )
    )


def measure_quarter_hours(readings: DataFrame) -> DataFrame:
    """Take the maximum readings per cell and quarter hour, and compute the KPI measures from them."""
    lte_measures = kpi_lte_bits("volume", "users", QUARTER_HOURLY, fill_users=True)
    nr_measures = kpi_nr("volume", "users", QUARTER_HOURLY)
    return merge_rows_by_max(readings, CELL_QUARTER_HOUR_KEYS).withColumns(
        {
            name: F.when(F.col("tech") == "4G", lte_measures[name]).otherwise(
                nr_measures[name]
            )
            for name in MEASURES
        }
    )


def quarter_hour_kpis(validated_df: DataFrame) -> DataFrame:
    """Compute KPIs for 4G and 5G cells, deduplicating redelivered readings by maximum value."""
    return measure_quarter_hours(extract_quarter_hour_readings(validated_df)).select(
        *CELL_QUARTER_HOUR_KEYS, *MEASURES
    )


def join_counter_families(readings: DataFrame) -> DataFrame:
    """Merge counter families per cell hour, keeping the cell hours in each day's lowest family ID.

    This is equivalent to a chain of left joins in family order, but needs only one aggregation.
    """
    merged_df = checkpointed(
        readings.groupBy(*CELL_HOUR_KEYS).agg(
            F.min(F.col("family").cast("long")).alias("family"),
            F.max("volume").alias("volume"),
            F.max("users").alias("users"),
        )
    )
    # Safe to broadcast: there is only one row per day.
    min_family_df = F.broadcast(
        merged_df.groupBy("file_date").agg(F.min("family").alias("family"))
    )
    return merged_df.join(min_family_df, ["file_date", "family"], "left_semi")


def hourly_kpis(validated_df: DataFrame) -> DataFrame:
    """Compute KPIs with the 4G formulas for every cell with a station ID, regardless of technology."""
    family = F.col("family")
    readings = _filter_valid_records(validated_df).select(
        *CELL_HOUR_KEYS,
        "family",
        F.when(
            family == LTE_VOLUME_FAMILY, _max_counter_reading(LTE_DOWNLINK_BITS)
        ).alias("volume"),
        F.when(family == LTE_USERS_FAMILY, _max_counter_reading(LTE_PEAK_USERS)).alias(
            "users"
        ),
    )
    measures = kpi_lte_bits("volume", "users", HOURLY, fill_users=False)
    return (
        join_counter_families(readings)
        .withColumns(measures)
        .select(*CELL_HOUR_KEYS, *MEASURES)
    )


def explode_readings(records_df: DataFrame, *id_cols: str) -> DataFrame:
    """Explode to one row per record and counter. A non-numeric ``reading`` becomes null."""
    return records_df.select(*id_cols, F.inline("readings")).withColumn(
        "reading", parse_number("reading")
    )


def apply_counter_dictionary(
    records_df: DataFrame, dictionary_df: DataFrame
) -> DataFrame:
    """Return the name and maximum reading of each dictionary counter per cell and period."""
    cell_period_keys = [
        "minutes",
        "site",
        "cell",
        "tech",
        "period_start_time",
        "family",
    ]
    parsed_df = apply_per_distinct_value(
        records_df, "file_name", with_counter_file_fields
    )
    valid_df = _filter_valid_records(validate_records(parsed_df))
    return (
        explode_readings(valid_df, *cell_period_keys)
        .join(
            as_lookup(parse_dictionary_entries(dictionary_df)), ["family", "counter_id"]
        )
        .groupBy(*cell_period_keys, "counter_id", "counter_name")
        .agg(F.max("reading").alias("reading"))
    )
