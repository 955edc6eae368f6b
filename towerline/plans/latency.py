"""Backhaul quality metrics from round-trip probes: delay in milliseconds and packet loss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.functions.naming import extract_site_prefix
from towerline.functions.numbers import round_for_ranking, safe_ratio
from towerline.functions.times import combine_date_time, as_date, floor_time
from towerline.operators.cleaning import (
    coerce_numeric,
    drop_null_rows,
    cast_to_integers,
)
from towerline.operators.combine import restrict_to_keys, union_all
from towerline.operators.costly import with_pushdown_barrier, spread
from towerline.operators.groups import GroupedRows, Quantiles
from towerline.operators.sequences import merge_intervals
from towerline.plans.cell_traffic import aggregate_site_hours
from towerline.scratch import checkpointed
from towerline.sources.latency_archives import (
    LATENCY_HEADER_MAP,
    parse_export_date,
    filter_by_export_day,
    read_zipped_csv,
    with_archive_fields,
)

READING_COLUMNS = ("max_rtt", "min_rtt", "mean_rtt", "rx_packets", "tx_packets")
SAMPLE_COLUMNS = ("measured_at", "enodeb", "twamp_id", *READING_COLUMNS)

CORRELATION_MIN_HOURS = 3
ALERT_LOSS_PERCENT = 1
ALERT_DELAY_MS = 50


def parse_samples(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse text records into typed samples, dropping any with a missing, invalid or ``NIL`` field."""
    complete_records = spread(
        drop_null_rows(records, list(LATENCY_HEADER_MAP.values()))
    )
    parsed = coerce_numeric(
        complete_records, ["sender_index", *READING_COLUMNS]
    ).withColumn("measured_at", combine_date_time("date_text", "time_text"))
    required_columns = ["measured_at", *READING_COLUMNS]
    valid_samples = drop_null_rows(
        with_pushdown_barrier(parsed, *required_columns), required_columns
    )
    column_types = {"sender_index": "tinyint", **dict.fromkeys(READING_COLUMNS, "int")}
    return (
        cast_to_integers(valid_samples, column_types)
        .withColumnsRenamed({"enodeb_name": "enodeb", "sender_index": "twamp_id"})
        .select(*passthrough_columns, *SAMPLE_COLUMNS)
    )


def select_complete_samples(records: DataFrame) -> DataFrame:
    """Return the samples that have all five readings, with ``sample_date`` added."""
    samples = drop_null_rows(parse_samples(records), READING_COLUMNS)
    return samples.withColumn("sample_date", as_date("measured_at"))


def _lost_packets() -> Column:
    """Sum lost packets, clamping each sample at zero as a probe may report more received than sent."""
    return F.sum(
        F.greatest(F.col("tx_packets").cast("long") - F.col("rx_packets"), F.lit(0))
    )


def aggregate_station_days(records: DataFrame) -> DataFrame:
    """Aggregate delay and packet loss per base station and day over its senders' distinct samples."""
    samples = checkpointed(select_complete_samples(records).distinct())
    daily_stats = GroupedRows.split(samples, ["sample_date", "enodeb"]).summarise(
        samples=F.count("*"),
        min_rtt=F.min("min_rtt"),
        max_rtt=F.max("max_rtt"),
        mean_rtt=F.avg("mean_rtt"),
        p95_rtt=Quantiles("mean_rtt", (0.95,)),
        sent=F.sum("tx_packets"),
        lost=_lost_packets(),
    )
    return daily_stats.withColumns(
        {"p95_rtt": F.col("p95_rtt")[0], "loss_ratio": safe_ratio("lost", "sent")}
    )


def detect_sliding_window_alerts(samples: DataFrame) -> DataFrame:
    """Return the one-hour windows, sliding by 15 minutes, that exceed the loss or delay threshold."""
    window_stats = samples.groupBy(
        "enodeb", F.window("measured_at", "60 minutes", "15 minutes")
    ).agg(
        F.count("*").alias("samples"),
        F.sum("tx_packets").alias("sent"),
        _lost_packets().alias("lost"),
        F.avg("mean_rtt").alias("mean_rtt"),
    )
    has_high_loss = F.col("lost") * 100 > F.col("sent") * ALERT_LOSS_PERCENT
    return window_stats.filter(
        has_high_loss | (F.col("mean_rtt") > ALERT_DELAY_MS)
    ).select(
        "enodeb",
        F.col("window.start").alias("window_start"),
        "samples",
        "sent",
        "lost",
        "mean_rtt",
    )


def compute_load_correlation(records: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each site's Pearson correlation between hourly backhaul delay and radio traffic."""
    hourly_delays = (
        drop_null_rows(parse_samples(records), ["mean_rtt"])
        .distinct()
        .groupBy(
            extract_site_prefix("enodeb").alias("site"),
            floor_time("measured_at", 60).alias("hour_start"),
        )
        .agg(F.avg("mean_rtt").alias("delay"))
    )

    def has_variance(column: str) -> Column:
        return round_for_ranking(F.min(column)) < round_for_ranking(F.max(column))

    is_defined = (
        (F.count("*") >= CORRELATION_MIN_HOURS)
        & has_variance("delay")
        & has_variance("vol")
    )
    # Computed manually because F.corr fails on a constant series in ANSI mode.
    pearson = safe_ratio(
        F.covar_pop("delay", "vol"), F.stddev_pop("delay") * F.stddev_pop("vol")
    )
    return (
        hourly_delays.join(aggregate_site_hours(history), ["site", "hour_start"])
        .groupBy("site")
        .agg(
            F.count("*").alias("hours"),
            F.avg("delay").alias("mean_delay"),
            F.avg("vol").alias("mean_load"),
            F.when(is_defined, pearson).alias("correlation"),
        )
    )


def export_alarms(
    deliveries: DataFrame, tasks: DataFrame, days: Days | None = None
) -> DataFrame:
    """Return each task's date ranges with ``missing``, ``several`` or ``unreadable`` exports.

    Missing days are the gaps between exports, so a task with no deliveries gets a single range
    covering the whole period.
    """
    if days is None:
        landed_day = F.unix_date(as_date("landed_at"))
        first_day, last_day = map(
            F.lit, deliveries.agg(F.min(landed_day), F.max(landed_day)).first()
        )
    else:
        first_day, last_day = (
            F.unix_date(F.lit(day)) for day in (days.first, days.last)
        )
    tasks = tasks.select("task").distinct()
    problem = F.when(F.count_distinct("file_name") > 1, "several").when(
        F.count("problem") > 0, "unreadable"
    )
    exports = checkpointed(
        read_zipped_csv(filter_by_export_day(with_archive_fields(deliveries), days))
        .groupBy("task", F.unix_date(parse_export_date()).alias("first"))
        .agg(problem.alias("problem"))
        .filter(F.col("first").between(first_day, last_day))
        .transform(restrict_to_keys, tasks, ["task"])
    )
    boundary_days = tasks.withColumn(
        "first", F.explode(F.array(first_day - 1, last_day + 1).cast("array<int>"))
    )
    next_day = F.lead("first").over(Window.partitionBy("task").orderBy("first"))
    missing_ranges = union_all([exports, boundary_days]).withColumns(
        {"first": F.col("first") + 1, "last": next_day - 1, "problem": F.lit("missing")}
    )
    invalid_exports = drop_null_rows(exports, ["problem"]).withColumn(
        "last", F.col("first")
    )
    invalid_ranges = merge_intervals(
        invalid_exports, ["task", "problem"], "first", "last", gap=1
    )
    alarm_ranges = union_all([missing_ranges, invalid_ranges])
    return alarm_ranges.filter(F.col("first") <= F.col("last")).select(
        "task",
        F.date_from_unix_date("first").alias("first_day"),
        F.date_from_unix_date("last").alias("last_day"),
        (F.col("last") - F.col("first") + 1).alias("days"),
        "problem",
    )
