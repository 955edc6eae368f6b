"""Capacity planning: link utilization, peak times and capacity forecasts.

``series`` is the output of ``series_v2``, ``links`` the current catalog and ``traffic`` raw samples.
Window functions and exact percentiles run only after samples are downsampled to five-minute slots,
so each link's row count is bounded by the date range, regardless of polling frequency.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerline.functions.numbers import round_for_ranking, or_zero, safe_ratio
from towerline.functions.times import local_epoch_seconds, as_date, minutes, week_start
from towerline.operators.cleaning import (
    coerce_numeric,
    drop_null_rows,
    handle_negatives,
)
from towerline.operators.combine import restrict_to_keys, top_n_per_group
from towerline.operators.partitions import spread
from towerline.operators.quantiles import sorted_quantile
from towerline.operators.rollup import aggregate_grouping_sets
from towerline.operators.sequences import merge_intervals
from towerline.operators.timeseries import get_peak_rows, resample_max
from towerline.plans.catalog import TIERS, UNKNOWN_LABEL, get_link_capacities
from towerline.plans.link_series import (
    RATE_COLUMNS,
    SERIES_KEYS,
    SLOT_MINUTES,
    unpivot_directions,
    clean_samples,
)
from towerline.scratch import as_lookup, checkpointed, staged

CONGESTED_SHARE = 0.8
EPISODE_MIN_SLOTS = 3
TOP_LINKS = 5
TREND_MIN_DAYS = 3
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

_TILE_LINKS = 1000
_ENDS = ("extremo_a", "extremo_b")


def daily_utilization(series: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each link's daily peak and mean load, in Mbit/s and as fractions of its capacity."""
    peak_sort_key = F.struct((-F.col("mbps")).alias("depth"), "slot")
    daily_stats = series.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("slots"),
        F.max("mbps").alias("peak_mbps"),
        F.min(peak_sort_key)["slot"].alias("peak_slot"),
        F.avg("mbps").alias("mean_mbps"),
    )
    return daily_stats.join(get_link_capacities(links), "devif").select(
        *daily_stats.columns,
        "capacidad",
        safe_ratio("peak_mbps", "capacidad").alias("peak_utilization"),
        safe_ratio("mean_mbps", "capacidad").alias("mean_utilization"),
    )


def weekly_tier_utilization(series: DataFrame, links: DataFrame) -> DataFrame:
    """Compare each tier's weekly coincident peak with its capacity, counting each link once."""
    series = staged(series)
    capacities = as_lookup(get_link_capacities(links, *TIERS))
    # Partition by hour and link hash bucket so each task can pre-aggregate over both time and links.
    link_bucket = F.pmod(
        F.xxhash64("devif"), F.lit(capacities.count() // _TILE_LINKS + 1)
    )
    partition_key = F.xxhash64(F.floor(local_epoch_seconds("slot") / 3600), link_bucket)
    link_slots = (
        spread(
            series.withColumn("tile", partition_key),
            ["tile", "direccion"],
            series.count(),
        )
        .groupBy(
            "tile",
            week_start("file_date").alias("week_start"),
            "devif",
            "direccion",
            "slot",
        )
        .agg(F.max("mbps").alias("mbps"))
        .join(capacities, "devif")
    )
    tier_keys = ["week_start", *TIERS, "direccion"]
    # Compute the tier's total per slot and each link's peak in a single pass.
    partial_aggregates = aggregate_grouping_sets(
        link_slots,
        tier_keys,
        {False: ["slot"], True: ["devif"]},
        "per_link",
        [
            F.sum("mbps").alias("summed"),
            F.max("mbps").alias("peak"),
            F.max(or_zero("capacidad")).alias("capacidad"),
        ],
    )
    is_link_row = F.col("per_link")
    weekly_stats = partial_aggregates.groupBy(*tier_keys).agg(
        F.count_if(is_link_row).alias("links"),
        F.sum(F.when(is_link_row, F.col("capacidad"))).alias("capacidad"),
        F.max(F.when(~is_link_row, F.col("summed"))).alias("bw_mbps"),
        F.sum(F.when(is_link_row, F.col("peak"))).alias("sum_of_peaks"),
    )
    # Cap the coincident peak, as floating-point error could push it above the sum of per-link peaks.
    bw_mbps = F.least("bw_mbps", "sum_of_peaks")
    return weekly_stats.withColumns(
        {"bw_mbps": bw_mbps, "utilization": safe_ratio(bw_mbps, "capacidad")}
    )


def compute_monthly_p95(traffic: DataFrame) -> DataFrame:
    """Compute the exact monthly p95 of each interface's five-minute peaks, as in transit billing."""
    peaks = resample_max(
        clean_samples(traffic), ["devif"], "slot", SLOT_MINUTES, RATE_COLUMNS
    )
    with_month = peaks.select(
        F.trunc(as_date("slot"), "month").alias("month_start"), "devif", *RATE_COLUMNS
    )
    sorted_rates = F.col("ascending")
    return (
        unpivot_directions(with_month, "month_start", "devif")
        .groupBy("devif", "month_start", "direccion")
        .agg(F.sort_array(F.collect_list("mbps")).alias("ascending"))
        .select(
            "month_start",
            "devif",
            "direccion",
            F.size(sorted_rates).cast("long").alias("slots"),
            sorted_quantile(sorted_rates, 0.95).alias("p95_mbps"),
            F.array_max(sorted_rates).alias("max_mbps"),
        )
    )


def estimate_percentiles(
    traffic: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Approximate percentiles of each interface's full raw history using small mergeable sketches."""
    rates = coerce_numeric(drop_null_rows(traffic, ["devif"]), RATE_COLUMNS)
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("mbps", fractions, PERCENTILE_ACCURACY)
    return (
        unpivot_directions(handle_negatives(rates, RATE_COLUMNS, "null"), "devif")
        .groupBy("devif", "direccion")
        .agg(
            F.count("*").alias("samples"),
            *(
                estimates[i].alias(f"p{percentile}_mbps")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def congestion_episodes(
    series: DataFrame,
    links: DataFrame,
    share: float = CONGESTED_SHARE,
    min_slots: int = EPISODE_MIN_SLOTS,
) -> DataFrame:
    """Find runs of consecutive slots in which a link uses at least ``share`` of its capacity."""
    with_capacity = series.join(
        get_link_capacities(links).filter(F.col("capacidad") > 0), "devif"
    )
    congested_slots = (
        with_capacity.filter(F.col("mbps") >= share * F.col("capacidad"))
        .groupBy("devif", "direccion", F.col("slot").alias("first_slot"))
        .agg(F.max(F.col("mbps") / F.col("capacidad")).alias("peak_utilization"))
        .withColumns({"last_slot": F.col("first_slot"), "slots": F.lit(1)})
    )
    episodes = merge_intervals(
        congested_slots,
        ["devif", "direccion"],
        "first_slot",
        "last_slot",
        gap=minutes(SLOT_MINUTES),
        slots=F.sum,
        peak_utilization=F.max,
    )
    return episodes.filter(F.col("slots") >= min_slots)


def top_contributors(
    series: DataFrame, links: DataFrame, top_n: int = TOP_LINKS
) -> DataFrame:
    """Return each top-level tier's daily peak slot and the ``top_n`` links by traffic in that slot."""
    catalog_counts = links.groupBy("devif", "instancia_0").agg(
        F.count("*").alias("listings")
    )
    tier_keys = ["file_date", "instancia_0", "direccion"]
    contributions = staged(
        series.join(as_lookup(catalog_counts), "devif").select(
            *tier_keys,
            "devif",
            F.col("slot").alias("peak_slot"),
            (F.col("mbps") * F.col("listings")).alias("mbps"),
        )
    )
    totals = contributions.groupBy(*tier_keys, "peak_slot").agg(
        F.sum("mbps").alias("bw_mbps")
    )
    peaks = as_lookup(get_peak_rows(totals, tier_keys, "peak_slot", "bw_mbps"))
    peak_contributions = contributions.join(peaks, [*tier_keys, "peak_slot"])
    return top_n_per_group(
        peak_contributions, tier_keys, [F.desc("mbps"), "devif"], top_n, "place"
    ).select(
        *tier_keys,
        "place",
        "devif",
        "peak_slot",
        "mbps",
        "bw_mbps",
        safe_ratio("mbps", "bw_mbps").alias("peak_share"),
    )


def _find_link_bundles(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the device pairs connected by multiple links, and their member links."""
    valid_links = links.filter(
        (F.col("capacidad") > 0) & (F.col("extremo_b") != UNKNOWN_LABEL)
    )
    capacities = get_link_capacities(drop_null_rows(valid_links, ["devif"]), *_ENDS)
    bundles = (
        capacities.groupBy(*_ENDS)
        .agg(
            F.count("*").alias("links"),
            F.sum("capacidad").alias("capacidad"),
            (F.sum("capacidad") - F.max("capacidad")).alias("surviving_capacity"),
        )
        .filter(F.col("links") > 1)
    )
    return bundles, restrict_to_keys(capacities, bundles, _ENDS)


def find_parallel_links(links: DataFrame) -> DataFrame:
    """Return the links that belong to a bundle; ``failover_headroom`` only needs their series."""
    return _find_link_bundles(links)[1]


def failover_headroom(series: DataFrame, links: DataFrame) -> DataFrame:
    """Check whether each bundle of parallel links could carry its peak if its largest link failed."""
    endpoint_keys = list(_ENDS)
    bundles, member_links = map(as_lookup, _find_link_bundles(checkpointed(links)))
    peaks = (
        series.join(member_links, "devif")
        .groupBy("file_date", *endpoint_keys, "direccion", "slot")
        .agg(F.sum("mbps").alias("mbps"))
        .groupBy("file_date", *endpoint_keys, "direccion")
        .agg(F.max("mbps").alias("bw_mbps"))
    )
    return peaks.join(bundles, endpoint_keys).select(
        "file_date",
        *endpoint_keys,
        "direccion",
        "links",
        "capacidad",
        "surviving_capacity",
        "bw_mbps",
        (round_for_ranking("bw_mbps") > round_for_ranking("surviving_capacity")).alias(
            "at_risk"
        ),
    )


def capacity_trend(series: DataFrame, links: DataFrame) -> DataFrame:
    """Fit a least-squares line to each link's daily peaks and forecast when it reaches capacity."""
    link_window = Window.partitionBy("devif", "direccion")
    epoch_day = F.unix_date("file_date")
    day_count = F.count("*")
    # Scale each day's offset from the mean by the day count so that it is an exact integer.
    offset = (
        epoch_day * day_count.over(link_window) - F.sum(epoch_day).over(link_window)
    ).cast("double")
    peaks = (
        series.groupBy(*SERIES_KEYS)
        .agg(F.max("mbps").alias("peak"))
        .withColumn("offset", offset)
    )
    is_constant = F.min("peak") == F.max("peak")
    scaled_slope = safe_ratio(
        F.sum(F.col("offset") * F.col("peak")), F.sum(F.col("offset") ** 2)
    )
    fitted_peak = F.avg("peak") + scaled_slope * F.max("offset")
    trends = peaks.groupBy("devif", "direccion").agg(
        day_count.cast("int").alias("days"),
        F.when(is_constant, 0.0)
        .otherwise(scaled_slope * day_count)
        .alias("slope_mbps"),
        F.when(is_constant, F.max("peak")).otherwise(fitted_peak).alias("fitted_mbps"),
    )
    headroom = F.col("capacidad") - F.col("fitted_mbps")
    days_to_full = F.when(headroom <= 0, 0.0).otherwise(
        safe_ratio(headroom, "slope_mbps")
    )
    return (
        trends.filter(F.col("days") >= TREND_MIN_DAYS)
        .join(get_link_capacities(links), "devif")
        .withColumn("days_to_full", F.when(F.col("capacidad") > 0, days_to_full))
    )
