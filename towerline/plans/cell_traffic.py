"""Radio planning reports: busy hours, top cells by volume, sleeping cells and traffic growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerline.functions.numbers import round_for_ranking, or_zero, safe_ratio
from towerline.functions.times import as_date, floor_time, hours, is_weekend
from towerline.operators.cleaning import coerce_numeric, drop_null_rows
from towerline.operators.combine import top_n_per_group
from towerline.operators.groups import GroupedRows
from towerline.operators.outliers import mask_above_quantile
from towerline.operators.sequences import merge_intervals
from towerline.operators.timeseries import get_peak_rows
from towerline.plans.access import (
    DATABASE_FEED,
    HOURLY_FILE_FEED,
    filter_valid_kpi_rows,
    normalize_kpis,
)

TOP_CELLS = 20
SLEEP_MIN_HOURS = 2
THROUGHPUT_QUANTILE = 0.9


def select_hourly_rows(history_df: DataFrame) -> DataFrame:
    """Select the rows of both hourly feeds that fall on their file date, and add ``hour_start``."""
    hourly_df = history_df.filter(F.col("feed").isin(HOURLY_FILE_FEED, DATABASE_FEED))
    return filter_valid_kpi_rows(hourly_df).withColumn(
        "hour_start", floor_time("period_start_time", 60)
    )


def aggregate_site_hours(history_df: DataFrame) -> DataFrame:
    """Sum the volume per site and clock hour across feeds."""
    kpis_df = normalize_kpis(select_hourly_rows(history_df))
    return kpis_df.groupBy("site", "hour_start").agg(F.sum("vol").alias("vol"))


def cell_hours(history_df: DataFrame) -> DataFrame:
    """Return the maximum volume per feed, cell and clock hour, omitting hours with no reading."""
    hourly_df = drop_null_rows(select_hourly_rows(history_df), ["vol"])
    return hourly_df.groupBy("feed", "cell", "hour_start").agg(
        F.max("vol").alias("vol")
    )


def find_site_busy_hours(history_df: DataFrame) -> DataFrame:
    """Return the highest-volume hour per site and day, with its share of the daily volume."""
    site_day_keys = ["file_date", "site"]
    hourly_totals_df = (
        normalize_kpis(select_hourly_rows(history_df))
        .groupBy(*site_day_keys, F.col("hour_start").alias("busy_hour"))
        .agg(
            F.sum("vol").alias("busy_vol"),
            F.sum("ccusers").alias("busy_users"),
            F.count_distinct("cell").alias("cells"),
        )
        .withColumn(
            "day_vol", F.sum("busy_vol").over(Window.partitionBy(*site_day_keys))
        )
    )
    busy_hours_df = get_peak_rows(
        hourly_totals_df, site_day_keys, "busy_hour", "busy_vol"
    )
    return busy_hours_df.withColumn("busy_share", safe_ratio("busy_vol", "day_vol"))


def top_cells_by_volume(history_df: DataFrame, top_n: int = TOP_CELLS) -> DataFrame:
    """Return the highest-volume cells per day and technology, as candidates for expansion."""
    layer_keys = ["file_date", "tech"]
    kpis_df = normalize_kpis(drop_null_rows(select_hourly_rows(history_df), ["tech"]))
    cell_totals_df = kpis_df.groupBy(*layer_keys, "cell").agg(
        F.sum("vol").alias("vol"), F.max("ccusers").alias("peak_users")
    )
    top_cells_df = top_n_per_group(
        cell_totals_df,
        layer_keys,
        [round_for_ranking("vol").desc(), "cell"],
        top_n,
        "place",
    )
    layer_totals_df = kpis_df.groupBy(*layer_keys).agg(F.sum("vol").alias("layer_vol"))
    vol_share = safe_ratio("vol", "layer_vol").alias("vol_share")
    return top_cells_df.join(layer_totals_df, layer_keys).select(
        *layer_keys, "place", "cell", "vol", "peak_users", vol_share
    )


def find_sleeping_intervals(
    history_df: DataFrame, min_hours: int = SLEEP_MIN_HOURS
) -> DataFrame:
    """Find each cell's runs of hours with a volume of exactly 0, plus the preceding hour's volume."""
    cell_window = Window.partitionBy("feed", "cell").orderBy("hour_start")
    is_consecutive = F.lag("hour_start").over(cell_window) == F.col(
        "hour_start"
    ) - hours(1)
    zero_volume_df = (
        cell_hours(history_df)
        .withColumn(
            "vol_before", F.when(is_consecutive, F.lag("vol").over(cell_window))
        )
        .filter(F.col("vol") == 0)
        .withColumnRenamed("hour_start", "first_hour")
        .withColumns({"last_hour": F.col("first_hour"), "hours": F.lit(1)})
    )
    intervals_df = merge_intervals(
        zero_volume_df,
        ["feed", "cell"],
        "first_hour",
        "last_hour",
        gap=hours(1),
        hours=lambda column: F.sum(column).cast("int"),
        vol_before=lambda column: F.min_by(column, "first_hour"),
    )
    return intervals_df.filter(F.col("hours") >= min_hours)


def estimate_silent_cell_losses(history_df: DataFrame) -> DataFrame:
    """Estimate the volume lost per cell and day during zero-volume hours.

    The baseline is the cell's median non-zero volume for the same hour and day type (weekday or
    weekend). It separates costly outages from normally idle cells, so repairs can be prioritised.
    """
    baseline_window = Window.partitionBy(
        "cell", "feed", F.hour("hour_start"), is_weekend("hour_start")
    )
    baseline_vol = F.median(F.when(F.col("vol") > 0, F.col("vol"))).over(
        baseline_window
    )
    is_zero_volume = F.col("vol") == 0
    return (
        cell_hours(history_df)
        .withColumn("ever_silent", F.bool_or(is_zero_volume).over(baseline_window))
        .filter("ever_silent")
        .withColumn("usual", baseline_vol)
        .filter(is_zero_volume)
        .groupBy(as_date("hour_start").alias("file_date"), "feed", "cell")
        .agg(
            F.count("*").alias("silent_hours"),
            F.sum(or_zero("usual")).alias("lost_vol"),
        )
    )


def compute_weekly_growth(history_df: DataFrame) -> DataFrame:
    """Compute each site's daily volume, week-over-week ratio and 7-day rolling mean."""
    kpis_df = normalize_kpis(select_hourly_rows(history_df))
    site_window = Window.partitionBy("site").orderBy(F.unix_date("file_date"))
    vol_week_before = F.max("vol").over(site_window.rangeBetween(-7, -7))
    rolling_7d_window = site_window.rangeBetween(-6, 0)
    return (
        kpis_df.groupBy("file_date", "site")
        .agg(F.sum("vol").alias("vol"))
        .withColumns(
            {
                "vol_week_before": vol_week_before,
                "vol_ratio": safe_ratio("vol", vol_week_before),
                "mean_7d": F.avg("vol").over(rolling_7d_window),
                "days_7d": F.count("*").over(rolling_7d_window).cast("int"),
            }
        )
    )


def mask_throughput(
    kpis_df: DataFrame, quantile: float = THROUGHPUT_QUANTILE
) -> DataFrame:
    """Null out throughput readings above the given quantile for their cell and file date."""
    cell_day_keys = ["file_date", "site", "cell"]
    throughput_df = drop_null_rows(kpis_df, cell_day_keys).select(
        *cell_day_keys, "period_start_time", "thrput"
    )
    groups = GroupedRows.split(coerce_numeric(throughput_df, ["thrput"]), cell_day_keys)
    return mask_above_quantile(groups, "thrput", quantile).rows()
