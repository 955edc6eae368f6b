"""The access report: cell KPIs from both vendors' feeds, rolled up from cell to network level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.kpi import MEASURES
from towerline.functions.times import SECOND_FORMAT, as_date, format_timestamp, minutes
from towerline.operators.cleaning import coerce_numeric, drop_null_rows, fill_defaults
from towerline.operators.combine import union_all
from towerline.operators.rollup import aggregate_grouping_sets
from towerline.operators.timeseries import resample_max, upsample_ffill
from towerline.plans.counters import HOURLY, QUARTER_HOURLY
from towerline.scratch import checkpointed

QUARTER_FILE_FEED = "file_15"
HOURLY_FILE_FEED = "file_60"
DATABASE_FEED = "db_60"

# Aggregation level codes. Codes below 10 are per period; the others are per day.
CELL_PERIOD = 0
SITE_TECH_PERIOD = 1
SITE_PERIOD = 2
CELL_DAY = 10
SITE_DAY = 11
SITE_TECH_DAY = 12
TECH_DAY = 13
NETWORK_DAY = 14
DAY_LEVEL_LABELS = {
    SITE_DAY: ("site",),
    SITE_TECH_DAY: ("site", "tech"),
    TECH_DAY: ("tech",),
    NETWORK_DAY: (),
}

TIME_COLUMN = "period_start_time"
CELL_SERIES_KEYS = ("file_date", "tech", "site", "cell", "enodeid")


def filter_valid_kpi_rows(kpis: DataFrame) -> DataFrame:
    """Keep rows that have a site and a cell and whose period starts on the file date."""
    valid_df = drop_null_rows(kpis, ["site", "cell"]).filter(
        as_date(TIME_COLUMN) == F.col("file_date")
    )
    return coerce_numeric(valid_df, MEASURES)


def normalize_kpis(kpis: DataFrame) -> DataFrame:
    """Fill missing measures with 0 and uppercase the technology, as all reports expect."""
    return fill_defaults(kpis, dict.fromkeys(MEASURES, 0.0)).withColumn(
        "tech", F.upper("tech")
    )


def upsample_to_quarter_hours(hourly_kpis: DataFrame) -> DataFrame:
    """Upsample hourly KPIs to 15 minutes by forward-filling every measure, including volume."""
    valid_df = coerce_numeric(
        drop_null_rows(hourly_kpis, [*CELL_SERIES_KEYS, TIME_COLUMN]), MEASURES
    )
    return upsample_ffill(
        valid_df,
        CELL_SERIES_KEYS,
        TIME_COLUMN,
        QUARTER_HOURLY,
        MEASURES,
        day="file_date",
    )


def split_into_quarter_hours(hourly_kpis: DataFrame) -> DataFrame:
    """Split each reported hour into four quarters, dividing its volume and copying its rates."""
    valid_df = drop_null_rows(filter_valid_kpi_rows(hourly_kpis), CELL_SERIES_KEYS)
    last_quarter = F.col(TIME_COLUMN) + minutes(HOURLY - QUARTER_HOURLY)
    return (
        resample_max(valid_df, CELL_SERIES_KEYS, TIME_COLUMN, HOURLY, MEASURES)
        .withColumn("vol", F.col("vol") / (HOURLY // QUARTER_HOURLY))
        .withColumn(
            TIME_COLUMN,
            F.explode(F.sequence(TIME_COLUMN, last_quarter, minutes(QUARTER_HOURLY))),
        )
    )


def aggregate_period_totals(cell_kpis: DataFrame) -> DataFrame:
    """Aggregate cell KPIs per period at site, site-technology, technology and network level."""
    totals = aggregate_grouping_sets(
        cell_kpis,
        ["file_date", TIME_COLUMN],
        DAY_LEVEL_LABELS,
        "total",
        [
            F.sum("vol").alias("vol"),
            F.sum("thrput").alias("thrput"),
            F.avg("user_thrput").alias("user_thrput"),
            F.sum("ccusers").alias("all_users"),
            F.max("ccusers").alias("busiest_cell_users"),
        ],
    )
    is_tech_level = F.col("total").isin(SITE_TECH_DAY, TECH_DAY)
    return totals.filter(~is_tech_level | F.col("tech").isNotNull())


def site_period_rollup(totals: DataFrame) -> DataFrame:
    """Build the per-period site levels, taking the user count from the site's busiest cell."""
    level = F.when(F.col("total") == SITE_DAY, SITE_PERIOD).otherwise(SITE_TECH_PERIOD)
    return totals.filter(F.col("total").isin(SITE_DAY, SITE_TECH_DAY)).withColumns(
        {"total": level, "ccusers": F.col("busiest_cell_users")}
    )


def cell_day_rollup(cell_kpis: DataFrame) -> DataFrame:
    return cell_kpis.groupBy("file_date", "cell").agg(
        F.lit(CELL_DAY).alias("total"),
        F.max("site").alias("site"),
        F.max("tech").alias("tech"),
        F.sum("vol").alias("vol"),
        F.max("thrput").alias("thrput"),
        F.max("ccusers").alias("ccusers"),
        F.avg("user_thrput").alias("user_thrput"),
    )


def busy_period_rollup(totals: DataFrame, sum_network_users: bool) -> DataFrame:
    """Build the daily site and network levels, with total volume and peak-period load."""
    should_sum_users = F.col("total").isin(TECH_DAY, NETWORK_DAY) & sum_network_users
    return totals.groupBy("file_date", "total", "site", "tech").agg(
        F.sum("vol").alias("vol"),
        F.max("thrput").alias("thrput"),
        F.when(should_sum_users, F.sum("all_users"))
        .otherwise(F.max("all_users"))
        .alias("ccusers"),
        F.when(~should_sum_users, F.avg("user_thrput")).alias("user_thrput"),
    )


def access_report(kpis: DataFrame, sum_network_users: bool) -> DataFrame:
    """Build all eight aggregation levels for every day in ``kpis``.

    With ``sum_network_users``, as in the hourly report, the two network-wide levels sum users over
    the day and have null user throughput. Otherwise they report peak users, like the site levels.
    """
    cell_kpis = normalize_kpis(filter_valid_kpi_rows(kpis))
    totals = checkpointed(aggregate_period_totals(cell_kpis))
    report_df = union_all(
        [
            cell_kpis.withColumn("total", F.lit(CELL_PERIOD)),
            site_period_rollup(totals),
            cell_day_rollup(cell_kpis),
            busy_period_rollup(totals, sum_network_users),
        ]
    )
    period = F.coalesce(
        format_timestamp(TIME_COLUMN, SECOND_FORMAT), F.col("file_date").cast("string")
    )
    return report_df.select(
        "file_date", "total", "site", "cell", "tech", period.alias("period"), *MEASURES
    )
