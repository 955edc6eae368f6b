"""Build 3G and 4G cell KPIs from the hourly counter tables of the database feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerline.days import Hours
from towerline.functions.kpi import MEASURES, kpi_hsdpa, kpi_lte_qci
from towerline.functions.naming import ancestor_paths
from towerline.functions.numbers import or_zero
from towerline.functions.times import (
    SECOND_FORMAT,
    as_date,
    floor_time,
    hours,
    parse_timestamp,
)
from towerline.operators.cleaning import coerce_numeric, drop_null_rows
from towerline.operators.combine import (
    merge_rows_by_max,
    restrict_to_keys,
    top_n_per_group,
    union_all,
)
from towerline.operators.costly import with_pushdown_barrier
from towerline.operators.rollup import aggregate_grouping_sets
from towerline.plans.counters import CELL_HOUR_KEYS
from towerline.schemas import KNOWN_COUNTERS
from towerline.scratch import as_lookup, checkpointed

# Each counter table stores the cell ID in one of these columns (5G, 4G and 3G respectively).
CELL_ID_COLUMNS = ("nrcel_gid", "lncel_id", "wcel_id")

TABLE_HOUR_KEYS = ("source_table", "hour_start")
# Radio resource utilization, in percent, at which a 4G cell is considered congested.
CONGESTION_LOAD_THRESHOLD = 80


def filter_hours_with_lookahead(
    counters: DataFrame, hour_range: Hours | None
) -> DataFrame:
    """Filter to ``hour_range`` plus the next hour, which shows whether the last hour is closed.

    Timestamps are compared as strings so that the predicate is pushed down to the source.
    """
    if hour_range is None:
        return counters
    time_str = F.col("period_start_time")
    return counters.filter(
        (time_str >= str(hour_range.first))
        & (time_str < str(hour_range.and_next().end))
    )


def with_period_columns(counters: DataFrame) -> DataFrame:
    """Add the parsed ``period`` and its ``hour_start``, dropping rows with an invalid timestamp."""
    parsed = counters.withColumn(
        "period", parse_timestamp("period_start_time", SECOND_FORMAT)
    )
    valid_rows = drop_null_rows(with_pushdown_barrier(parsed, "period"), ["period"])
    return valid_rows.withColumn("hour_start", floor_time("period", 60))


def flag_closed_hours(table_hours: DataFrame) -> DataFrame:
    """Add a ``closed`` flag that is true once the immediately following hour has data.

    Expects one row per table and hour. The databases may still add rows to an hour until it closes.
    """
    next_hour = F.lead("hour_start").over(
        Window.partitionBy("source_table").orderBy("hour_start")
    )
    return table_hours.withColumn(
        "closed", next_hour.eqNullSafe(F.col("hour_start") + hours(1))
    )


def summarize_hour_status(timestamped_counters: DataFrame) -> DataFrame:
    """Return the row count, instance count and ``closed`` flag for each table and hour."""
    return flag_closed_hours(
        timestamped_counters.groupBy(*TABLE_HOUR_KEYS).agg(
            F.count("*").alias("source_rows"),
            F.count_distinct("db_instance").cast("int").alias("instances"),
        )
    )


def pending_hours(
    hour_status: DataFrame, boundary_hours: DataFrame | None = None
) -> DataFrame:
    """Return the hour ranges to retry: ``open`` hours and ``empty`` gaps between hours with data.

    ``boundary_hours`` holds, per table, the hours just outside the requested range, so that gaps
    at either end of the range are also detected.
    """
    all_hours = (
        hour_status
        if boundary_hours is None
        else union_all([hour_status, boundary_hours])
    )
    next_hour = F.lead("hour_start").over(
        Window.partitionBy("source_table").orderBy("hour_start")
    )
    empty_ranges = all_hours.select(
        "source_table",
        (F.col("hour_start") + hours(1)).alias("first_hour"),
        (next_hour - hours(1)).alias("last_hour"),
        F.lit("empty").alias("state"),
    ).filter(F.col("first_hour") <= F.col("last_hour"))
    open_hours = hour_status.filter(~F.col("closed")).selectExpr(
        "source_table",
        "hour_start AS first_hour",
        "hour_start AS last_hour",
        "'open' AS state",
    )
    return union_all([empty_ranges, open_hours])


def select_known_counters(
    counters: DataFrame, counter_columns: Sequence[str] = KNOWN_COUNTERS
) -> DataFrame:
    """Select ``co_gid`` and ``counter_columns`` (null if missing) from rows with a valid timestamp."""
    id_columns = [name for name in CELL_ID_COLUMNS if name in counters.columns]
    missing_columns = {
        name: F.lit(None).cast("double")
        for name in counter_columns
        if name not in counters.columns
    }
    return coerce_numeric(
        with_period_columns(counters).withColumns(missing_columns), counter_columns
    ).select(
        *TABLE_HOUR_KEYS,
        F.coalesce(*id_columns, F.lit(None)).try_cast("long").alias("co_gid"),
        F.col("period").alias("period_start_time"),
        *counter_columns,
    )


def find_populated_tables(
    counters: DataFrame, counter_columns: Sequence[str] = KNOWN_COUNTERS
) -> DataFrame:
    """Return the ``source_table`` of each row that has a value in any of ``counter_columns``."""
    present_columns = [name for name in counter_columns if name in counters.columns]
    populated = coerce_numeric(counters, present_columns).filter(
        F.coalesce(*present_columns, F.lit(None)).isNotNull()
    )
    return populated.select("source_table")


def merge_counter_tables(
    counters: DataFrame,
    tables: Sequence[str],
    counter_columns: Sequence[str] = KNOWN_COUNTERS,
    already_closed: bool = False,
) -> DataFrame:
    """Merge the closed hours of ``tables`` into one wide row per cell and period.

    Takes the maximum of each counter. Set ``already_closed`` for stored extracts.
    """
    selected = select_known_counters(
        counters.filter(F.col("source_table").isin(tables)), counter_columns
    )
    table_hours = flag_closed_hours(selected.select(*TABLE_HOUR_KEYS).distinct())
    table_hours = table_hours.filter(F.col("closed") | already_closed)
    closed_rows = restrict_to_keys(
        selected, as_lookup(table_hours), TABLE_HOUR_KEYS
    ).drop(*TABLE_HOUR_KEYS)
    return merge_rows_by_max(closed_rows, ["co_gid", "period_start_time"])


def enrich_with_inventory(merged: DataFrame, cells: DataFrame) -> DataFrame:
    """Join merged counters to the same day's cell inventory, dropping unmatched IDs."""
    with_date = merged.withColumn("file_date", as_date("period_start_time"))
    return with_date.join(
        cells.withColumnRenamed("snapshot_date", "file_date"), ["file_date", "co_gid"]
    )


def _compute_cell_measures(merged: DataFrame, cells: DataFrame) -> DataFrame:
    lte, umts = kpi_lte_qci(), kpi_hsdpa()
    enriched = enrich_with_inventory(
        merged, cells.filter(F.col("tech").isin("3G", "4G"))
    )
    return enriched.withColumnRenamed("co_gid", "enodeid").withColumns(
        {
            name: F.when(F.col("tech") == "4G", lte[name]).otherwise(umts[name])
            for name in MEASURES
        }
    )


def database_kpis(merged: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute hourly KPIs for the 3G and 4G cells in the inventory."""
    return _compute_cell_measures(merged, cells).select(*CELL_HOUR_KEYS, *MEASURES)


def capacity_review(
    merged: DataFrame,
    cells: DataFrame,
    load_threshold: float = CONGESTION_LOAD_THRESHOLD,
) -> DataFrame:
    """Return each 4G cell's daily peak radio load and a recommended action.

    A congested cell gets ``rebalance`` if sharing its load with the site's least-loaded other cell
    in that period would leave neither congested. Otherwise it gets ``expand``.
    """
    measures = _compute_cell_measures(
        merged, cells.filter(F.col("tech") == "4G")
    ).withColumnsRenamed(
        {"dl_prb_util_tti_mean": "load", "period_start_time": "busy_period"}
    )
    cell_keys = ["file_date", "enodeid", "site", "cell"]
    site_period_keys = ["file_date", "site", "busy_period"]
    with_load = drop_null_rows(measures, ["load"])
    loads = checkpointed(
        with_load.select(*cell_keys, "busy_period", "load", "user_thrput")
    )
    peak_sort_key = F.struct(
        (-F.col("load")).alias("depth"), "busy_period", "user_thrput"
    )
    daily_peaks = loads.groupBy(*cell_keys).agg(
        F.count("*").alias("periods"),
        F.count_if(F.col("load") >= load_threshold).alias("congested_periods"),
        F.max("load").alias("peak_load"),
        *(
            F.min(peak_sort_key)[name].alias(name)
            for name in ("busy_period", "user_thrput")
        ),
    )
    # A site's two least-loaded cells always include a different cell, so no pairwise join is needed.
    least_loaded = (
        top_n_per_group(loads, site_period_keys, ["load", "enodeid"], 2, "place")
        .groupBy(*site_period_keys)
        .agg(F.sort_array(F.collect_list(F.struct("load", "enodeid"))).alias("idlest"))
    )
    relief_cell = F.get(
        F.filter("idlest", lambda candidate: candidate["enodeid"] != F.col("enodeid")),
        0,
    )
    action = (
        F.when(F.col("peak_load") < load_threshold, "none")
        .when(
            (F.col("peak_load") + relief_cell["load"]) / 2 < load_threshold, "rebalance"
        )
        .otherwise("expand")
    )
    return daily_peaks.join(least_loaded, site_period_keys).select(
        *daily_peaks.columns,
        relief_cell["enodeid"].alias("relief_enodeid"),
        relief_cell["load"].alias("relief_load"),
        action.alias("action"),
    )


def find_unmatched_cells(
    merged: DataFrame, cells: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find cell IDs present in only the counters or only the inventory, on days with counter data."""
    file_date = F.col("snapshot_date").alias("file_date")
    periods = merged.withColumn("file_date", as_date("period_start_time"))
    combined = union_all(
        [
            periods.select("file_date", "co_gid", "period_start_time"),
            cells.select(file_date, "co_gid", "cell", "tech"),
            drop_null_rows(objects, ["co_gid"]).select(
                file_date, "co_gid", "db_instance"
            ),
        ]
    )
    compared = combined.groupBy("file_date", "co_gid").agg(
        (F.count("cell") > 0).alias("in_inventory"),
        F.count("period_start_time").alias("periods"),
        F.max("cell").alias("cell"),
        F.max("tech").alias("tech"),
        (F.count("db_instance") > 0).alias("in_object_table"),
    )
    # Safe to broadcast: there is only one row per day.
    counter_dates = F.broadcast(periods.select("file_date").distinct())
    unmatched = compared.filter(F.col("in_inventory") != (F.col("periods") > 0))
    return restrict_to_keys(unmatched, counter_dates, ["file_date"])


def rollup_hierarchy_traffic(merged: DataFrame, cells: DataFrame) -> DataFrame:
    """Roll up daily volume and busy-hour throughput from cells to their stations and controllers."""
    parent_path = F.regexp_extract("co_dn", "(?s)^.*/", 0)
    # Pre-aggregate each parent's cells, by period and by cell, before exploding to ancestors.
    parent_totals = aggregate_grouping_sets(
        _compute_cell_measures(merged, cells).withColumn("parent", parent_path),
        ["file_date", "parent"],
        {False: ["period_start_time"], True: ["enodeid"]},
        "per_cell",
        [F.sum(or_zero("vol")).alias("vol"), F.sum(or_zero("thrput")).alias("thrput")],
    )
    node_keys = ["file_date", "ancestor_dn", "depth"]
    is_period_row = ~F.col("per_cell")
    return (
        parent_totals.select(
            "*", F.posexplode(ancestor_paths("parent")).alias("at", "ancestor_dn")
        )
        .withColumn("depth", F.col("at") + 1)
        .groupBy(*node_keys, "period_start_time")
        .agg(
            F.count_if("per_cell").alias("cells"),
            F.sum(F.when(is_period_row, F.col("vol"))).alias("vol"),
            F.sum(F.when(is_period_row, F.col("thrput"))).alias("thrput"),
        )
        .groupBy(*node_keys)
        .agg(
            F.sum("cells").alias("cells"),
            F.sum("vol").alias("vol"),
            F.max("thrput").alias("peak_thrput"),
        )
    )
