"""CLI subcommands that connect each job to a deployment's sources and sinks."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from towerline.days import Days
from towerline.deployment import Deployment
from towerline.jobs import (
    access,
    bandwidth,
    catalog,
    counters,
    database,
    extraction,
    interfaces,
    inventory,
    latency,
    link_analyses,
    link_matrix,
    listings,
    sessions,
)
from towerline.sources.latency_archives import create_tasks_df, with_archive_fields
from towerline.streaming import counters as counter_streams
from towerline.streaming import latency as latency_streams
from towerline.streaming import links as link_streams
from towerline.streaming import sessions as session_streams
from towerline.streaming.session_feed import run_audited_session_feed, run_session_feed

Action = Callable[[Deployment, Namespace], None]


@dataclass(frozen=True)
class Command:
    action: Action
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


def command(*options: str) -> Callable[[Action], Action]:
    """Register a function as a subcommand, using its kebab-case name and its docstring as help."""

    def register(action: Action) -> Action:
        COMMANDS[action.__name__.replace("_", "-")] = Command(action, options)
        return action

    return register


@command()
def counter_ingest(deployment: Deployment, args: Namespace) -> None:
    """Ingest newly landed counter files."""
    files_df = deployment.stream("landed_files")
    dictionary_df = deployment.feed("counter_dictionary")
    counter_streams.ingest_new_files(files_df, dictionary_df, deployment.warehouse)


@command("--days", "--run-time", "--minutes")
def counter_feed(deployment: Deployment, args: Namespace) -> None:
    """Ingest new counter files and rebuild the cell KPIs for the selected days."""
    files_df = deployment.stream("landed_files")
    dictionary_df = deployment.feed("counter_dictionary")
    counters.run_file_feed(
        files_df,
        dictionary_df,
        deployment.warehouse,
        args.minutes,
        _resolve_feed_days(args),
    )


@command("--days", "--run-time", "--minutes")
def counter_kpis(deployment: Deployment, args: Namespace) -> None:
    """Build the cell KPIs for the selected days from already parsed counter records."""
    counters.store_kpis(
        deployment.feed("counter_rows"),
        deployment.warehouse,
        args.minutes,
        _resolve_feed_days(args),
    )


def _resolve_feed_days(args: Namespace) -> Days | None:
    return (
        counters.get_run_days(args.run_time, args.minutes)
        if args.run_time
        else args.days
    )


@command()
def counter_ledger(deployment: Deployment, args: Namespace) -> None:
    """Record deliveries in the deduplication ledger of processed file names, which has a TTL."""
    counters.deduplicate_deliveries(
        deployment.feed("counter_rows"), deployment.warehouse
    )


@command("--days")
def object_inventory(deployment: Deployment, args: Namespace) -> None:
    """Extract the object table and any other static tables, and write the inventory."""
    for table in deployment.static_tables:
        snapshot_dfs = deployment.snapshots(table, args.days, split_by=None)
        inventory.extract_snapshots(
            snapshot_dfs, deployment.warehouse, table.lower(), args.days
        )
    inventory.publish_object_inventory(
        deployment.object_sources(args.days), deployment.warehouse, args.days
    )


@command("--days", "--from-warehouse")
def cell_inventory(deployment: Deployment, args: Namespace) -> None:
    """Write the daily lookup table that maps cell ID to name, site and technology."""
    inventory.store_cell_inventory(
        _read_network_objects(deployment, args), deployment.warehouse, args.days
    )


def _read_network_objects(deployment: Deployment, args: Namespace) -> DataFrame:
    if args.from_warehouse:
        return inventory.read_object_extracts(
            deployment.spark, deployment.warehouse, args.days
        )
    return deployment.feed("network_objects")


@command("--hours", "--run-time")
def database_extract(deployment: Deployment, args: Namespace) -> None:
    """Extract closed (complete) hours from the counter tables."""
    hours = extraction.get_run_hours(args.run_time) if args.run_time else args.hours
    source_dfs = deployment.counter_sources(hours)
    extraction.extract_counter_hours(
        source_dfs, deployment.warehouse, hours, deployment.counter_tables
    )


@command("--days", "--from-warehouse")
def database_merge(deployment: Deployment, args: Namespace) -> None:
    """Merge the counter tables into one wide row per cell and hour."""
    database.store_merged_counters(
        _load_merged_counters(deployment, args), deployment.warehouse, args.days
    )


@command("--days", "--from-warehouse")
def database_kpis(deployment: Deployment, args: Namespace) -> None:
    """Compute and write the cell KPIs for the database feed."""
    merged_df = _load_merged_counters(deployment, args)
    objects_df = _read_network_objects(deployment, args)
    database.store_database_kpis(merged_df, objects_df, deployment.warehouse, args.days)


@command("--days", "--from-warehouse")
def capacity_review(deployment: Deployment, args: Namespace) -> None:
    """Identify congested 4G cells and write a recommendation to rebalance or expand each."""
    merged_df = _load_merged_counters(deployment, args)
    objects_df = _read_network_objects(deployment, args)
    database.store_capacity_review(
        merged_df, objects_df, deployment.warehouse, args.days
    )


def _load_merged_counters(deployment: Deployment, args: Namespace) -> DataFrame:
    if args.from_warehouse:
        return database.merge_extracts(
            deployment.spark,
            deployment.warehouse,
            args.days,
            deployment.listed_counters,
        )
    counters_df = deployment.feed("db_counters")
    return database.merge_closed_hours(
        counters_df, args.days, deployment.listed_counters, deployment.warehouse
    )


@command("--days", "--minutes", "--from-warehouse")
def access_report(deployment: Deployment, args: Namespace) -> None:
    """Publish the access report from the cell KPIs of the file and database feeds."""
    if args.from_warehouse:
        feed_dfs = access.read_stored_feeds(
            deployment.spark, deployment.warehouse, args.minutes, args.days
        )
    else:
        feed_dfs = access.split_history_feeds(
            deployment.feed("cell_kpi_history"), args.minutes
        )
    access.publish_access_report(
        *feed_dfs, deployment.warehouse, args.minutes, args.days
    )


@command("--days")
def access_from_counters(deployment: Deployment, args: Namespace) -> None:
    """Run both hourly feeds and the hourly access report end to end."""
    raw_dfs = map(deployment.feed, ("counter_rows", "db_counters", "network_objects"))
    access.report_from_counters(*raw_dfs, deployment.warehouse, args.days)


@command("--days", "--rules")
def link_series(deployment: Deployment, args: Namespace) -> None:
    """Write the cleaned traffic time series for the links in the catalog."""
    raw_dfs = map(deployment.feed, ("link_traffic", "link_catalog"))
    bandwidth.store_link_series(*raw_dfs, deployment.warehouse, args.rules, args.days)


@command("--days")
def link_matrices(deployment: Deployment, args: Namespace) -> None:
    """Export each day's five-minute series as a link-by-time matrix."""
    raw_dfs = map(deployment.feed, ("link_traffic", "link_catalog"))
    series_df = bandwidth.store_link_series(
        *raw_dfs, deployment.warehouse, "v2", args.days
    )
    link_matrix.export_matrices(series_df, deployment.warehouse, args.days)


@command("--days", "--analysis")
def link_analysis(deployment: Deployment, args: Namespace) -> None:
    """Write a capacity analysis of the link-series output for the selected days."""
    catalog_df = deployment.feed("link_catalog")
    link_analyses.analyse_stored_series(
        args.analysis, catalog_df, deployment.warehouse, args.days
    )


@command("--days", "--rules")
def bandwidth_daily(deployment: Deployment, args: Namespace) -> None:
    """Publish the daily bandwidth report."""
    raw_dfs = map(deployment.feed, ("link_traffic", "link_catalog"))
    bandwidth.report_daily_bandwidth(
        *raw_dfs, deployment.warehouse, args.rules, args.days
    )


@command("--days")
def bandwidth_weekly(deployment: Deployment, args: Namespace) -> None:
    """Publish the weekly bandwidth report from the series written by the daily v3 report."""
    bandwidth.report_weekly_bandwidth(deployment.spark, deployment.warehouse, args.days)


@command("--days")
def link_samples(deployment: Deployment, args: Namespace) -> None:
    """Append samples from monitored links to the link_samples target."""
    target = deployment.target("link_samples")
    interfaces.load_link_samples(
        deployment.feed("link_traffic"), target, deployment.warehouse, args.days
    )


@command("--days")
def interface_changes(deployment: Deployment, args: Namespace) -> None:
    """Publish the change feed for monitored interfaces."""
    raw_dfs = map(deployment.feed, ("interface_snapshots", "link_traffic"))
    interfaces.publish_interface_changes(*raw_dfs, deployment.warehouse, args.days)


@command()
def interface_history(deployment: Deployment, args: Namespace) -> None:
    """Merge new interface snapshots into the history table."""
    interfaces.InterfaceHistory(deployment.spark, deployment.warehouse).merge(
        deployment.feed("interface_snapshots")
    )


@command()
def keyed_catalog(deployment: Deployment, args: Namespace) -> None:
    """Publish the latest link catalog with its join keys."""
    catalog.publish_keyed_catalog(deployment.feed("link_catalog"), deployment.warehouse)


@command("--days")
def element_listing(deployment: Deployment, args: Namespace) -> None:
    """Publish the devices and ports from the downloaded element listings."""
    listings.publish_element_listing(
        deployment.feed("landed_files"), deployment.warehouse, args.days
    )


@command("--days")
def latency_load(deployment: Deployment, args: Namespace) -> None:
    """Append samples from the probe archives to the latency_samples target."""
    files_df = deployment.feed("landed_files")
    target = deployment.target("latency_samples")
    latency.load_latency_archives(
        files_df, target, deployment.warehouse, args.days, deployment.latency_tasks
    )


@command("--days", "--fail-on-alarm")
def latency_alarms(deployment: Deployment, args: Namespace) -> None:
    """Report days on which a task in latency_tasks did not have exactly one readable export."""
    files_df = deployment.feed("landed_files")
    tasks_df = create_tasks_df(deployment.spark, deployment.latency_tasks)
    if not deployment.latency_tasks:
        tasks_df = with_archive_fields(files_df)
    latency.monitor_exports(
        files_df, tasks_df, deployment.warehouse, args.days, args.fail_on_alarm
    )


@command("--keep-replays", "--max-messages")
def session_feed(deployment: Deployment, args: Namespace) -> None:
    """Load pending session messages into the session_rows or session_rows_all target."""
    target_name = "session_rows_all" if args.keep_replays else "session_rows"
    run_session_feed(
        deployment.spark,
        deployment.endpoints(),
        deployment.target(target_name, "session_date"),
        deployment.warehouse,
        keep_replays=args.keep_replays,
        schema=deployment.record_schema(),
        max_messages=args.max_messages,
    )


@command("--max-messages")
def session_outcomes(deployment: Deployment, args: Namespace) -> None:
    """Load the session_rows target as session-feed does, and record each message's outcome."""
    run_audited_session_feed(
        deployment.spark,
        deployment.endpoints(),
        deployment.target("session_rows", "session_date"),
        deployment.warehouse,
        schema=deployment.record_schema(),
        max_messages=args.max_messages,
    )


@command("--days")
def session_rollups(deployment: Deployment, args: Namespace) -> None:
    """Quarantine invalid session records; write the daily cell rollup and subscriber sketches."""
    records_df = deployment.feed("session_records")
    sessions.validate_messages(records_df, deployment.warehouse, args.days)
    sessions.store_daily_cell_rollup(records_df, deployment.warehouse, args.days)
    sessions.store_subscriber_sketches(records_df, deployment.warehouse, args.days)


@command()
def live_cell_kpis(deployment: Deployment, args: Namespace) -> None:
    """Incrementally update the 15-minute cell KPIs."""
    counter_streams.maintain_cell_kpis(
        deployment.stream("counter_rows"), deployment.warehouse
    )


@command()
def live_links(deployment: Deployment, args: Namespace) -> None:
    """Incrementally update link peaks, tier peaks and up/down events."""
    polls_df = deployment.stream("link_traffic")
    catalog_df = catalog.require_catalog(deployment.feed("link_catalog"))
    link_streams.maintain_link_peaks(polls_df, deployment.warehouse)
    link_streams.maintain_tier_peaks(polls_df, catalog_df, deployment.warehouse)
    link_streams.emit_status_changes(polls_df, deployment.warehouse)


@command("--remember")
def live_sessions(deployment: Deployment, args: Namespace) -> None:
    """Incrementally update deduplicated session rows, 15-minute cell aggregates and sessions."""
    records_df = deployment.stream("session_records")
    session_streams.store_unique_rows(records_df, deployment.warehouse, args.remember)
    session_streams.maintain_cell_quarters(records_df, deployment.warehouse)
    session_streams.maintain_sessions(records_df, deployment.warehouse)


@command()
def live_latency(deployment: Deployment, args: Namespace) -> None:
    """Incrementally update the table of packet loss and delay alerts."""
    latency_streams.maintain_alerts(
        deployment.stream("latency_rows"), deployment.warehouse
    )
