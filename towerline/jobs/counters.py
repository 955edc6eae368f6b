"""Jobs that compute cell KPIs for the two file feeds, from counter files or parsed records."""

from datetime import datetime

from pyspark.sql import DataFrame

from towerline.days import Days
from towerline.operators.periods import collect_distinct_periods
from towerline.plans import counters
from towerline.plans.counter_deliveries import (
    summarize_deliveries,
    compute_ledger_decisions,
)
from towerline.plans.counters import HOURLY, LAG_HOURS, QUARTER_HOURLY
from towerline.scratch import (
    cached,
    checkpointed,
    run_concurrently,
    staged,
    staging_scope,
)
from towerline.sinks.partitioned import write_parquet
from towerline.sinks.targets import ParquetTarget, write_ignore_conflicts
from towerline.sinks.warehouse import Warehouse
from towerline.sources.counter_files import (
    parse_counter_records,
    read_counter_files,
    with_counter_file_fields,
)
from towerline.sources.packed_csv import get_skipped_files
from towerline.streaming.counters import ingest_new_files, get_ingested_files

KPI_TABLES = {QUARTER_HOURLY: "cell_kpi_15min", HOURLY: "cell_kpi_hourly"}
_KPI_BUILDERS = {
    QUARTER_HOURLY: counters.quarter_hour_kpis,
    HOURLY: counters.hourly_kpis,
}


def get_run_days(run_time: datetime, period_minutes: int) -> Days:
    """Return the day a scheduled run processes, lagged by 12 hours (7 for the hourly feed)."""
    return Days.behind(run_time, LAG_HOURS[period_minutes])


def run_file_feed(
    landing_stream: DataFrame,
    dictionary: DataFrame,
    warehouse: Warehouse,
    period_minutes: int,
    days: Days | None = None,
) -> DataFrame:
    """Ingest new files from ``landing_stream``, then recompute the KPIs for ``days``.

    KPIs are computed from all files ingested so far, so an interrupted run is safe to retry.
    """
    ingest_new_files(landing_stream, dictionary, warehouse)
    ingested_files = get_ingested_files(landing_stream.sparkSession, warehouse, days)
    return _store_from_named_files(ingested_files, warehouse, period_minutes, days)


def store_kpis_from_files(
    deliveries: DataFrame,
    warehouse: Warehouse,
    period_minutes: int,
    days: Days | None = None,
) -> DataFrame:
    """Write a feed's KPIs from landed gzip files, skipping and reporting corrupt files."""
    files = with_counter_file_fields(deliveries)
    return _store_from_named_files(files, warehouse, period_minutes, days)


def store_kpis(
    records: DataFrame,
    warehouse: Warehouse,
    period_minutes: int,
    days: Days | None = None,
) -> DataFrame:
    """Write a feed's KPIs from parsed records, quarantining those without a timestamp or cell."""
    validated = counters.select_feed_records(records, period_minutes, days)
    return _store_validated_records(validated, warehouse, period_minutes, days)


def scan_counter_files(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return all readings from intact counter files in long format, and report skipped files."""
    records = _unpack_files(
        with_counter_file_fields(deliveries), warehouse, "counter_files", None
    )
    id_columns = (
        "file_name",
        "landed_at",
        "family",
        "minutes",
        "result_time",
        "object_name",
    )
    return counters.explode_readings(records, *id_columns)


def deduplicate_deliveries(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate deliveries against the ledger, record accepted ones and return the decisions."""
    columns = ("file_name", "minutes", "landed_at", "file_date")
    deliveries = checkpointed(summarize_deliveries(records).select(*columns))
    ledger = ParquetTarget(warehouse.table("file_ledger"), ("file_date",))
    days = collect_distinct_periods(deliveries, "file_date")
    entries = ledger.read_days(
        records.sparkSession, deliveries.schema, "file_date", days
    )
    decisions = compute_ledger_decisions(deliveries, entries)
    accepted = decisions.filter("taken").select(*columns)
    write_ignore_conflicts(accepted, ledger, ["file_name", "landed_at"], "file_date")
    return decisions.select("file_name", "landed_at", "taken", "ledger_at")


def _unpack_files(
    files: DataFrame, warehouse: Warehouse, name: str, days: Days | None
) -> DataFrame:
    """Parse files into records and report skipped files. Staging ensures each file is read once."""
    chunks = staged(read_counter_files(files))
    skipped = get_skipped_files(chunks).select(
        "file_date", "file_name", "landed_at", "reason"
    )
    write_parquet(skipped, warehouse.findings(f"skipped_{name}"), "file_date", days)
    return parse_counter_records(chunks)


@staging_scope()
def _store_from_named_files(
    files: DataFrame, warehouse: Warehouse, period_minutes: int, days: Days | None
) -> DataFrame:
    kpi_files = counters.filter_kpi_files(files, period_minutes, days)
    records = _unpack_files(
        kpi_files, warehouse, f"counter_files_{period_minutes}min", days
    )
    validated = counters.validate_records(
        records, hourly_rules=period_minutes == HOURLY
    )
    return _store_validated_records(validated, warehouse, period_minutes, days)


def _store_validated_records(
    validated: DataFrame, warehouse: Warehouse, period_minutes: int, days: Days | None
) -> DataFrame:
    """Write KPIs and quarantine rejected records, caching so the input is read and validated once."""
    table_name = KPI_TABLES[period_minutes]
    build_kpis = _KPI_BUILDERS[period_minutes]
    with cached(validated) as records:
        rejected = counters.select_rejected_records(records)
        stored, _ = run_concurrently(
            records.sparkSession,
            lambda: warehouse.store(build_kpis(records), table_name, "file_date", days),
            lambda: write_parquet(
                rejected, warehouse.quarantine(table_name), "file_date", days
            ),
        )
    return stored
