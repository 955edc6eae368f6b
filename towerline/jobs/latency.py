"""Jobs that load zipped latency probe exports into an analytical table and alert on missing ones."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.errors import MissingInputError
from towerline.operators.combine import restrict_to_keys
from towerline.operators.periods import (
    collect_distinct_periods,
    prefilter_by_date_substring,
)
from towerline.plans.latency import export_alarms, parse_samples
from towerline.scratch import as_lookup, run_concurrently, staged, staging_scope
from towerline.sinks.partitioned import write_for_date_range, write_parquet
from towerline.sinks.targets import Target
from towerline.sinks.warehouse import Warehouse
from towerline.sources.latency_archives import (
    filter_by_export_day,
    count_exports_per_day,
    parse_latency_records,
    read_zipped_csv,
    with_archive_fields,
)
from towerline.sources.packed_csv import get_skipped_files


@staging_scope()
def load_latency_archives(
    deliveries: DataFrame,
    target: Target,
    warehouse: Warehouse,
    days: Days | None = None,
    expected_tasks: Sequence[str] = (),
) -> DataFrame:
    """Append the samples exported on ``days`` to ``target`` and return its updated contents.

    Samples already loaded from the same archive are skipped. Targets are append-only, so samples
    removed from a corrected archive are recorded in the findings as superseded. The findings also
    list unreadable archives and tasks that do not have exactly one archive for a day.
    """
    spark = deliveries.sparkSession
    archives = with_archive_fields(deliveries)
    chunks = staged(read_zipped_csv(filter_by_export_day(archives, days)))
    samples = parse_samples(parse_latency_records(chunks), "file_name")
    export_counts = count_exports_per_day(archives, days, expected_tasks)
    findings = {
        "unreadable_archives": get_skipped_files(chunks),
        "irregular_exports": export_counts.filter(F.col("archives") != 1),
    }
    if target.exists(spark):
        samples = staged(samples)
        readable_files = as_lookup(
            chunks.filter(F.col("problem").isNull()).select("file_name").distinct()
        )
        candidates = prefilter_by_date_substring(
            target.read(spark, samples.schema), "file_name", "_", days
        )
        existing_samples = staged(
            restrict_to_keys(candidates, readable_files, ["file_name"])
        )
        findings["superseded_samples"] = with_archive_fields(
            existing_samples.exceptAll(samples)
        )
        samples = samples.exceptAll(existing_samples)

    # Only clear a day's existing findings if this run read an archive for that day.
    owned_partitions = collect_distinct_periods(chunks, "export_day")
    findings_writers = (
        partial(
            write_parquet, df, warehouse.findings(name), "export_day", owned_partitions
        )
        for name, df in findings.items()
    )
    run_concurrently(spark, partial(target.append, samples), *findings_writers)
    return target.read(spark, samples.schema)


def monitor_exports(
    deliveries: DataFrame,
    tasks: DataFrame,
    warehouse: Warehouse,
    days: Days | None = None,
    fail_on_alarm: bool = False,
) -> DataFrame:
    """Write the intervals within ``days`` where a ``task`` lacked exactly one readable daily export.

    If ``days`` is omitted, every day from the first landed file to the last is checked. Findings
    are stored per date range, and rerunning a range overwrites them.
    """
    path = warehouse.findings("export_alarms")
    alarms = write_for_date_range(export_alarms(deliveries, tasks, days), path, days)
    if fail_on_alarm and not alarms.isEmpty():
        raise MissingInputError(
            f"latency exports are missing, doubled or unreadable; see {path}"
        )
    return alarms
