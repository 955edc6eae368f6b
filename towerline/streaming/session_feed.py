"""Ingest the 5G session feed: decode messages and store one row per segment and cell."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.functions.times import as_date
from towerline.plans.sessions import (
    FLAT_COLUMNS,
    FLAT_SCHEMA,
    build_cell_rows,
    deduplicate_cell_rows,
    validate_sessions,
)
from towerline.scratch import as_lookup, cached, checkpoint_and_measure, checkpointed
from towerline.sinks.targets import (
    ColumnLimits,
    ParquetTarget,
    Target,
    find_missing_rows,
    write_ignore_conflicts,
)
from towerline.sinks.warehouse import Warehouse
from towerline.sources.session_decoding import RecordSchema, decode_sessions
from towerline.sources.session_messages import (
    MESSAGE_KEY,
    Endpoint,
    read_session_stream,
)
from towerline.streaming.running import process_available_batches, split_batch

log = logging.getLogger(__name__)

MAX_MESSAGES = 1_000_000
UPSERT_COLUMNS = (*FLAT_COLUMNS, "session_date")
# Appended rows include their source position, which keeps batch retries idempotent.
APPEND_COLUMNS = (*UPSERT_COLUMNS, "msg_partition", "msg_offset", "cell_position")

OUTCOMES = ("undecodable", "rejected", "refused", "duplicate", "stored")
OUTCOME_SCHEMA = """
    broker_id string, msg_partition int, msg_offset bigint, outcome string, inserted_rows int
"""


def run_session_feed(
    spark: SparkSession,
    endpoints: Sequence[Endpoint],
    target: Target,
    warehouse: Warehouse,
    *,
    keep_replays: bool = False,
    schema: RecordSchema | None = None,
    max_messages: int = MAX_MESSAGES,
    before_insert: Callable[[DataFrame, DataFrame], None] | None = None,
) -> DataFrame:
    """Ingest all available messages into ``target`` and return its contents.

    By default, only IDs missing from the target are inserted (``UPSERT_COLUMNS``). With
    ``keep_replays``, every valid message is appended exactly once (``APPEND_COLUMNS``).
    Messages are processed in arrival order, at most ``max_messages`` at a time. Those that are
    undecodable, fail validation or exceed the target's column limits are quarantined with their
    payload and failure reason. ``before_insert`` is called with each batch's messages, including
    their validation results, and the rows about to be inserted.
    """
    stream_name = "session_feed_append" if keep_replays else "session_feed_upsert"
    quarantine = ParquetTarget(warehouse.quarantine(stream_name), ("received_date",))

    def find_new_rows(messages_df: DataFrame) -> DataFrame:
        cell_rows_df = build_cell_rows(messages_df.filter(F.col("outcome").isNull()))
        if keep_replays:
            key_columns = [*MESSAGE_KEY, "cell_position"]
            return find_missing_rows(
                cell_rows_df, target, key_columns, "session_date", near="msg_offset"
            )
        deduplicated_df = deduplicate_cell_rows(cell_rows_df)
        return find_missing_rows(
            deduplicated_df, target, ["id"], "session_date", near="date_starttime"
        )

    def write_records(records_df: DataFrame) -> None:
        messages_df = validate_messages(records_df, target.limits)
        new_rows_df = find_new_rows(messages_df.drop("payload"))
        if before_insert is not None:
            new_rows_df = checkpointed(new_rows_df.select(*APPEND_COLUMNS))
            before_insert(messages_df, new_rows_df)
        target.append(
            new_rows_df.select(*(APPEND_COLUMNS if keep_replays else UPSERT_COLUMNS))
        )
        invalid_df = messages_df.filter(F.col("outcome").isNotNull()).select(
            *MESSAGE_KEY, "received_at", "payload", "reason", "received_date"
        )
        write_ignore_conflicts(
            invalid_df, quarantine, MESSAGE_KEY, "received_date", "msg_offset"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for chunk_df in split_batch(
            batch_df, ["received_at", *MESSAGE_KEY], max_messages
        ):
            with cached(decode_sessions(chunk_df, schema)) as records_df:
                write_records(records_df)

    stream_df = read_session_stream(spark, endpoints, max_messages)
    process_available_batches(
        stream_df, process_batch, warehouse.checkpoint(stream_name)
    )
    return target.read(spark, FLAT_SCHEMA)


def validate_messages(records_df: DataFrame, limits: ColumnLimits) -> DataFrame:
    """Add ``received_date``, plus ``outcome`` and ``reason``, which are null for valid messages.

    If any row of a message violates the target's column limits, the whole message is invalid.
    """
    validated_df = validate_sessions(records_df)
    if limits:
        cell_rows_df = build_cell_rows(records_df)
        violation = limits.misfit(cell_rows_df.select(*FLAT_COLUMNS).dtypes)
        violations = cell_rows_df.filter(violation.isNotNull()).groupBy(*MESSAGE_KEY)
        violations = as_lookup(violations.agg(F.min(violation).alias("misfit")))
        validated_df = validated_df.join(violations, list(MESSAGE_KEY), "left")
    reasons = {
        "undecodable": F.when(~F.col("decoded"), "undecodable"),
        "rejected": F.col("reject_reason"),
        "refused": F.concat(
            F.lit("does_not_fit_"), F.col("misfit") if limits else F.lit(None)
        ),
    }
    return validated_df.select(
        *records_df.columns,
        F.coalesce(
            *(F.when(reason.isNotNull(), name) for name, reason in reasons.items())
        ).alias("outcome"),
        F.coalesce(*reasons.values()).alias("reason"),
        as_date("received_at").alias("received_date"),
    )


def run_audited_session_feed(
    spark: SparkSession,
    endpoints: Sequence[Endpoint],
    target: Target,
    warehouse: Warehouse,
    *,
    schema: RecordSchema | None = None,
    max_messages: int = MAX_MESSAGES,
) -> DataFrame:
    """Run the deduplicating feed and record each message's ``outcome`` and ``inserted_rows``.

    Outcomes are written before the rows, so a retried batch doesn't report its own rows as
    duplicates. The run's message counts per outcome are logged and appended to the findings.
    """
    audit_table = ParquetTarget(warehouse.table("session_outcomes"), ("received_date",))
    outcome_totals = Counter(dict.fromkeys(OUTCOMES, 0))

    def record_outcomes(messages_df: DataFrame, new_rows_df: DataFrame) -> None:
        inserted_count = F.coalesce("count", F.lit(0)).cast("int")
        outcome = F.coalesce(
            "outcome", F.when(inserted_count > 0, "stored").otherwise("duplicate")
        )
        outcomes_df, batch_counts = checkpoint_and_measure(
            messages_df.join(
                new_rows_df.groupBy(*MESSAGE_KEY).count(), list(MESSAGE_KEY), "left"
            )
            .withColumns({"outcome": outcome, "inserted_rows": inserted_count})
            .select(*MESSAGE_KEY, "outcome", "inserted_rows", "received_date"),
            **{name: F.count_if(F.col("outcome") == name) for name in OUTCOMES},
        )
        write_ignore_conflicts(
            outcomes_df, audit_table, MESSAGE_KEY, "received_date", "msg_offset"
        )
        outcome_totals.update(batch_counts)

    options = {
        "schema": schema,
        "max_messages": max_messages,
        "before_insert": record_outcomes,
    }
    run_session_feed(spark, endpoints, target, warehouse, **options)
    log.info("session messages by outcome: %s", dict(outcome_totals))
    count_columns = (
        F.lit(count).cast("long").alias(name) for name, count in outcome_totals.items()
    )
    run_summary_df = spark.range(1).select(
        F.current_timestamp().alias("finished_at"), *count_columns
    )
    ParquetTarget(warehouse.findings("session_feed_runs")).append(run_summary_df)
    return audit_table.read(spark, OUTCOME_SCHEMA)
