"""Batch jobs over decoded session records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.functions.times import as_date
from towerline.operators.periods import filter_period
from towerline.plans import session_usage
from towerline.plans.sessions import (
    filter_accepted_sessions,
    flatten_sessions,
    validate_sessions,
)
from towerline.sinks.partitioned import write_parquet
from towerline.sinks.warehouse import Warehouse


def validate_messages(
    records: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Return a validation result per message received on ``days``, quarantining rejects in full."""
    dated_df = records.withColumn("received_date", as_date("received_at"))
    validated_df = validate_sessions(filter_period(dated_df, "received_date", days))
    is_accepted = F.col("reject_reason").isNull()
    path = warehouse.quarantine("session_records")
    write_parquet(validated_df.filter(~is_accepted), path, "received_date", days)
    return validated_df.select(
        "broker_id", "msg_offset", is_accepted.alias("accepted"), "reject_reason"
    )


def store_daily_cell_rollup(
    records: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Store the end-of-day rollup per 5G cell. Rerun a day to include late-arriving messages."""
    accepted_df = filter_period(filter_accepted_sessions(records), "session_date", days)
    rollup_df = session_usage.aggregate_cell_daily(flatten_sessions(accepted_df))
    return warehouse.store(rollup_df, "session_cell_daily", "session_date", days)


def store_subscriber_sketches(
    records: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Store the daily per-cell sketches that ``estimate_distinct_subscribers`` merges."""
    accepted_df = filter_period(filter_accepted_sessions(records), "session_date", days)
    sketches_df = session_usage.subscriber_sketches(accepted_df)
    return warehouse.store(sketches_df, "subscriber_sketches", "session_date", days)
