"""Streaming packet loss and delay alerts from latency probes."""

from pyspark.sql import DataFrame

from towerline.plans.latency import (
    detect_sliding_window_alerts,
    select_complete_samples,
)
from towerline.scratch import cached
from towerline.sinks.warehouse import Warehouse
from towerline.streaming.running import StreamTable, process_available_batches

SAMPLE_SCHEMA = """
    sample_date date, measured_at timestamp_ntz, enodeb string, twamp_id tinyint,
    max_rtt int, min_rtt int, mean_rtt int, rx_packets int, tx_packets int
"""
ALERT_SCHEMA = """
    enodeb string, window_start timestamp_ntz,
    samples bigint, sent bigint, lost bigint, mean_rtt double
"""


def maintain_alerts(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain a table of one-hour sliding windows where a station had excessive loss or latency.

    Windows affected by a micro-batch are recomputed from all their samples, so an alert is removed
    if later samples clear it.
    """
    name = "latency_alerts"
    samples_table = StreamTable(
        warehouse, name, "latency_alert_samples", "measured_at", SAMPLE_SCHEMA
    )
    alerts_table = StreamTable(warehouse, name, name, "window_start", ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(select_complete_samples(batch_df)) as new_samples_df:
            affected_hours = samples_table.upsert(
                new_samples_df, batch_id, lambda df: df.distinct()
            ).hours
        # A window can span its start hour and the following hour.
        start_hours = affected_hours | {hour - 1 for hour in affected_hours}
        window_samples_df = samples_table.read(
            batch_df.sparkSession, start_hours | {hour + 1 for hour in start_hours}
        )
        alerts_table.replace(
            detect_sliding_window_alerts(window_samples_df), start_hours
        )

    process_available_batches(records, process_batch, warehouse.checkpoint(name))
    return alerts_table.read(records.sparkSession)
