"""Helpers for shuffling many small records as packed arrays instead of individual rows.

Each task packs its records into one row (a packet) per bucket. Spark groups the packets by bucket,
and the downstream task unpacks them. This is much cheaper than shuffling one row per record.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.llm.batches import to_binary_array, run_starts, mix64

PACKET_SCHEMA = "bucket bigint, records binary"


def estimate_num_buckets(docs: DataFrame, bytes_per_bucket: int) -> int:
    """Return the number of buckets needed for each to cover about ``bytes_per_bucket`` of text."""
    return ceil(
        (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bytes_per_bucket
    )


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    # Use the smallest integer dtype, which sorts fastest.
    return (mix64(keys.astype(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )


def to_packets(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, preserving input order within each bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids.take(order)
    offsets = np.append(run_starts(bucket_ids), len(bucket_ids))
    packed = to_binary_array(
        records.take(order).view(np.uint8), offsets * records.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket_ids[offsets[:-1]].astype(np.int64), "records": packed}
    )


def from_packets(packets: pa.Table | pa.RecordBatch, record: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packets["records"].to_pylist()), record)
