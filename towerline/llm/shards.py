"""Sharded integer key-value tables, so that no process has to hold a full table in memory.

Within a task, records are an int64 matrix with one row per field, key fields first. They are
shuffled and stored as compressed binary packets, which encode small integers compactly.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.llm.batches import (
    chain_hashes,
    sizes_to_offsets,
    run_starts,
    value_counts,
)
from towerline.llm.packets import PACKET_SCHEMA, assign_buckets

# Packet header: field count, record count and byte width of the largest value.
_HEADER_FORMAT = "<BQB"


def serialize_records(records: np.ndarray) -> bytes:
    values = np.ascontiguousarray(records, "<i8").reshape(-1)
    byte_width = (int(values.view("<u8").max(initial=1)).bit_length() + 7) // 8
    # Split into byte planes: bytes of the same significance are similar and compress best together.
    planes = values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.copy().tobytes()
    return struct.pack(_HEADER_FORMAT, *records.shape, byte_width) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packet: pa.BinaryScalar) -> np.ndarray:
    data = packet.as_buffer()
    num_fields, num_records, byte_width = struct.unpack_from(_HEADER_FORMAT, data)
    payload = data[struct.calcsize(_HEADER_FORMAT) :]
    planes = pa.decompress(
        payload, num_fields * num_records * byte_width, "zstd", asbytes=True
    )
    value_bytes = np.zeros((num_fields * num_records, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(byte_width, -1)
    ):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").reshape(num_fields, num_records)


@dataclass(frozen=True)
class Sharding:
    """Record layout and shard count of a table that is hash-partitioned by key."""

    key_fields: int
    value_fields: int
    count: int

    def deal(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition records (or just keys) into one packet per shard, preserving input order."""
        buckets = self._buckets(records)
        order = np.argsort(buckets, kind="stable")
        bucket_ids, sizes = value_counts(buckets)
        partitions = (
            order[start:end] for start, end in pairwise(sizes_to_offsets(sizes))
        )
        packets = pa.array(
            [serialize_records(records.take(idx, axis=1)) for idx in partitions],
            pa.binary(),
        )
        return pa.record_batch(
            {"bucket": bucket_ids.astype(np.int64), "records": packets}
        )

    def add_up(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate a shard's packets into sorted distinct keys and their summed values."""
        return sum_by_key(*self._keys_and_values(packets))

    def look_up(
        self,
        shards: DataFrame,
        blocks: DataFrame,
        key_fn: Callable[[np.ndarray], np.ndarray],
        num_replicas: int,
    ) -> DataFrame:
        """Look up the keys that ``key_fn`` extracts from each block's ``records``.

        Returns response packets for each ``block``. Missing keys get zeros. Each shard is
        replicated ``num_replicas`` times, and the blocks are distributed across the replicas.
        """

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, records in zip(
                    batch["block"], batch["records"], strict=True
                ):
                    packets = self.deal(key_fn(unpack(records)))
                    yield packets.append_column("block", pa.repeat(block, len(packets)))

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            keys, values = self._keys_and_values(shard)
            encode_keys = _build_key_encoder(keys)
            index, values = pd.Index(encode_keys(keys)), np.pad(
                values, ((0, 0), (0, 1))
            )
            indexers = (
                index.get_indexer(encode_keys(unpack(packet)))
                for packet in requests["records"]
            )
            responses = pa.array(
                [serialize_records(values.take(idx, axis=1)) for idx in indexers],
                pa.binary(),
            )
            return requests.select(["block", "bucket"]).append_column(
                "records", responses
            )

        requests = blocks.select("block", "records").mapInArrow(
            build_requests, f"{PACKET_SCHEMA}, block bigint"
        )
        requests = requests.withColumn(
            "copy", F.pmod(F.hash("block"), F.lit(num_replicas))
        )
        shards = shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        cogrouped = requests.groupBy("bucket", "copy").cogroup(
            shards.groupBy("bucket", "copy")
        )
        return cogrouped.applyInArrow(probe_shard, f"block bigint, {PACKET_SCHEMA}")

    def values_of(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the values from one block's lookup responses, in the order of ``keys``."""
        values_by_bucket = _deserialize_packets(
            responses.sort_by("bucket"), self.value_fields
        )
        values = np.empty_like(values_by_bucket)
        values[:, np.argsort(self._buckets(keys), kind="stable")] = values_by_bucket
        return values

    def _buckets(self, records: np.ndarray) -> np.ndarray:
        keys = records[: self.key_fields].view(np.uint64)
        return assign_buckets(reduce(chain_hashes, keys), self.count)

    def _keys_and_values(self, packets: pa.Table) -> list[np.ndarray]:
        records = _deserialize_packets(packets, self.key_fields + self.value_fields)
        return np.split(records, [self.key_fields])


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the summed values for each key."""
    encoded_keys = _build_key_encoder(keys)(keys)
    order = np.argsort(encoded_keys)
    starts = run_starts(encoded_keys.take(order))
    sums = np.stack([np.add.reduceat(field.take(order), starts) for field in values])
    return keys.take(order.take(starts), axis=1), sums


def _build_key_encoder(known_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that encodes composite keys as single integers.

    The encoding preserves the sort order of ``known_keys``, and no other key collides with them.
    """
    levels = [pd.Index(value_counts(field)[0]) for field in known_keys]

    def encode_keys(keys: np.ndarray) -> np.ndarray:
        codes = [
            level.get_indexer(field) + 1
            for level, field in zip(levels, keys, strict=True)
        ]
        return np.ravel_multi_index(codes, [len(level) + 1 for level in levels])

    return encode_keys


def _deserialize_packets(packets: pa.Table, num_fields: int) -> np.ndarray:
    return np.hstack(
        [np.empty((num_fields, 0), np.int64), *map(unpack, packets["records"])]
    )
