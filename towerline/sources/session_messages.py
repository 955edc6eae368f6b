"""Kafka and file sources for the 5G session message stream."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.functions.times import to_local_time
from towerline.operators.combine import union_all
from towerline.sources.tables import stream_table

MESSAGE_KEY = ("broker_id", "msg_partition", "msg_offset")


class Endpoint(Protocol):
    def open(self, spark: SparkSession, max_messages: int | None) -> DataFrame:
        """Stream ``MESSAGE_KEY``, ``received_at`` and ``payload`` from the earliest message."""


@dataclass(frozen=True)
class KafkaEndpoint:
    """A topic on one Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Spark reads the whole topic through any of its brokers, so configure each cluster only once.
    """

    broker_id: str
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, max_messages: int | None) -> dict[str, str]:
        rate_limit_options = (
            {} if max_messages is None else {"maxOffsetsPerTrigger": str(max_messages)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **rate_limit_options,
            **self.options,
        }

    def as_messages(self, kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            F.lit(self.broker_id).alias("broker_id"),
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            to_local_time("timestamp", "UTC").alias("received_at"),
            F.col("value").alias("payload"),
        )

    def open(self, spark: SparkSession, max_messages: int | None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(max_messages)
        )
        return self.as_messages(reader.load())


@dataclass(frozen=True)
class FolderEndpoint:
    """Messages archived in a folder's ``session_messages`` table, already tagged by broker."""

    folder: str
    files_per_batch: int | None = None

    def open(self, spark: SparkSession, max_messages: int | None) -> DataFrame:
        """Stream whole files per micro-batch; the caller must split oversized batches."""
        messages_df = stream_table(
            spark, self.folder, "session_messages", self.files_per_batch
        )
        return messages_df.withColumn("msg_partition", F.lit(0))


def read_session_stream(
    spark: SparkSession, endpoints: Sequence[Endpoint], max_messages: int | None = None
) -> DataFrame:
    """Union all endpoint streams, requesting at most ``max_messages`` per micro-batch from each."""
    return union_all(endpoint.open(spark, max_messages) for endpoint in endpoints)
