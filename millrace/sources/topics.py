"""Message topics backed by Kafka or by a Parquet folder that emulates it.

Both share the message schema `shard`, `log_offset`, `received_at` and `payload`. A message is
identified by its shard and offset, and delivery is at-least-once.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import with_row_index
from millrace.plans.lineage import materialize
from millrace.sources import files
from millrace.sources.datasets import Dataset

MESSAGE_KEY = ("shard", "log_offset")
MESSAGE_COLUMNS = {
    "shard": "int",
    "log_offset": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

_MESSAGE_DATASET = Dataset("topic", MESSAGE_COLUMNS)

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records_df.select(
        F.col("partition").alias("shard"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires `spark-sql-kafka`; `options` are passed to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        parallelism = spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split high-volume Kafka partitions across multiple tasks.
            "minPartitions": str(parallelism),
            "maxOffsetsPerTrigger": str(parallelism * 250_000),
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.reader_options(spark))
        return from_kafka_records(reader.load())

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.reader_options(spark))
        return from_kafka_records(reader.load())

    def send(self, messages_df: DataFrame, last_shard: None = None) -> None:
        """Publish each row's `payload`. Task retries can produce duplicate messages."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        values_df = messages_df.select(F.col("payload").alias("value"))
        values_df.write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files with the message schema."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return _MESSAGE_DATASET.read_path(spark, self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return _MESSAGE_DATASET.stream_path(spark, self.path, self.files_per_batch)

    def send(self, messages_df: DataFrame, last_shard: int | None = None) -> int:
        """Append each row's `payload` along with its other columns.

        Each task writes to its own new shard, so offsets are unique without coordination.
        Returns the highest shard ID. Pass it as `last_shard` next time to avoid scanning the topic.
        """
        spark = messages_df.sparkSession
        if last_shard is None and files.exists(spark, self.path):
            last_shard = self.read(spark).agg(F.max("shard")).first()[0]
        last_shard = -1 if last_shard is None else last_shard
        indexed_df = messages_df.withColumns(
            {
                "shard": F.spark_partition_id() + last_shard + 1,
                "log_offset": F.monotonically_increasing_id().bitwiseAND(
                    _ROW_INDEX_MASK
                ),
                "received_at": F.current_timestamp(),
            }
        )
        metrics = Observation()
        observed_df = indexed_df.observe(
            metrics, F.coalesce(F.max("shard"), F.lit(last_shard)).alias("highest")
        )
        observed_df.write.options(**files.isolated_append_options()).mode(
            "append"
        ).parquet(self.path)
        return metrics.get["highest"]

    def read_sent(self, template_df: DataFrame) -> DataFrame:
        """Read the published messages using the schema of `template_df`."""
        return template_df.sparkSession.read.schema(template_df.schema).parquet(
            self.path
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Open a topic from a `kafka://host:port,host:port/name?option=value` URL or a folder path."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FolderTopic(address)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://servers/topic, got {address}")
    return KafkaTopic(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))


def send(
    messages_df: DataFrame, topic: Topic, order_by: str, per_second: float | None = None
) -> None:
    """Send messages in one batch, or rate-limited in `order_by` order if `per_second` is set."""
    if per_second is None:
        topic.send(messages_df)
    else:
        send_rate_limited(messages_df, topic, order_by, per_second)


def send_rate_limited(
    messages_df: DataFrame, topic: Topic, order_by: str, per_second: float
) -> None:
    """Send messages in `order_by` order, at an average rate of at most `per_second`."""
    if per_second <= 0:
        raise ValueError("the sending rate must be positive")
    indexed_df = materialize(with_row_index(messages_df, [], [order_by], "_position"))
    n_messages = indexed_df.count()
    batch_size = max(int(per_second), 1)
    start_time, last_shard = time.monotonic(), None
    for offset in range(0, n_messages, batch_size):
        time.sleep(max(start_time + offset / per_second - time.monotonic(), 0))
        batch_df = indexed_df.filter(
            F.col("_position").between(offset, offset + batch_size - 1)
        )
        last_shard = topic.send(batch_df.drop("_position"), last_shard)
