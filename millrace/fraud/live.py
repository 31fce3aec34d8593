"""Streaming aggregations: per-minute trend, deduplication of producer retries and user profiles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.fraud import records
from millrace.fraud.model import FraudModel, is_flagged, score_records
from millrace.functions.times import floor_time, parse_epoch_seconds
from millrace.plans.concurrent import run_concurrently
from millrace.plans.lineage import cached
from millrace.sources.datasets import stream_parquet
from millrace.sources.tables import Table, partition_by_day, partition_by_hash
from millrace.sources.topics import MESSAGE_COLUMNS, MESSAGE_KEY
from millrace.streaming.batches import append_stream, for_each_batch
from millrace.streaming.summaries import Changelog, IncrementalSummary

_MESSAGE_KEY_COLUMNS = {"shard": "int", "log_offset": "bigint"}

# Payloads without a valid event time are hashed to a timestamp up to this long before the epoch.
_NO_EVENT_TIME_SECONDS = 8 * 86_400


@dataclass(frozen=True)
class MinuteTrend:
    """Counts total and flagged events per minute of event time.

    Lateness is measured per message, against its own arrival time. A watermark would measure it
    against earlier data, making the result depend on micro-batch boundaries.
    """

    folder: str
    allowed_minutes: int = 10

    @property
    def too_late(self) -> Table:
        columns = {**MESSAGE_COLUMNS, "minute": "timestamp"}
        return Table(
            f"{self.folder}/too_late",
            columns,
            MESSAGE_KEY,
            partition_by_day("received_at"),
        )

    @property
    def trend(self) -> IncrementalSummary:
        event_columns = {
            **_MESSAGE_KEY_COLUMNS,
            "minute": "timestamp",
            "fraud_score": "double",
        }
        trend_columns = {
            "minute": "timestamp",
            "n_events": "bigint",
            "n_fraud": "bigint",
            "max_fraud_score": "double",
        }
        partitioning = partition_by_day("minute")
        return IncrementalSummary(
            Table(
                f"{self.folder}/events",
                event_columns,
                MESSAGE_KEY,
                partitioning,
                order=("minute",),
            ),
            Changelog(
                Table(f"{self.folder}/trend", trend_columns, ("minute",), partitioning),
                "n_events",
            ),
            lambda events: events.groupBy("minute").agg(
                F.count("*").alias("n_events"),
                F.count_if(is_flagged()).alias("n_fraud"),
                F.max("fraud_score").alias("max_fraud_score"),
            ),
        )

    def start(
        self,
        messages: DataFrame,
        model: FraudModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        self.trend.create(messages.sparkSession)
        self.too_late.create(messages.sparkSession)
        minute = floor_time(records.happened_at(), 60)
        delay = F.unix_seconds(floor_time("received_at", 60)) - F.unix_seconds(minute)
        # Keep the payload only for late messages to reduce shuffle size.
        late_payload = F.when(delay > self.allowed_minutes * 60, F.col("payload"))
        columns = (
            *MESSAGE_KEY,
            "received_at",
            minute.alias("minute"),
            late_payload.alias("payload"),
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(
                score_records(records.readable(batch), model, *columns)
            ) as events:
                run_concurrently(
                    batch.sparkSession,
                    lambda: self.trend.update(
                        events.filter("payload IS NULL"), batch_id
                    ),
                    lambda: self.too_late.insert_new(
                        events.filter("payload IS NOT NULL")
                    ),
                )

        return for_each_batch(
            messages, process_batch, f"{self.folder}/checkpoint", trigger_interval
        )


@dataclass(frozen=True)
class PayloadDeduplicator:
    """Deduplicates messages by payload, keeping the earliest, however far apart they arrive.

    Duplicates share the same producer timestamp. The history is partitioned by that timestamp,
    so each batch is compared with a few time ranges rather than the full table.
    """

    folder: str

    @property
    def events(self) -> IncrementalSummary:
        columns = {
            "digest": "binary",
            "sent_at": "timestamp",
            **_MESSAGE_KEY_COLUMNS,
            "received_at": "timestamp",
            "source_id": "string",
        }
        partitioning = partition_by_day("sent_at")
        deduplicated_table = Table(
            f"{self.folder}/events",
            {**columns, "n_copies": "bigint"},
            ("digest",),
            partitioning,
        )
        earliest = F.min(F.struct("received_at", *MESSAGE_KEY, "source_id", "sent_at"))
        return IncrementalSummary(
            Table(
                f"{self.folder}/copies",
                columns,
                MESSAGE_KEY,
                partitioning,
                order=("sent_at",),
            ),
            Changelog(deduplicated_table, "n_copies"),
            lambda digests: digests.groupBy("digest")
            .agg(earliest.alias("first"), F.count("*").alias("n_copies"))
            .select("digest", "first.*", "n_copies"),
        )

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        digest = F.unhex(F.sha2("payload", 256)).alias("digest")
        fallback_time = F.timestamp_seconds(
            -1 - F.pmod(F.hash("payload"), F.lit(_NO_EVENT_TIME_SECONDS))
        )
        sent_at = F.coalesce(parse_epoch_seconds("event_time"), fallback_time).alias(
            "sent_at"
        )

        def compute_digests(batch: DataFrame) -> DataFrame:
            events = records.readable(batch)
            digests = events.select(
                *MESSAGE_KEY, "received_at", "source_id", digest, sent_at
            )
            return digests.distinct()

        return self.events.start(
            messages, compute_digests, f"{self.folder}/checkpoint", trigger_interval
        )


@dataclass(frozen=True)
class LiveProfiles:
    """Maintains each user's totals and latest score with two chained streaming queries.

    The first stores deduplicated, scored transactions. The second aggregates that table in Spark's
    state store, which then needs one entry per user instead of one per transaction ever seen.
    """

    folder: str
    buckets: int = 8

    @property
    def transactions(self) -> Table:
        columns = {
            "txn_id": "bigint",
            "received_at": "timestamp",
            "user_id": "string",
            "event_second": "bigint",
            "fraud_score": "double",
        }
        partitioning = partition_by_day("received_at")
        return Table(
            f"{self.folder}/scored",
            columns,
            ("txn_id",),
            partitioning,
            order=("received_at",),
        )

    @property
    def profiles(self) -> Changelog:
        columns = {
            "user_id": "string",
            "total_transactions": "bigint",
            "fraud_attempts": "bigint",
            "last_txn_id": "bigint",
            "last_fraud_score": "double",
        }
        partitioning = partition_by_hash("user_id", self.buckets)
        table = Table(f"{self.folder}/profiles", columns, ("user_id",), partitioning)
        return Changelog(table, "total_transactions")

    def catch_up(self, exported: DataFrame, model: FraudModel) -> StreamingQuery:
        """Process the export backlog, publishing updated profiles after every batch."""
        spark = exported.sparkSession
        self.profiles.table.create(spark)
        return self.start_scoring(
            exported, model, then=lambda: self.start_profiles(spark).awaitTermination()
        )

    def start_scoring(
        self,
        exported: DataFrame,
        model: FraudModel,
        trigger_interval: str | None = None,
        then: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Score a stream of exported transactions and append them to the scored table."""
        event_second = F.unix_seconds(records.happened_at()).alias("event_second")

        def score_batch(batch: DataFrame) -> DataFrame:
            user_records = records.from_export(batch).filter("user_id IS NOT NULL")
            return score_records(
                user_records, model, "txn_id", "received_at", "user_id", event_second
            )

        checkpoint = f"{self.folder}/checkpoints/scoring"
        return append_stream(
            exported, score_batch, self.transactions, checkpoint, trigger_interval, then
        )

    def start_profiles(
        self, spark: SparkSession, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Stream the scored transactions and publish the profiles updated by each batch."""
        self.transactions.create(spark)
        self.profiles.table.create(spark)
        latest_txn = F.max(F.struct("event_second", "txn_id", "fraud_score"))
        profile_updates = (
            stream_parquet(spark, self.transactions.path, self.transactions.schema)
            .groupBy("user_id")
            .agg(
                F.count("*").alias("total_transactions"),
                F.count_if(is_flagged()).alias("fraud_attempts"),
                latest_txn["txn_id"].alias("last_txn_id"),
                latest_txn["fraud_score"].alias("last_fraud_score"),
            )
        )
        return for_each_batch(
            profile_updates,
            self.profiles.publish,
            f"{self.folder}/checkpoints/profiles",
            trigger_interval,
            output_mode="update",
        )
