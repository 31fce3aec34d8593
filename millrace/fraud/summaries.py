"""Tables derived from scored transactions: daily statistics, user profiles, devices and rings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.fraud import records
from millrace.fraud.model import FraudModel, is_flagged, score_records
from millrace.fraud.scoring import filter_by_months
from millrace.functions.times import utc_date, year_month
from millrace.operators.components import connected_components
from millrace.operators.groups import with_group_aggregates
from millrace.operators.totals import RunningTotals
from millrace.plans.lineage import materialize
from millrace.sources.tables import Table, partition_by_month


def iter_monthly_batches(transactions: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a (batch ID, transactions) pair for each month of `received_at`, oldest first."""
    months = transactions.select(year_month("received_at")).distinct()
    for month in sorted(row[0] for row in months.collect()):
        yield str(month), filter_by_months(transactions, [month])


@dataclass(frozen=True)
class DailyStatistics:
    """Transaction counts, fraud counts and scores by event date. Late events update past dates."""

    path: str

    @property
    def _totals(self) -> RunningTotals:
        count_columns = dict.fromkeys(
            ("total_transactions", "fraud_transactions"), "bigint"
        )
        sum_columns = {**count_columns, "sum_fraud_score": "double"}
        return RunningTotals(
            self.path, {"stat_date": "date"}, sum_columns, {"max_fraud_score": "double"}
        )

    def add(self, load: str, transactions: DataFrame, model: FraudModel) -> None:
        """Merge a batch into the totals. Batches with different `load` IDs must not overlap."""
        stat_date = utc_date(records.happened_at()).alias("stat_date")
        per_day = score_records(transactions, model, "txn_id", stat_date).groupBy(
            "stat_date"
        )
        totals = per_day.agg(
            F.count("*").alias("total_transactions"),
            F.count_if(is_flagged()).alias("fraud_transactions"),
            F.sum("fraud_score").alias("sum_fraud_score"),
            F.max("fraud_score").alias("max_fraud_score"),
        )
        self._totals.add(load, totals)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._totals.read(spark).selectExpr(
            "stat_date",
            "total_transactions",
            "fraud_transactions",
            "sum_fraud_score / total_transactions AS avg_fraud_score",
            "max_fraud_score",
        )


@dataclass(frozen=True)
class UserProfiles:
    """Transaction count, flagged count and latest fraud score per user."""

    path: str

    @property
    def _totals(self) -> RunningTotals:
        sum_columns = dict.fromkeys(("total_transactions", "fraud_attempts"), "bigint")
        max_columns = {
            "latest": "struct<received_at: timestamp, txn_id: bigint, fraud_score: double>"
        }
        return RunningTotals(self.path, {"user_id": "string"}, sum_columns, max_columns)

    def add(self, load: str, transactions: DataFrame, model: FraudModel) -> None:
        """Merge a batch into the totals. Batches with different `load` IDs must not overlap."""
        user_txns = transactions.filter("user_id IS NOT NULL")
        per_user = score_records(
            user_txns, model, "txn_id", "received_at", "user_id"
        ).groupBy("user_id")
        totals = per_user.agg(
            F.count("*").alias("total_transactions"),
            F.count_if(is_flagged()).alias("fraud_attempts"),
            F.max(F.struct("received_at", "txn_id", "fraud_score")).alias("latest"),
        )
        self._totals.add(load, totals)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._totals.read(spark).selectExpr(
            "user_id",
            "total_transactions",
            "fraud_attempts",
            "latest.fraud_score AS last_fraud_score",
            "latest.received_at AS updated_at",
        )


@dataclass(frozen=True)
class DeviceLog:
    """Log of all scored transactions that have a device ID."""

    path: str

    @property
    def table(self) -> Table:
        columns = {
            "device_id": "string",
            "txn_id": "bigint",
            "user_id": "string",
            "fraud_score": "double",
            "event_type": "string",
            "received_at": "timestamp",
        }
        return Table(
            self.path,
            columns,
            ("txn_id",),
            partition_by_month("received_at"),
            ("received_at",),
        )

    def add(self, transactions: DataFrame, model: FraudModel) -> None:
        self.table.create(transactions.sparkSession)
        event_type = F.coalesce("event_type", F.lit("unknown")).alias("event_type")
        device_txns = transactions.filter("device_id IS NOT NULL")
        passthrough_columns = (
            "device_id",
            "txn_id",
            "user_id",
            event_type,
            "received_at",
        )
        self.table.insert_new(score_records(device_txns, model, *passthrough_columns))

    def activity(self, spark: SparkSession) -> DataFrame:
        """Return counts, max score and first/last seen times per device and event type."""
        per_device = self.table.read(spark).groupBy("device_id", "event_type")
        return per_device.agg(
            F.count("*").alias("n_events"),
            F.count_if(is_flagged()).alias("n_fraud"),
            F.count_distinct("user_id").alias("n_users"),
            F.max("fraud_score").alias("max_fraud_score"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )


def find_device_rings(transactions: DataFrame) -> DataFrame:
    """Return each user's ring (users connected by shared devices) with its size and fraud count.

    Each user is linked only to the device's owner, defined as its minimum user ID. A device with
    n users therefore produces n edges rather than all pairs, and is counted once, under its owner.
    """
    # Only fraud rows need deduplication, so the rest collapse in the partial aggregation.
    fraud_txn_id = F.when(F.col("fraud_bool") == 1, F.col("txn_id"))
    user_devices = (
        transactions.filter("user_id IS NOT NULL AND device_id IS NOT NULL")
        .groupBy("user_id", "device_id")
        .agg(F.count_distinct(fraud_txn_id).alias("frauds"))
    )
    user_devices = materialize(
        with_group_aggregates(
            user_devices, ["device_id"], "user_id", {"owner": (F.min, "user_id")}
        )
    )
    components = connected_components(user_devices.select("user_id", "owner"))
    users = (
        user_devices.groupBy("user_id")
        .agg(
            F.sum("frauds").alias("frauds"),
            F.expr("count_if(user_id = owner) AS owned"),
        )
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("ring_id", F.coalesce("component", "user_id"))
    )
    ring_aggs = {
        "n_users": (F.count, "user_id"),
        "n_devices": (F.sum, "owned"),
        "n_fraud": (F.sum, "frauds"),
    }
    user_rings = with_group_aggregates(users, ["ring_id"], "user_id", ring_aggs)
    return user_rings.select("user_id", "ring_id", *ring_aggs)
