"""Gateway record storage, partitioned by month and tiered by age."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import month_start
from millrace.gateway.records import (
    COLUMNS,
    MAX_LATENCY_MS,
    happened_at,
    latency_in_range,
)
from millrace.plans.concurrent import run_concurrently
from millrace.sources.tables import Table, partition_by_month

# Minimum record age for each tier, oldest first. Newer records stay in the hot tier.
TIER_AGES = {"cold": timedelta(days=365), "warm": timedelta(days=90)}
TIERS = ("hot", "warm", "cold")

# Defaults for null values, by column type. Timestamps other than `event_time` may stay null.
_DEFAULTS = {"string": "''", "smallint": "0S", "bigint": "0L"}


def monthly_table(path: str, **extra_columns: str) -> Table:
    """Return a table of gateway records partitioned by month of `created_at`."""
    columns = {**COLUMNS, **extra_columns}
    return Table(
        path,
        columns,
        ("id",),
        partition_by_month("created_at"),
        order=("id", "event_time"),
    )


def read_last_months(spark: SparkSession, table: Table, n: int) -> DataFrame:
    """Read the `n` calendar months ending at the latest partition, without listing other months."""
    return table.read(spark, _last_month_partitions(table.partitions(spark), n))


def _last_month_partitions(partitions: list[str], n: int) -> list[str]:
    latest_month = max(map(int, partitions), default=None)
    return [
        f"{month_start(latest_month, -offset):%Y%m}"
        for offset in range(n if partitions else 0)
    ]


def with_defaults(records: DataFrame) -> DataFrame:
    filled_columns = {
        name: F.expr(f"nvl({name}, {_DEFAULTS[dtype]})")
        for name, dtype in COLUMNS.items()
        if dtype in _DEFAULTS
    }
    return records.withColumns({**filled_columns, "event_time": happened_at()})


@dataclass(frozen=True)
class Archive:
    """Stores accepted records with defaults applied and rejected records with original values."""

    folder: str

    @property
    def accepted(self) -> Table:
        return monthly_table(f"{self.folder}/records")

    @property
    def rejected(self) -> Table:
        return monthly_table(f"{self.folder}/rejected", reason="string")

    def load(self, records: DataFrame) -> None:
        """Insert each new record into either the accepted or the rejected table."""
        spark = records.sparkSession
        self.accepted.create(spark)
        self.rejected.create(spark)
        is_valid = F.col("latency_ms").isNull() | latency_in_range()
        reason = F.when(F.col("latency_ms") < 0, "latency_ms below 0")
        reason = reason.otherwise(f"latency_ms above {MAX_LATENCY_MS}")
        # The two filters are disjoint, so each record is still shuffled only once.
        accepted = with_defaults(records.filter(is_valid).distinct())
        rejected = records.filter(~is_valid).distinct().withColumn("reason", reason)
        extent = self.accepted.extent(records)
        run_concurrently(
            spark,
            partial(self.accepted.insert_new, accepted, extent),
            partial(self.rejected.insert_new, rejected, extent),
        )

    def last_months(self, spark: SparkSession, n: int) -> DataFrame:
        """Read the latest `n` months of both tables, restoring null SMS IDs and error codes."""
        months = _last_month_partitions(
            self.accepted.partitions(spark) + self.rejected.partitions(spark), n
        )
        empty_to_null = {
            name: F.nullif(name, F.lit("")) for name in ("sms_id", "error_code")
        }
        accepted = self.accepted.read(spark, months).withColumns(empty_to_null)
        return accepted.unionByName(self.rejected.read(spark, months).drop("reason"))


def tier_at(now: datetime) -> Column:
    """Return each record's target storage tier as of `now`."""
    cases = (
        F.when(happened_at() <= F.lit(now - age), tier)
        for tier, age in TIER_AGES.items()
    )
    return F.coalesce(*cases, F.lit("hot"))


@dataclass(frozen=True)
class TieredStorage:
    """One month-partitioned table per storage tier, each at a separate location."""

    locations: Mapping[str, str]

    @classmethod
    def under(cls, folder: str) -> TieredStorage:
        return cls({tier: f"{folder}/{tier}" for tier in TIERS})

    def table(self, tier: str) -> Table:
        return monthly_table(self.locations[tier])

    def settle(
        self, spark: SparkSession, now: datetime, incoming: DataFrame | None = None
    ) -> None:
        """Migrate aged records to colder tiers and insert incoming records into their target tier.

        Records are copied before they are deleted, and inserts skip existing records. An
        interrupted run therefore loses no data, and the next run removes any leftover duplicates.
        `now` must not decrease between runs.
        """
        for tier in TIERS:
            self.table(tier).settle(spark)
        migration_filters = {
            tier: tier_at(now).isin(*TIERS[index + 1 :])
            for index, tier in enumerate(TIERS[:-1])
            if self.table(tier).partitions(spark)
        }
        sources = [] if incoming is None else [incoming]
        for tier, predicate in migration_filters.items():
            # Only a few partitions have records to migrate per run, so read only those in full.
            table = self.table(tier)
            sources.append(
                table.read_extent(spark, table.locate(spark, predicate)).filter(
                    predicate
                )
            )
        if not sources:
            return
        pending = reduce(DataFrame.union, (df.select(*COLUMNS) for df in sources))
        inserts = {
            tier: pending.filter(tier_at(now) == tier).distinct() for tier in TIERS
        }
        run_concurrently(
            spark, *(partial(self.table(t).insert_new, inserts[t]) for t in TIERS)
        )
        for tier, predicate in migration_filters.items():
            self.table(tier).delete_where(spark, predicate)

    def census(self, spark: SparkSession) -> DataFrame:
        """Return the record count and event time range per tier and month."""
        tier_dfs = (
            self.table(tier).read(spark).withColumn("tier", F.lit(tier))
            for tier in TIERS
        )
        return (
            reduce(DataFrame.union, tier_dfs)
            .groupBy("tier", "yyyymm")
            .agg(
                F.count("*").alias("n_records"),
                F.min(happened_at()).alias("oldest_event"),
                F.max(happened_at()).alias("newest_event"),
            )
        )
