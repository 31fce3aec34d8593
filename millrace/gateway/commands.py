"""CLI commands for `millrace gateway`."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.gateway import reports
from millrace.gateway.archive import Archive, TieredStorage
from millrace.gateway.records import RECORDS


def load(spark: SparkSession, records: str, archive: str) -> None:
    """Load the gateway log into the archive, quarantining records with out-of-range latency."""
    Archive(archive).load(RECORDS.read_path(spark, records))


def tier(
    spark: SparkSession,
    hot: str,
    warm: str,
    cold: str,
    records: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Migrate aged records to warm and cold storage, and assign new --records to tiers by age."""
    storage = TieredStorage({"hot": hot, "warm": warm, "cold": cold})
    incoming = RECORDS.read_path(spark, records) if records else None
    storage.settle(spark, now or datetime.now(UTC), incoming)
    return storage.census(spark)


def last_months(spark: SparkSession, archive: str, months: int = 3) -> DataFrame:
    """Report traffic and failures per partner for the latest months in the archive."""
    return reports.month_report(Archive(archive).last_months(spark, months))
