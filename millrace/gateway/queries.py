"""Entry points that run the gateway jobs and reports on the tables in a data directory.

Jobs that persist tables write them to a scratch folder and read their results back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import get_max_timestamp
from millrace.gateway import reports
from millrace.gateway.archive import (
    Archive,
    TieredStorage,
    monthly_table,
    read_last_months,
)
from millrace.gateway.records import RECORDS
from millrace.plans.lineage import make_scratch_folder


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the gateway log and return the main columns of the accepted records."""
    archive = Archive(make_scratch_folder(spark, "sms-archive"))
    archive.load(RECORDS.read(spark, data_dir))
    return archive.accepted.read(spark).select(
        "id",
        "yyyymm",
        "sms_id",
        "partner",
        "stage",
        "status",
        "error_code",
        "priority",
        "latency_ms",
        "send_dt",
        "received_dt",
        "event_time",
    )


def storage_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records to storage tiers by age and return record counts per tier and month."""
    records = RECORDS.read(spark, data_dir)
    storage = TieredStorage.under(make_scratch_folder(spark, "sms-tiers"))
    storage.settle(spark, get_max_timestamp(records, "created_at"), records)
    return storage.census(spark)


def month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store records by month and report the last three months' traffic and failures per partner."""
    table = monthly_table(make_scratch_folder(spark, "sms-months"))
    table.insert_new(RECORDS.read(spark, data_dir).distinct())
    return reports.month_report(read_last_months(spark, table, 3))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and 95th percentile latency per topic and stage."""
    return reports.latency_percentiles(RECORDS.read(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per partner and stage."""
    return reports.latency_percentiles_approx(RECORDS.read(spark, data_dir))


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that duplicate an already logged stage of the same SMS."""
    return reports.flag_duplicates(RECORDS.read(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SMS drop-off per partner at each stage from send to carrier callback."""
    return reports.stage_funnel(RECORDS.read(spark, data_dir))
