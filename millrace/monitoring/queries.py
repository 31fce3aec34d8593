"""Monitoring jobs and reports that run against the tables in a data directory.

Jobs that persist tables write them to a scratch folder and read their results back from it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.fraud.schema import MESSAGES as FRAUD_MESSAGES
from millrace.functions.times import get_max_timestamp
from millrace.monitoring import alerts, logs, panels
from millrace.monitoring.alert_rules import default_rules
from millrace.monitoring.alerts import EPISODE_COLUMNS
from millrace.monitoring.logs import LINES, LogRouter, LogStore, Route
from millrace.monitoring.offsets import audit_offsets
from millrace.monitoring.series import SAMPLES
from millrace.monitoring.watch import AlertMonitor
from millrace.plans.lineage import make_scratch_folder
from millrace.reviews.schema import MESSAGES as REVIEW_MESSAGES


def _find_alert_episodes(
    spark: SparkSession, data_dir: str, *rule_names: str
) -> DataFrame:
    episodes_df = alerts.evaluate(
        SAMPLES.read(spark, data_dir), default_rules(*rule_names)
    )
    return episodes_df.select(*EPISODE_COLUMNS)


def throughput_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per stage, topic and five-minute window, accounting for counter resets."""
    return panels.throughput_by_topic(SAMPLES.read(spark, data_dir))


def errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per stage, topic, error type and five-minute window."""
    return panels.errors_by_type(SAMPLES.read(spark, data_dir))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 latency per stage, topic and five-minute window."""
    return panels.latency_p95(SAMPLES.read(spark, data_dir))


def duration_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per duration bucket, stage, topic and five-minute window."""
    return panels.duration_heatmap(SAMPLES.read(spark, data_dir))


def current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest totals of requests, published messages, errors and pending messages."""
    return panels.current_totals(SAMPLES.read(spark, data_dir))


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scrape success rate per instance, counting short outages too."""
    return panels.availability(SAMPLES.read(spark, data_dir))


def rules_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all alert rules and return the alert history with severities and summaries."""
    history = alerts.history_table(make_scratch_folder(spark, "alert-history"))
    alerts.record(SAMPLES.read(spark, data_dir), default_rules(), history)
    return history.read(spark).select(*EPISODE_COLUMNS, "severity", "summary")


def gauge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metrics and return alerts for sustained instance downtime and consumer lag."""
    rules = default_rules("InstanceDown", "KafkaConsumerLagHigh")
    monitor = AlertMonitor(make_scratch_folder(spark, "alert-watch"), rules)
    monitor.start(SAMPLES.stream(spark, data_dir)).awaitTermination()
    return monitor.alerts.read(spark).select(*EPISODE_COLUMNS)


def rate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sustained high CPU usage and Redis, HTTP 5xx and Kafka error rates."""
    rule_names = (
        "HighCPUUsage",
        "RedisErrorRate",
        "HighHttpErrorRate",
        "TooManyKafkaErrors",
    )
    return _find_alert_episodes(spark, data_dir, *rule_names)


def resource_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for memory or disk usage that stays above 90%."""
    return _find_alert_episodes(spark, data_dir, "HighMemoryUsage", "DiskSpaceLow")


def slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for p95 request duration that stays above one second."""
    return _find_alert_episodes(spark, data_dir, "SlowRequestDuration")


def publish_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for publishers that are still scraped but publish nothing for three minutes."""
    return _find_alert_episodes(spark, data_dir, "NoMessagePublished")


def log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fraud containers' logs into a log store and return its contents."""
    store = LogStore(make_scratch_folder(spark, "log-store"))
    store.start(LINES.stream(spark, data_dir), Route()).awaitTermination()
    return store.table.read(spark).select(*store.table.columns)


def log_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route logs by container and return line and byte counts per container and route."""
    router = LogRouter(make_scratch_folder(spark, "log-routes"))
    router.add(LINES.read(spark, data_dir))
    return router.volumes(spark)


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per level and five-minute window."""
    return logs.count_by_level(LINES.read(spark, data_dir))


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all logs, apply 168-hour retention and return deleted and kept line counts per day."""
    lines = LINES.read(spark, data_dir)
    store = LogStore(make_scratch_folder(spark, "log-store"))
    store.add(lines, Route(service="all", pattern=".*", job="all-logs"))
    now = get_max_timestamp(lines, "collected_at")
    return store.expire(spark, now, timedelta(hours=logs.RETENTION_HOURS))
