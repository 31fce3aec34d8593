"""CLI commands for `millrace monitoring`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.monitoring import alerts
from millrace.monitoring.alert_rules import load_rules
from millrace.monitoring.logs import LINES, RETENTION_HOURS, LogRouter, LogStore, Route
from millrace.monitoring.offsets import audit_offsets
from millrace.monitoring.series import SAMPLES
from millrace.monitoring.watch import AlertMonitor
from millrace.plans.small import create_local_dataframe
from millrace.sources.topics import open_topic
from millrace.streaming.health import (
    read_checkpoint_state,
    build_progress_report,
    get_progress_table,
)


def evaluate(
    spark: SparkSession,
    samples: str,
    history: str,
    rules: str | None = None,
    since: datetime | None = None,
) -> None:
    """Evaluate alert rules (from a TOML file or the defaults) and write to the history table.

    With --since, only results that samples from that time onward could affect are recomputed.
    """
    samples_df = SAMPLES.read_path(spark, samples)
    alerts.record(
        samples_df, load_rules(spark, rules), alerts.history_table(history), since
    )


def watch(
    spark: SparkSession,
    samples: str,
    folder: str,
    rules: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Evaluate alert rules (from a TOML file or the defaults) as new sample files arrive."""
    monitor = AlertMonitor(folder, load_rules(spark, rules))
    return monitor.start(SAMPLES.stream_path(spark, samples), every)


def ship_logs(
    spark: SparkSession,
    lines: str,
    folder: str,
    pattern: str = Route.pattern,
    service: str = Route.service,
    job: str = Route.job,
    every: str | None = None,
) -> StreamingQuery:
    """Parse, label and store log lines from containers whose name fully matches --pattern."""
    route = Route(service, pattern, job)
    return LogStore(folder).start(LINES.stream_path(spark, lines), route, every)


def route_logs(
    spark: SparkSession,
    lines: str,
    folder: str,
    pattern: str = Route.pattern,
    service: str = Route.service,
) -> DataFrame:
    """Route logs from matching containers to the --service table and the rest to the catch-all."""
    router = LogRouter(folder, Route(service, pattern))
    router.add(LINES.read_path(spark, lines))
    return router.volumes(spark)


def expire_logs(
    spark: SparkSession,
    folder: str,
    hours: int = RETENTION_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Delete stored log lines older than --hours."""
    return LogStore(folder).expire(
        spark, now or datetime.now(UTC), timedelta(hours=hours)
    )


def audit_topics(spark: SparkSession, topics: Sequence[str]) -> DataFrame:
    """Count redelivered and lost messages per topic and shard."""
    return audit_offsets(
        {address: open_topic(address).read(spark) for address in topics}
    )


def checkpoints(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Report whether each checkpoint exists, along with its last planned and committed batches."""
    states = [
        (folder, *astuple(read_checkpoint_state(spark, folder))) for folder in folders
    ]
    schema = (
        "checkpoint string, present boolean, last_planned bigint, last_committed bigint"
    )
    return create_local_dataframe(spark, states, schema)


def batches(
    spark: SparkSession, recorded: str, checkpoint: str, since: datetime | None = None
) -> DataFrame:
    """Report row count, duration and backlog per batch of a stream run with --progress RECORDED."""
    report = build_progress_report(
        spark, get_progress_table(recorded), checkpoint, since
    )
    return report.orderBy(F.desc("started_at"))
