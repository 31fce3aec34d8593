"""CLI commands for `millrace traffic`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.ranking import top
from millrace.sources.databases import Database, SinkName, open_sink
from millrace.sources.topics import open_topic, send
from millrace.traffic import dashboard
from millrace.traffic.counting import (
    VEHICLE_CLASSES,
    CountingJob,
    TrafficTrend,
    VehicleCounter,
)
from millrace.traffic.feeds import (
    read_feeds,
    read_picture_feed,
    read_table_feed,
    to_messages,
)

Panel = Literal["kpis", "cameras", "trend", "classes", "feeds", "frames"]


def publish(
    spark: SparkSession,
    feeds: Sequence[str],
    topic: str,
    kind: Literal["tables", "pictures"] = "tables",
    per_second: float | None = None,
) -> None:
    """Merge camera feeds and publish their frames to a topic.

    A feed is a Parquet table of binary images or, with --kind pictures, a camera folder with one
    subfolder of numbered image files per video.
    """
    reader = {"tables": read_table_feed, "pictures": read_picture_feed}[kind]
    send(
        to_messages(read_feeds(spark, feeds, reader)),
        open_topic(topic),
        "timestamp",
        per_second,
    )


def count(
    spark: SparkSession,
    topic: str,
    folder: str,
    classes: Sequence[str] = VEHICLE_CLASSES,
    sink: SinkName | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Count vehicles of the given --classes in the topic's frames and store the counts.

    With --sink database, each batch is also written to the database configured by
    spark.millrace.jdbc.*. With an --every interval such as '10 seconds', the job runs until
    stopped; otherwise it processes all available data and exits.
    """
    job = CountingJob(folder, VehicleCounter(classes=classes), open_sink(spark, sink))
    return job.start(open_topic(topic).stream(spark), every)


def trend(
    spark: SparkSession, topic: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain frame and vehicle counts per camera and minute of footage."""
    return TrafficTrend(folder).start(open_topic(topic).stream(spark), every)


def show_trend(
    spark: SparkSession, folder: str, since: datetime | None = None
) -> DataFrame:
    """Show the latest aggregates from the trend job's output folder."""
    return TrafficTrend(folder).trend.current(spark, since)


def export(spark: SparkSession, folder: str, since: datetime | None = None) -> None:
    """Export the stored counts to the database configured by spark.millrace.jdbc.*."""
    counts = CountingJob(folder).counts
    Database.from_settings(spark).copy(
        CountingJob.NAME, counts, counts.read_since(spark, since)
    )


def compact(
    spark: SparkSession, folder: str, days: Sequence[str] | None = None
) -> None:
    """Compact small files in all partitions or in --days (e.g. 2025-09-30). Stop the job first."""
    CountingJob(folder).counts.compact(spark, days)


def show(
    spark: SparkSession, folder: str, panel: Panel, since: datetime | None = None
) -> DataFrame:
    """Show a dashboard panel computed from the stored counts."""
    newest_first = [F.desc("received_at"), F.desc("shard"), F.desc("log_offset")]
    panels = {
        "kpis": dashboard.kpis,
        "cameras": dashboard.by_camera_and_type,
        "trend": dashboard.time_trend,
        "classes": dashboard.class_totals,
        "feeds": dashboard.feed_health,
        "frames": lambda counts: top(counts.drop("day"), 20, newest_first),
    }
    return panels[panel](CountingJob(folder).counts.read_since(spark, since))
