"""Streaming query monitoring: checkpoint state and per-batch row count, duration and backlog."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from queue import Empty, SimpleQueue
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from millrace.plans.small import create_local_dataframe
from millrace.sources import files
from millrace.sources.datasets import to_ddl
from millrace.sources.tables import Table, partition_by_day

# How long to wait for a listener event before checking whether the query is still active.
_TIMEOUT_SECONDS = 60

_BATCH_COLUMNS = {
    "batch_id": "bigint",
    "started_at": "timestamp",
    "n_rows": "bigint",
    "duration_ms": "bigint",
    "rows_per_second": "double",
    "backlog_rows": "bigint",
}


@dataclass(frozen=True)
class CheckpointState:
    """A checkpoint's last planned and last committed batch IDs, each -1 if there is none yet."""

    exists: bool
    last_planned: int
    last_committed: int

    @property
    def batch_in_flight(self) -> bool:
        """True while a batch is running, or if the job failed before committing it."""
        return self.last_planned > self.last_committed

    def advanced_since(self, previous: CheckpointState) -> bool:
        return self.last_committed > previous.last_committed


def read_checkpoint_state(spark: SparkSession, checkpoint: str) -> CheckpointState:
    """Read a streaming query's checkpoint state. Can be called from any application."""

    def get_last_batch_id(log_name: str) -> int:
        names = files.list_names(spark, f"{checkpoint}/{log_name}")
        return max((int(name) for name in names if name.isdigit()), default=-1)

    return CheckpointState(
        files.exists(spark, f"{checkpoint}/metadata"),
        get_last_batch_id("offsets"),
        get_last_batch_id("commits"),
    )


def get_offset_backlog(source: dict) -> int | None:
    """Return a Kafka source's total consumer lag, or None for a source without offsets."""
    latest = source.get("latestOffset")
    consumed = source.get("endOffset")
    if not isinstance(latest, dict) or not all(
        isinstance(v, dict) for v in latest.values()
    ):
        return None
    return sum(
        offset - (consumed or {}).get(topic, {}).get(shard, 0)
        for topic, shard_offsets in latest.items()
        for shard, offset in shard_offsets.items()
    )


def get_file_backlog(spark: SparkSession, source: dict, checkpoint: str) -> int | None:
    """Count the rows in a file source's unprocessed files. Returns None for other source types.

    The checkpoint lists the processed files; only the Parquet footers of the rest are read.
    """
    if not (match := re.fullmatch(r"FileStreamSource\[(.*)\]", source["description"])):
        return None
    path = F.regexp_replace("path", "^[a-z0-9]+:/+", "").alias("file")
    log_df = spark.read.schema("path string, batchId bigint").json(
        f"{checkpoint}/sources/0"
    )
    processed_df = log_df.filter(
        F.col("batchId") <= source["endOffset"]["logOffset"]
    ).select(path)
    reader = spark.read.schema("unread int")
    files_df = create_local_dataframe(
        spark, zip(reader.parquet(match[1]).inputFiles()), "path string"
    )
    pending = (
        files_df.select("path", path).join(processed_df, "file", "left_anti").collect()
    )
    return (
        reader.parquet(*(unquote(row.path) for row in pending)).count()
        if pending
        else 0
    )


def get_progress_table(path: str) -> Table:
    """Return a query's batch metrics table, readable by any application. Retries add new rows."""
    return Table(
        path, _BATCH_COLUMNS, ("batch_id", "started_at"), partition_by_day("started_at")
    )


def track_progress(
    spark: SparkSession, start_query: Callable[[], StreamingQuery], table: Table
) -> Iterator[int]:
    """Start a query, append each completed batch's metrics to `table` and yield its batch ID.

    Iteration stops when the query terminates. If the query failed, its exception is raised.
    """
    table.create(spark)
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        query = start_query()
        checkpoint = query._jsq.streamingQuery().resolvedCheckpointRoot()
        for progress in listener.batches_of(query):
            metrics = _extract_batch_metrics(spark, progress, checkpoint)
            table.append(
                create_local_dataframe(spark, [metrics], to_ddl(table.columns))
            )
            yield progress["batchId"]
        query.awaitTermination()
    finally:
        spark.streams.removeListener(listener)


def build_progress_report(
    spark: SparkSession, table: Table, checkpoint: str, since: datetime | None = None
) -> DataFrame:
    """Return the recorded batch metrics with `checkpoint_exists` and `committed` flags."""
    batches_df = table.read_since(spark, since).select(*table.columns)
    state = read_checkpoint_state(spark, checkpoint)
    committed = F.col("batch_id") <= state.last_committed
    return batches_df.withColumns(
        {"checkpoint_exists": F.lit(state.exists), "committed": committed}
    )


class _ProgressListener(StreamingQueryListener):
    """Queues every progress event in a session, since a query retains only its most recent ones."""

    def __init__(self):
        self._events = SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._events.put((str(event.progress.runId), json.loads(event.progress.json)))

    def onQueryTerminated(self, event) -> None:
        self._events.put((str(event.runId), None))

    def batches_of(self, query: StreamingQuery) -> Iterator[dict]:
        while True:
            was_active = query.isActive
            try:
                run_id, progress = self._events.get(timeout=_TIMEOUT_SECONDS)
            except Empty:
                if was_active:
                    continue
                return
            if run_id == query.runId and progress is None:
                return
            if run_id == query.runId and "addBatch" in progress["durationMs"]:
                yield progress


def _extract_batch_metrics(
    spark: SparkSession, progress: dict, checkpoint: str
) -> tuple:
    n_rows = sum(source["numInputRows"] for source in progress["sources"])
    duration_ms = progress["durationMs"]["triggerExecution"]
    source = progress["sources"][0]
    backlog = get_offset_backlog(source)
    return (
        progress["batchId"],
        datetime.fromisoformat(progress["timestamp"]),
        n_rows,
        duration_ms,
        1000 * n_rows / max(duration_ms, 1),
        get_file_backlog(spark, source, checkpoint) if backlog is None else backlog,
    )
