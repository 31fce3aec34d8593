"""Helpers for processing streams with `foreachBatch`.

Spark replays incomplete micro-batches, and a topic may redeliver a message at any time. Jobs
handle both with idempotent writes that insert only keys missing from the target table. This
requires neither a watermark, so late rows are never dropped, nor unbounded streaming state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.lineage import cached
from millrace.session import apply_default_settings
from millrace.sources.tables import Table

log = logging.getLogger(__name__)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, batch_id)`, resuming from any checkpoint.

    With a `trigger_interval` such as '10 seconds', the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch uses the query's cloned SparkSession, not the caller's.
        apply_default_settings(batch_df.sparkSession)
        handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def append_stream(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
    after_write: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Transform each micro-batch and write the resulting rows to `table` exactly once.

    `transform` must return deduplicated rows. `after_write` is called after each write, and the
    batch is committed only once it returns.
    """
    table.create(stream_df.sparkSession)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(transform(batch_df)) as df:
            extent = table.extent(df)
            table.insert_new(df, extent)
        if after_write:
            after_write()
        log.info("batch %d: %d rows for %s", batch_id, extent.n_rows, table.path)

    return for_each_batch(stream_df, write_batch, checkpoint, trigger_interval)
