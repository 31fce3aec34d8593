"""Streaming aggregates that remain exact with arbitrarily late data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.matching import filter_by_keys
from millrace.plans.concurrent import run_concurrently
from millrace.plans.lineage import cached
from millrace.sources.tables import TARGET_FILE_BYTES, Table
from millrace.streaming.batches import for_each_batch

BATCHES_PER_COMPACTION = 16


@dataclass(frozen=True)
class Changelog:
    """A summary stored as a log of revisions, so each batch writes only the rows it changed.

    `count` names a column that increases with every revision of a key. The latest revision can
    therefore be determined from the data alone, and publishing is idempotent.
    """

    table: Table
    count: str

    def current(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Return the latest revision of each key, optionally from `since` onward."""
        return self._newest(self.table.read_since(spark, since))

    def publish(
        self, revisions_df: DataFrame, batch_id: int, extent: Extent | None = None
    ) -> None:
        """Append a batch's revisions, periodically compacting to remove superseded ones.

        A partition is compacted once small files make up at least half of its bytes, which keeps
        the rewrite cost proportional to the data appended.
        """
        self.table.append(revisions_df, extent)
        if (batch_id + 1) % BATCHES_PER_COMPACTION:
            return
        spark = revisions_df.sparkSession
        partitions_to_compact = []
        for partition, sizes in self.table.file_sizes(
            spark, extent and extent.partitions
        ).items():
            small_file_sizes = [size for size in sizes if 4 * size < TARGET_FILE_BYTES]
            if len(small_file_sizes) > 1 and 2 * sum(small_file_sizes) >= sum(sizes):
                partitions_to_compact.append(partition)
        if partitions_to_compact:
            self.compact(spark, partitions_to_compact)

    def compact(
        self, spark: SparkSession, partitions: Iterable[str] | None = None
    ) -> None:
        """Keep only the latest revision of each key in `partitions` (all by default)."""
        self.table.replace_partitions(self._newest(self.table.read(spark, partitions)))

    def _newest(self, revisions_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.table.columns if name not in self.table.key
        ]
        latest = F.max_by(F.struct(*value_columns), self.count).alias("newest")
        return (
            revisions_df.groupBy(*self.table.key)
            .agg(latest)
            .select(*self.table.key, "newest.*")
        )


@dataclass(frozen=True)
class IncrementalSummary:
    """A deduplicated fact table and a summary whose affected groups are recomputed from it.

    All facts in a group must share the same value of the time column used to partition `facts`.
    Each batch then reads only the time ranges that it touches.
    """

    facts: Table
    summary: Changelog
    summarise: Callable[[DataFrame], DataFrame]

    def create(self, spark: SparkSession) -> None:
        self.facts.create(spark)
        self.summary.table.create(spark)

    def update(self, facts_df: DataFrame, batch_id: int) -> None:
        """Insert new facts and recompute their groups. Expects deduplicated, cached input."""
        spark = facts_df.sparkSession
        columns = self.facts.columns
        extent = self.facts.extent(facts_df)
        if not extent.n_rows:
            return
        candidates_df = self.facts.read_extent(spark, extent).select(*columns)
        existing_df = filter_by_keys(
            candidates_df, facts_df, self.summary.table.key, extent.n_rows
        )
        new_df = facts_df.join(existing_df, list(self.facts.key), "left_anti").select(
            *columns
        )
        # If only one write succeeds, the union of existing and new facts is the same on retry.
        run_concurrently(
            spark,
            lambda: self.facts.append(new_df, extent),
            lambda: self.summary.publish(
                self.summarise(existing_df.union(new_df)), batch_id, extent
            ),
        )

    def start(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that updates the summary. `transform` must return deduplicated facts."""
        self.create(stream_df.sparkSession)

        def update_summary(batch_df: DataFrame, batch_id: int) -> None:
            with cached(transform(batch_df)) as facts_df:
                self.update(facts_df, batch_id)

        return for_each_batch(stream_df, update_summary, checkpoint, trigger_interval)

    def current(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        return self.summary.current(spark, since)
