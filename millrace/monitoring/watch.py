"""Incremental alert rule evaluation over a stream of out-of-order samples."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import MICROS_PER_SECOND
from millrace.functions.values import finite_or_null
from millrace.monitoring import alerts, series
from millrace.monitoring.alert_rules import AlertRule
from millrace.operators.episodes import FRAGMENT_COLUMNS
from millrace.operators.matching import filter_by_keys
from millrace.plans.lineage import cached
from millrace.sources import files
from millrace.sources.datasets import to_ddl
from millrace.sources.tables import LoadExtent, Table, partition_by_day
from millrace.streaming.batches import for_each_batch
from millrace.streaming.summaries import Changelog

SLICE_SECONDS = 600

# A cell is the unit of evaluation: one time slice of a family of series that a rule may read
# together, such as a histogram's buckets, or a disk's size and free space.
_CELL_COLUMNS = {"family": "bigint", "slice_at": "timestamp"}


@dataclass(frozen=True)
class AlertMonitor:
    """Stores samples and re-evaluates only the cells affected by each micro-batch.

    A late sample can move an episode's start earlier, merge two episodes, split one or cancel it.
    For a counter, it also changes the next sample's delta, regardless of the gap, and every rate
    whose window contains either sample. Alerts that ended before the batch's first slice are
    unchanged.
    """

    folder: str
    rules: Sequence[AlertRule]

    @property
    def samples(self) -> Table:
        """Samples packed into one row per batch, series and slice.

        A sample redelivered alongside different samples is stored again but counted only once.
        """
        columns = {
            "series": series.SERIES_TYPE,
            "points": "array<struct<t: bigint, value: double>>",
            "n_points": "int",
            "digest": "bigint",
        }
        return self._by_slice("packed_samples", columns, "digest", "series", "slice_at")

    @property
    def chunks(self) -> Table:
        """Index of each series' non-empty slices, used to find adjacent chunks across gaps."""
        return self._by_slice(
            "chunks", {"series_hash": "bigint"}, "series_hash", *_CELL_COLUMNS
        )

    @property
    def fragments(self) -> Changelog:
        """Changelog of the runs that satisfy a rule, for cells with current or past runs."""
        run_fields = {
            "series": series.SERIES_TYPE,
            "alert": "string",
            **FRAGMENT_COLUMNS,
        }
        columns = {"runs": f"array<struct<{to_ddl(run_fields)}>>", "batch_no": "bigint"}
        return Changelog(
            self._by_slice("fragments", columns, *_CELL_COLUMNS), "batch_no"
        )

    @property
    def alerts(self) -> Table:
        return alerts.history_table(f"{self.folder}/alerts")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if files.exists(stream_df.sparkSession, f"{self.folder}/samples"):
            raise FileExistsError(
                f"{self.folder} holds unpacked samples; start in a new folder"
            )
        for table in (self.samples, self.chunks, self.fragments.table, self.alerts):
            table.create(stream_df.sparkSession)
        monitored_df = alerts.filter_by_rules(stream_df, self.rules).filter(
            finite_or_null("value").isNotNull()
        )
        valid_df = monitored_df.filter("ts IS NOT NULL")
        return for_each_batch(
            valid_df, self._revise, f"{self.folder}/checkpoint", trigger_interval
        )

    @property
    def _reach(self) -> int:
        """Lookback of the longest rule window, in slices."""
        return math.ceil(
            max(rule.window_seconds for rule in self.rules) / SLICE_SECONDS
        )

    def _by_slice(self, name: str, columns: dict[str, str], *key: str) -> Table:
        path = f"{self.folder}/{name}"
        return Table(
            path,
            columns | _CELL_COLUMNS,
            key,
            partition_by_day("slice_at"),
            ("slice_at", "family"),
        )

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        packed_df = series.pack_chunks(series.samples(batch_df), SLICE_SECONDS)
        metadata_cols = {
            "family": _series_family_hash(),
            "slice_at": F.timestamp_micros("slice"),
            "n_points": F.size("points"),
            "digest": F.xxhash64("points"),
        }
        with cached(packed_df.withColumns(metadata_cols)) as incoming_df:
            extent = self.samples.extent(incoming_df)
            if not extent.n_rows:
                return
            self.samples.insert_new(incoming_df, extent)
            with cached(self._scope(incoming_df, extent)) as scope_df:
                self._judge(scope_df, batch_id)
        max_gap = timedelta(microseconds=alerts.MAX_GAP)
        self._publish(batch_df.sparkSession, horizon=extent.first_time - max_gap)

    def _scope(self, incoming_df: DataFrame, extent: LoadExtent) -> DataFrame:
        """Return the cells to re-evaluate, flagged `judged`, and the cells they depend on."""
        if not self._reach:
            return incoming_df.select(
                *_CELL_COLUMNS, F.lit(True).alias("judged")
            ).distinct()
        batch_chunks_df = incoming_df.select(*self.chunks.columns).distinct()
        self.chunks.insert_new(batch_chunks_df, extent)
        series_window = Window.partitionBy("family", "series_hash").orderBy("slice_at")
        prev_slice, next_slice = (
            func("slice_at").over(series_window) for func in (F.lag, F.lead)
        )
        linked_df = self._known_chunks(batch_chunks_df, extent).withColumns(
            {"before": prev_slice, "next": next_slice}
        )

        def explode_cells(df: DataFrame, *slices: Column | str) -> DataFrame:
            return df.select(
                "family", F.explode(F.array(*slices)).alias("slice_at")
            ).dropna()

        def expand_cells(df: DataFrame, first: int, last: int) -> DataFrame:
            slice_start = F.unix_micros("slice_at")
            offsets = (
                n * SLICE_SECONDS * MICROS_PER_SECOND for n in range(first, last + 1)
            )
            return explode_cells(
                df, *(F.timestamp_micros(slice_start + offset) for offset in offsets)
            )

        changed_df = explode_cells(
            linked_df.join(batch_chunks_df, batch_chunks_df.columns, "left_semi"),
            "slice_at",
            "next",
        )
        in_range_df = linked_df.join(
            expand_cells(changed_df, -self._reach, self._reach),
            [*_CELL_COLUMNS],
            "left_semi",
        )
        dependencies_df = explode_cells(in_range_df, "slice_at", "before").withColumn(
            "judged", F.lit(False)
        )
        affected_df = expand_cells(changed_df, 0, self._reach).withColumn(
            "judged", F.lit(True)
        )
        return (
            affected_df.union(dependencies_df)
            .groupBy(*_CELL_COLUMNS)
            .agg(F.max("judged").alias("judged"))
        )

    def _known_chunks(
        self, batch_chunks_df: DataFrame, extent: LoadExtent
    ) -> DataFrame:
        """Read the affected families' chunks, back to one chunk before the earliest lookback window.

        Older partitions are scanned only when a series is new or resumes after a day without data.
        """
        spark = batch_chunks_df.sparkSession
        lookback_start = extent.first_time - timedelta(
            seconds=self._reach * SLICE_SECONDS
        )

        def read_chunks(days: list[str]) -> DataFrame:
            return filter_by_keys(
                self.chunks.read(spark, days),
                batch_chunks_df,
                ["family"],
                extent.n_rows,
            )

        all_days = self.chunks.partitions(spark)
        recent_days = self.chunks.partitions(
            spark, since=lookback_start - timedelta(days=1)
        )
        first_slices_df = (
            read_chunks(recent_days)
            .groupBy("series_hash")
            .agg(F.min("slice_at").alias("first"))
        )
        covers_lookback = (
            recent_days == all_days
            or first_slices_df.filter(F.col("first") >= F.lit(lookback_start)).isEmpty()
        )
        return read_chunks(recent_days if covers_lookback else all_days)

    def _judge(self, scope_df: DataFrame, batch_id: int) -> None:
        spark = scope_df.sparkSession
        extent = self.samples.extent(scope_df)

        def read_in_scope(table: Table) -> DataFrame:
            return filter_by_keys(
                table.read_extent(spark, extent),
                scope_df,
                [*_CELL_COLUMNS],
                extent.n_rows,
            )

        packed_df = series.with_series_key(read_in_scope(self.samples)).withColumn(
            "slice", F.unix_micros("slice_at")
        )
        points_per_metric = dict(
            packed_df.groupBy("series.metric").sum("n_points").collect()
        )
        run_struct = F.struct("series", "alert", *FRAGMENT_COLUMNS)
        runs_df = (
            alerts.evaluate_chunks(
                packed_df, self.rules, SLICE_SECONDS, points_per_metric
            )
            .groupBy(
                _series_family_hash().alias("family"),
                F.timestamp_micros("slice").alias("slice_at"),
            )
            .agg(F.collect_list(run_struct).alias("runs"))
        )
        existing_cells_df = (
            read_in_scope(self.fragments.table).select(*_CELL_COLUMNS).distinct()
        )
        updates_df = runs_df.join(existing_cells_df, [*_CELL_COLUMNS], "full").join(
            scope_df.filter("judged"), [*_CELL_COLUMNS]
        )
        self.fragments.publish(
            updates_df.withColumn("batch_no", F.lit(batch_id)), batch_id, extent
        )

    def _publish(self, spark: SparkSession, horizon: datetime) -> None:
        """Replace the alerts that are active at or after `horizon`."""
        earliest_start = alerts.find_earliest_start(
            spark, self.alerts, self.rules, horizon
        )
        cells_df = self.fragments.current(
            spark, since=earliest_start - timedelta(seconds=SLICE_SECONDS)
        )
        alerts_df = alerts.build_alerts(cells_df.select(F.inline("runs")), self.rules)
        alerts.replace_since(self.alerts, alerts_df, horizon)


def _series_family_hash() -> Column:
    fields = (name for name in series.SERIES_FIELDS if name not in ("metric", "le"))
    return F.xxhash64(*(f"series.{name}" for name in fields))
